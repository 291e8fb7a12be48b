"""Text statistics for quality rules, computed with built-in Spark functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.words import WORD_PATTERN, split_words_column

REPEAT_WINDOW = 8


def compute_text_counts(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and the following counts for each `text` (all 0 if it is null):

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: characters in `#*$%&|<>`;
    - `n_capitals`: uppercase letters;
    - `n_lines` and `n_dup_lines`: lines containing a word, and those duplicating an earlier line;
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized = docs.select(*passthrough_cols, text.alias("text")).withColumns(
        {
            "words": split_words_column("text"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    hashed = tokenized.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeat_words("windows"),
    }
    return hashed.withColumn("windows", _hash_windows("hashes")).select(
        *passthrough_cols,
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )


def _count_characters(char_class: str) -> Column:
    return F.length("text") - F.length(F.regexp_replace("text", f"{char_class}+", ""))


def _hash_windows(hashes_col: str) -> Column:
    """Compute a 64-bit hash for each sliding window of `REPEAT_WINDOW` words."""
    n_windows = F.greatest(F.size(hashes_col) - REPEAT_WINDOW + 1, F.lit(0))
    return F.transform(
        F.slice(hashes_col, 1, n_windows),
        lambda x, i: F.xxhash64(
            x, *[F.get(hashes_col, i + j) for j in range(1, REPEAT_WINDOW)]
        ),
    )


def _count_repeat_words(windows_col: str) -> Column:
    """Count the words covered by duplicate windows, sorting by hash to make duplicates adjacent.

    The sort is skipped when there are no duplicates, which is the common case.
    """

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *[F.get(ordered, i + offset)["hash"] for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def add_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        n_words = acc["words"] + end - F.greatest(start, acc["end"])
        return F.struct(n_words.alias("words"), end.alias("end"))

    indexed = F.transform(
        windows_col, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    # Bind the sorted array to a lambda argument so that it is evaluated only once.
    starts = F.transform(F.array(F.sort_array(indexed)), find_duplicate_starts)[0]
    initial = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    has_repeats = F.size(F.array_distinct(windows_col)) < F.size(windows_col)
    return F.when(
        has_repeats, F.aggregate(starts, initial, add_coverage)["words"]
    ).otherwise(0)
