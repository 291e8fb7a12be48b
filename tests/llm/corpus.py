"""Builders for small test corpora. All text in these tests is synthetic."""

from collections.abc import Iterable
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "with")
NOUNS = tuple(
    "".join(Random(i).choices(ascii_lowercase, k=3 + i % 6)) for i in range(3_000)
)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "key",
        "copies",
        "size",
        "words",
        "group",
        "unit",
        "label",
        "shard",
        "wave",
    ),
    *(
        "shingles",
        "position",
        "fingerprint",
        "window",
        "content",
        "payload",
        "kept",
        "odd.name",
    ),
    "salt",
)


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate random text with ten words per sentence and five sentences per line."""
    words = [rng.choice(NOUNS if i % 3 else STOP_WORDS) for i in range(num_words)]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


def generate_low_quality_text(rng: Random, num_words: int, variant: int) -> str:
    """Generate all-caps text, symbol-heavy text, a keyword list or a single repeated word."""
    words = generate_prose(rng, num_words).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        " | ".join(words),
        " ".join([words[1]] * num_words),
    ][variant % 4]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in `text`."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            NOUNS, k=rng.randint(0, 2)
        )
    return " ".join(words)


def make_document_table(
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
    langs: Iterable[str | None] | None = None,
) -> pa.Table:
    texts = list(texts)
    return pa.table(
        {
            "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or ["en"] * len(texts), pa.string()),
            "source": pa.array(sources or ["web"] * len(texts), pa.string()),
            "n_chars": pa.array(
                [None if x is None else len(x) for x in texts], pa.int64()
            ),
        }
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **kwargs: Iterable
) -> DataFrame:
    """Build a documents DataFrame that also includes every column in `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(spark, make_document_table(texts, **kwargs))


def with_conflicting_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts in a deterministic order. Supports arbitrary column names."""
    return sorted(df.toArrow().to_pylist(), key=repr)
