"""Detect license notices anywhere in a text using only built-in Spark functions.

A notice is a small fraction of a document, so documents are split into windows with 50% overlap.
Templates are grouped by length, and each group's windows are long enough to contain any of its
templates in full. MinHash LSH retrieves candidate templates for each window, and candidates are
verified by exact containment: the fraction of the template's shingles found in the window.

Shingles that occur in no template cannot contribute to a match. Dropping them before windowing
raises the similarity of true matches and leaves very little data to shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.license_templates import TEMPLATES, LicenseTemplate
from wardlake.sources.scratch import materialize_with_metrics

_WORD_PATTERN = r"[\p{L}\p{N}]+"

# Minimum ratio of stride to template length, to leave room for inserted words.
_EDIT_SLACK_FACTOR = 1.25


@dataclass(frozen=True)
class Bands:
    """MinHash LSH parameters: `count` bands of `rows` hashes each."""

    count: int
    rows: int

    @classmethod
    def that_find(cls, similarity: float, probability: float, rows: int = 1) -> "Bands":
        """Return the fewest bands for sets of this Jaccard similarity to collide with `probability`."""
        miss_probability = 1 - min(similarity, 0.5) ** rows
        return cls(
            math.ceil(math.log1p(-probability) / math.log(miss_probability)), rows
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that sets of this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.count

    def keys(self, shingles_col: str) -> Column:
        """Return an array with one LSH key per band for the set in `shingles_col`."""

        def min_hash(band: Column, row: int) -> Column:
            return F.array_min(
                F.transform(shingles_col, lambda x: F.xxhash64(band, F.lit(row), x))
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.count)),
            lambda band: F.xxhash64(
                band, *[min_hash(band, row) for row in range(self.rows)]
            ),
        )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    width: int = 3,
    recall: float = 0.999999,
    rows_per_band: int = 1,
) -> DataFrame:
    """Return one row per `doc_id` and `license` detected in the document's `text`.

    Each row has the license's `terms`, the best `containment` among its templates, and the span of
    that match from `first_word` to `end_word` (zero-based, end-exclusive). Words are case-insensitive
    runs of letters and digits, and a shingle is `width` consecutive words. If a passage matches
    several licenses, such as two versions of the same one, only the best match is reported.

    The LSH bands are derived from the templates so that a window at exactly `min_containment` is
    retrieved with probability `recall`, regardless of its other content. Few windows contain any
    template shingles, so one hash per band is cheapest; increase `rows_per_band` for large template
    sets.

    Null texts, empty texts and an empty input produce no rows. Texts are never truncated. Duplicate
    rows and repeated notices are deduplicated, with ties resolved to the earliest match. Rows with a
    null `doc_id` are dropped, and other columns are ignored.
    """
    if not templates or not 0 < min_containment <= 1 or not 0 < recall < 1:
        raise ValueError(
            "give some templates, a containment in (0, 1] and a recall in (0, 1)"
        )
    template_size = F.size("wanted")
    min_overlap = F.col("needed")
    patterns_df, metrics = materialize_with_metrics(
        _build_template_patterns(
            docs_df.sparkSession, templates, min_containment, width
        ),
        fewest=F.min(template_size),
        similarity=F.min(
            min_overlap / (2 * F.col("stride") + template_size - min_overlap)
        ),
    )
    if not metrics["fewest"]:
        raise ValueError(f"every template must have at least {width} words")
    bands = Bands.that_find(metrics["similarity"], recall, rows_per_band)

    # The templates are an argument and do not grow with the corpus, so they can be broadcast.
    band_keys_df = patterns_df.select(
        "template", "stride", F.explode(bands.keys("wanted")).alias("key")
    )
    candidates_df = (
        _find_candidate_windows(docs_df, patterns_df, width)
        .withColumn("key", F.explode(bands.keys("held")))
        .join(F.broadcast(band_keys_df), ["stride", "key"])
        .groupBy("doc_id", "stride", "window", "hits", "template")
        .agg({})
    )
    matched_hits = F.filter(
        "hits", lambda hit: F.array_contains("wanted", hit["shingle"])
    )
    matches_df = (
        candidates_df.join(F.broadcast(patterns_df.drop("stride")), "template")
        .withColumn("matched", matched_hits)
        .withColumn("shingles", F.size(F.array_distinct("matched.shingle")))
        .where("shingles >= needed")
        .selectExpr(
            "doc_id",
            "license",
            "terms",
            "shingles / size(wanted) AS containment",
            "shingles",
            "array_min(matched.position) AS first_word",
            f"array_max(matched.position) + {width} AS end_word",
        )
    )
    return _select_best_matches(matches_df)


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Add a `shingles` column with the hashed shingles of `text` in document order."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    num_shingles = F.greatest(F.size("words") - width + 1, F.lit(0))
    shingles = F.transform(
        F.slice("words", 1, num_shingles),
        lambda word, pos: F.xxhash64(
            word, *[F.get("words", pos + i) for i in range(1, width)]
        ),
    )
    return df.withColumn("words", words).withColumn("shingles", shingles)


def _build_template_patterns(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    min_containment: float,
    width: int,
) -> DataFrame:
    """Return each template's shingles (`wanted`), minimum overlap (`needed`) and window `stride`."""
    templates_array = F.lit([list(template) for template in templates])
    df = spark.range(1, numPartitions=1).select(
        F.posexplode(templates_array).alias("template", "fields")
    )
    fields = [
        df.fields[i].alias(name) for i, name in enumerate(LicenseTemplate._fields)
    ]
    df = df.select("template", *fields)
    min_stride = F.greatest(F.size("shingles"), F.lit(4)) * _EDIT_SLACK_FACTOR
    return (
        _with_shingles(df, width)
        .withColumn("wanted", F.array_distinct("shingles"))
        .select(
            "template",
            "license",
            "terms",
            "wanted",
            F.ceil(
                F.size("wanted") * F.lit(min_containment).cast("decimal(10, 9)")
            ).alias("needed"),
            F.pow(2, F.ceil(F.log2(min_stride))).cast("int").alias("stride"),
        )
    )


def _find_candidate_windows(
    docs_df: DataFrame, patterns_df: DataFrame, width: int
) -> DataFrame:
    """Return the two-stride windows with enough template shingles for a possible match.

    For each window, `held` lists its distinct shingles and `hits` the first occurrence of each.
    """

    def get_first_occurrence(shingle: Column) -> Column:
        return F.element_at("all", F.array_position("all.shingle", shingle).cast("int"))

    vocabulary_df = (
        patterns_df.select("stride", "needed", F.explode("wanted").alias("shingle"))
        .groupBy("stride", "shingle")
        .agg(F.min("needed").alias("needed"))
    )
    last_window = F.expr("position div stride")
    texts_df = docs_df.where("doc_id IS NOT NULL").select("doc_id", "text")
    return (
        _with_shingles(texts_df, width)
        .select("doc_id", F.posexplode_outer("shingles").alias("position", "shingle"))
        .join(F.broadcast(vocabulary_df), "shingle")
        .withColumn("window", F.explode(F.array(last_window - 1, last_window)))
        .where("window >= 0")
        .groupBy("doc_id", "stride", "window")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "shingle"))).alias("all"),
            F.min("needed").alias("needed"),
        )
        .withColumn("held", F.array_distinct("all.shingle"))
        .where("size(held) >= needed")
        .withColumn("hits", F.transform("held", get_first_occurrence))
        .drop("all", "needed")
    )


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    """Keep each license's best match unless another license's better match overlaps most of it."""

    def score(match: Column) -> Column:
        return F.struct(
            match["containment"].alias("share"), match["shingles"].alias("count")
        )

    def suppresses(other: Column, match: Column) -> Column:
        start = F.greatest(other["first_word"], match["first_word"])
        overlap = F.least(other["end_word"], match["end_word"]) - start
        covers_most = 2 * overlap > match["end_word"] - match["first_word"]
        return covers_most & (score(other) > score(match))

    fields = [name for name in matches_df.columns if name != "doc_id"]
    sort_key = F.struct(
        "containment", "shingles", -F.col("first_word"), -F.col("end_word")
    )
    best_matches = F.filter(
        "matches", lambda x: ~F.exists("matches", lambda y: suppresses(y, x))
    )
    return (
        matches_df.groupBy("doc_id", "license")
        .agg(F.max_by(F.struct(*fields), sort_key).alias("match"))
        .groupBy("doc_id")
        .agg(F.collect_list("match").alias("matches"))
        .select("doc_id", F.inline(best_matches))
        .drop("shingles")
    )
