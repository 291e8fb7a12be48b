"""Quality rules with adaptive limits per language and source, using only built-in Spark functions.

German words are longer than English ones, and a code forum has more symbols than a newspaper, so no
fixed threshold suits them all. Each signal gets a quantile sketch per language and source, and a
document fails if it lies far outside its group's interquartile range (IQR). Unlike a percentile
cutoff, this drops nothing from a clean group, and it is robust until a quarter of a group has the
same kind of defect.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm import quantile_sketch
from wardlake.llm.selection import semi_join_documents
from wardlake.llm.text_counts import compute_text_counts
from wardlake.operators.joins import skew_join
from wardlake.sources.scratch import materialize, materialize_counted, release

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Signal:
    """A ratio of two `text_counts`. High values indicate poor quality; low ones too if `two_sided`.

    `least_spread` is a floor on the IQR for groups where the signal is nearly constant, such as
    symbols in prose. Without it, a single symbol would make a document an outlier.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Compute the signal from a row of counts; null for a text without words."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols_per_word", "n_symbols", "n_words", 0.03),
    Signal("capital_share", "n_capitals", "word_chars", 0.05),
    Signal("duplicate_line_share", "n_dup_lines", "n_lines", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Outlier detection settings. Each limit lies `spreads` IQRs beyond its quartile.

    A source with fewer than `fewest_documents` in a language falls back to the language-wide
    limits, and a language with that few documents falls back to the corpus-wide limits.
    """

    signals: Sequence[Signal] = SIGNALS
    spreads: float = 4.0
    fewest_documents: int = 50


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `text_counts` and rule results for each (`doc_id`, `text`, `lang`, `source`) row.

    - `base_failed`: the text has fewer than 20 words, or over 30 percent of them are repeats;
    - `failed_rules`: the signals that are outside the limits for its language and source;
    - `kept`: the document passed both checks.

    A null or empty text fails the length check, and texts are never truncated. A null language or
    source is treated as a regular group. Limits are inclusive. Every row is evaluated and
    contributes to the limits, including duplicates and rows with a null `doc_id`. Other columns are
    ignored, and empty input gives an empty result. Texts are read once and are not shuffled.
    """
    keyed_docs = docs.select(
        "doc_id", "text", F.struct("lang", "source").alias("group")
    )
    counts = materialize(compute_text_counts(keyed_docs, "doc_id", "group"))
    sketches = materialize(sketch_signals(counts, rules))
    limits, num_groups = materialize_counted(compute_adaptive_limits(sketches, rules))
    release(sketches)

    def name_if_outlier(signal: Signal) -> Column:
        bounds = F.try_element_at("limits", F.lit(signal.name))
        return F.when(
            (signal.value() < bounds["low"]) | (signal.value() > bounds["high"]),
            signal.name,
        )

    word_count = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    return (
        skew_join(counts, limits, ["group"], "left", at_most=num_groups)
        .select(
            *[name for name in counts.columns if name != "group"],
            ((word_count < MIN_WORDS) | is_repetitive).alias("base_failed"),
            F.array_compact(F.array(*map(name_if_outlier, rules.signals))).alias(
                "failed_rules"
            ),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` passes `evaluate_documents`, with all columns."""
    return semi_join_documents(docs, evaluate_documents(docs, rules).where("kept"))


def sketch_signals(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a quantile sketch per `group` and `signal`, with map-side partial aggregation."""
    map_args = [
        arg for signal in rules.signals for arg in (F.lit(signal.name), signal.value())
    ]
    signals = counts.select(
        "group", F.explode(F.create_map(*map_args)).alias("signal", "value")
    )
    return quantile_sketch.build_sketch(signals, ["group", "signal"], "value")


def compute_adaptive_limits(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Return a `limits` map from signal to (`low`, `high`) for each `sketch_signals` `group`."""
    sketches = sketches.withColumn("language", F.struct("group.lang"))
    source_limits = _compute_limits_by(
        sketches, ["group", "language", "signal"], rules, "of_source"
    )
    language_limits = _compute_limits_by(
        sketches, ["language", "signal"], rules, "of_language"
    )
    corpus_limits = _compute_limits_by(sketches, ["signal"], rules, "of_corpus")

    def null_if_too_few_docs(limits_col: str) -> Column:
        return F.when(
            F.col(limits_col)["documents"] >= rules.fewest_documents, F.col(limits_col)
        )

    limits = F.coalesce(
        null_if_too_few_docs("of_source"),
        null_if_too_few_docs("of_language"),
        "of_corpus",
    )
    return (
        skew_join(source_limits, corpus_limits, ["signal"], at_most=len(rules.signals))
        .join(language_limits, ["language", "signal"])
        .groupBy("group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", limits))).alias(
                "limits"
            )
        )
    )


def _compute_limits_by(
    sketches: DataFrame, keys: list[str], rules: QualityRules, output_col: str
) -> DataFrame:
    merged = quantile_sketch.merge(sketches, keys)
    quartiles = quantile_sketch.estimate_quantiles(
        merged, keys, {"lower": 0.25, "upper": 0.75}
    )
    min_iqrs = F.create_map(
        *[F.lit(x) for s in rules.signals for x in (s.name, s.least_spread)]
    )
    margin = rules.spreads * F.greatest(
        F.col("upper") - F.col("lower"), min_iqrs[F.col("signal")]
    )
    is_two_sided = F.col("signal").isin([x.name for x in rules.signals if x.two_sided])
    limits = F.struct(
        F.when(is_two_sided, F.col("lower") - margin).alias("low"),
        (F.col("upper") + margin).alias("high"),
        F.col("count").alias("documents"),
    )
    return quartiles.select(*keys, limits.alias(output_col))
