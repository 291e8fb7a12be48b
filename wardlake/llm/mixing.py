"""Resample the sources of a corpus to target weights using only built-in Spark functions.

Each source gets a target word count, which gives all its documents the same expected number of
copies, e.g. 1.4. Each document gets the integer part, and `pivotal` sampling selects the ones that
get an extra copy.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.pivotal import FAN_IN, pivotal_sample
from wardlake.llm.selection import all_columns, unique_column_name
from wardlake.llm.words import split_words_column
from wardlake.operators.joins import skew_join
from wardlake.operators.ranking import with_row_number
from wardlake.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    compute_metrics,
)

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str, float], otherwise: float = 0.0) -> Weighting:
    """Assign weights by source name, defaulting to `otherwise` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(map(float, weights.values())))
        )
        weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(otherwise))
        return sources.withColumn("weight", weight)

    return add_weights


def round_robin_weights(*weights: float) -> Weighting:
    """Assign `weights` round-robin to the sources in code point order, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.isnull("source"))
        numbered = with_row_number(flagged, ["is_null", "source"], "number")
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit(list(map(float, weights))), weight_index)
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `budget` times the corpus word count across sources by weight.

    Each source is capped at `most_copies` times its own word count. The excess is redistributed to
    the other sources by weight, until no source exceeds its cap or all have reached it.
    """

    weighting: Weighting
    budget: float = 1.0
    most_copies: int = 2
    seed: int = 0
    fan_in: int = FAN_IN


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of `copies` of each (`doc_id`, `source`) to include in the mix.

    Each row also has the document's `size` in words, the words `taken` across all copies, and the
    `source_size` and `target` of its source. A source's sampled word count is within half a
    document of its target. The plan depends on the data and the seed, not on partitioning.

    A null or empty text has size 0 and gets the integer part of its source's expected copies. Texts
    are never truncated. Null is treated as a regular source. Rows with the same `doc_id` and
    `source`, including nulls, form one document and their sizes are summed. Other columns are
    ignored, and empty input gives an empty plan. Texts are read once and are not shuffled.
    """
    keys = F.struct("source").alias("group"), F.struct("doc_id").alias("unit")
    word_counts = docs.select(
        *keys, F.size(split_words_column(F.col("text").cast("string"))).alias("words")
    )
    units = materialize(
        word_counts.groupBy("group", "unit").agg(F.sum("words").alias("size"))
    )
    source_totals = units.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )
    sources, metrics = materialize_with_metrics(
        config.weighting(source_totals.withColumn("source", F.col("group.source"))),
        count=F.count("*"),
        words=F.sum("source_size"),
        largest=F.max("members"),
        unusable=F.count_if(
            F.expr("(weight >= 0 AND weight < double('Infinity')) IS NOT TRUE")
        ),
    )
    if metrics["unusable"]:
        raise ValueError("every source needs a finite weight of 0 or more")

    target = _target_word_count(
        sources, config.budget * (metrics["words"] or 0), config.most_copies
    )
    expected_copies = F.nvl(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = sources.withColumn("target", target)
    sources = sources.withColumns(
        {"whole": F.floor(expected_copies), "chance": expected_copies % 1}
    )
    joined = skew_join(units, sources, ["group"], at_most=metrics["count"])
    extra_copies = pivotal_sample(
        joined.where("size > 0 AND chance > 0"),
        metrics["largest"] or 0,
        config.seed,
        config.fan_in,
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    extra_copies = extra_copies.withColumn("extra", F.lit(1)).hint("merge")
    return (
        joined.join(extra_copies, ["group", "unit"], "left")
        .withColumn("copies", F.expr("int(whole + nvl(extra, 0))"))
        .selectExpr(
            "unit.*",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of `docs`, unchanged, once per copy that `plan_mix` assigns its document."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    join_key = F.struct("doc_id", "source").alias(key_col)
    plan, plan_count = materialize_counted(
        plan_mix(docs, config)
        .where("copies > 0")
        .select(join_key, F.col("copies").alias(copies_col))
    )
    joined = skew_join(docs.select("*", join_key), plan, [key_col], at_most=plan_count)
    replicated = joined.withColumn(
        key_col, F.explode(F.sequence(F.lit(1), F.col(copies_col)))
    )
    return replicated.select(*all_columns(docs))


def _target_word_count(
    sources: DataFrame, word_budget: float, max_copies: int
) -> Column:
    """Return each source's target: its cap, or its weighted share of the remaining budget.

    Each iteration redistributes the excess from the sources capped in the previous one.
    """
    cap = (max_copies * F.col("source_size")).cast("double")
    weight = F.col("weight")
    is_capped, prev_capped_count = F.lit(False), -1
    while True:
        metrics = compute_metrics(
            sources,
            filled=F.count_if(is_capped),
            held=F.sum(F.when(is_capped, cap)),
            weight=F.sum(F.when(~is_capped, weight)),
        )
        if not metrics["weight"]:
            return F.when(weight > 0, cap).otherwise(0.0)
        allocation = weight * (word_budget - (metrics["held"] or 0)) / metrics["weight"]
        if metrics["filled"] <= prev_capped_count:
            return F.least(allocation, cap)
        is_capped = allocation > cap
        prev_capped_count = metrics["filled"]
