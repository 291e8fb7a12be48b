"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task, whereas this module keeps
them distributed. The q-quantile of n sorted values is interpolated at position 1 + q(n - 1).
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a value, with a quantile column for each named fraction.

    Value counts are range-partitioned evenly. Cumulative counts identify the partitions that
    contain a quantile position, and only those are sorted.
    """
    histogram_df = materialize(
        df.select(F.struct(*keys).alias("key"), F.col(value_col).alias("value"))
        .dropna()
        .groupBy("key", "value")
        .count()
        .repartitionByRange("key", "value")
        .withColumn("range", F.spark_partition_id())
    )
    contains_quantile = _contains_quantile_position(fractions.values())
    group_window = Window.partitionBy("key")
    target_ranges_df = (
        histogram_df.groupBy("key", "range")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn("reached", F.sum("count").over(group_window.orderBy("range")))
        .where(contains_quantile)
        .selectExpr("key", "range", "total", "reached - count AS before")
    )
    range_window = (
        Window.partitionBy("key", "range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        histogram_df.join(target_ranges_df, ["key", "range"])
        .withColumn("reached", F.col("before") + F.sum("count").over(range_window))
        .where(contains_quantile)
        .groupBy("key")
        .agg(
            *[
                histogram_quantile("value", q).alias(name)
                for name, q in fractions.items()
            ]
        )
        .select("key.*", *fractions)
    )


def histogram_quantile(value_col: str, fraction: float) -> Column:
    """Build an aggregate that computes an exact quantile from a group's distinct values.

    Each row needs `total`, the number of values in the group, and `reached`, the cumulative count
    up to and including its own value.
    """
    position = _quantile_position(fraction)
    lower, upper = (
        F.min(F.when(F.col("reached") >= rank, F.col(value_col))).cast("double")
        for rank in (F.floor(position), F.ceil(position))
    )
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower + weight * (upper - lower))


def _contains_quantile_position(fractions: Collection[float]) -> Column:
    """Check whether the `count` positions ending at `reached` include one needed for a quantile."""
    first = F.expr("reached - count + 1")
    last = F.col("reached")
    positions = map(_quantile_position, fractions)
    return reduce(
        or_, [(first <= F.ceil(pos)) & (F.floor(pos) <= last) for pos in positions]
    )


def _quantile_position(fraction: float) -> Column:
    return F.expr(f"1 + {fraction}D * (total - 1)")
