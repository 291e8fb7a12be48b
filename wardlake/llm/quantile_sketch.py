"""Mergeable quantile sketches as plain DataFrames (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts values in logarithmically spaced buckets, so every quantile estimate has a relative
error of at most `RELATIVE_ACCURACY`. Merging sums the counts and is exact, so the result is
independent of partitioning, and sketches of several corpora can be stored and merged later. A
sketch has at most a few thousand rows, regardless of input size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
_ZERO_BUCKET = math.ceil(math.log(1e-9, _BUCKET_GROWTH_FACTOR))


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of `value_col` for each group, as rows of `keys`, `bucket` and `count`.

    Nulls are skipped, and values up to 1e-9 are treated as zero.
    """
    bucket = F.greatest(
        F.ceil(F.log(_BUCKET_GROWTH_FACTOR, F.col(value_col))), F.lit(_ZERO_BUCKET)
    )
    return (
        df.where(F.isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same `keys`."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total `count` and one column for each of the named `quantiles`."""
    window = Window.partitionBy(*keys)
    ranked = sketches.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )
    bucket_center = (
        F.pow(_BUCKET_GROWTH_FACTOR, F.col("bucket")) * 2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    estimate = F.when(F.col("bucket") == _ZERO_BUCKET, 0.0).otherwise(bucket_center)
    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *[
            F.min(F.when(F.col("rank") >= quantile * F.col("total"), estimate)).alias(
                name
            )
            for name, quantile in quantiles.items()
        ],
    )
