"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.hashing import hash_isin
from wardlake.functions.months import month_label
from wardlake.functions.names import normalize_text

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
_REGISTER_BITS = 14
_QUANTILE_ACCURACY = 5_000
_BILLING_QUANTILES = {"p50_billing": 0.5, "p90_billing": 0.9, "p99_billing": 0.99}


def patient_sketches(admissions: DataFrame) -> DataFrame:
    """Count admissions and build a HyperLogLog `sketch` of patients per insurer and month."""
    month = month_label("admission_date").alias("admission_month")
    return admissions.groupBy("insurance_provider", month).agg(
        F.count("*").alias("admissions"),
        F.hll_sketch_agg(F.xxhash64(normalize_text("name")), _REGISTER_BITS).alias(
            "sketch"
        ),
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per insurer and month, per insurer, per month and overall.

    A null key marks a total over that dimension. To cover a different period, filter the sketches
    first; the admissions do not need to be rescanned.
    """
    group_keys = ["insurance_provider", "admission_month"]
    metrics = (
        F.coalesce(F.sum("admissions"), F.lit(0)).alias("admissions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_patients"),
    )
    subtotals = sketches.groupingSets(
        [group_keys, *[[key] for key in group_keys]], *group_keys
    ).agg(*metrics)
    return subtotals.unionByName(sketches.agg(*metrics), allowMissingColumns=True)


def estimate_billing_quantiles(admissions: DataFrame) -> DataFrame:
    """Estimate median, p90 and p99 billing per condition and insurer, within 0.02% rank error."""
    group_keys = ["medical_condition", "insurance_provider"]
    probabilities = list(_BILLING_QUANTILES.values())
    aggregated = admissions.groupBy(*group_keys).agg(
        F.count("*").alias("admissions"),
        F.percentile_approx("billing_amount", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(_BILLING_QUANTILES)
    ]
    return aggregated.select(*group_keys, "admissions", *quantile_columns)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find normalized string values that occur in at least a `min_support` fraction of all rows.

    The first pass (Misra-Gries) keeps 2 / `min_support` candidates per column, which are guaranteed
    to include every frequent value. The second counts only those, so the long tail is never shuffled.
    """
    normalized = df.select(*[normalize_text(name).alias(name) for name in columns])
    hashes = normalized.select(*[F.xxhash64(name).alias(name) for name in columns])
    candidates_by_column = hashes.freqItems(list(columns), min_support / 2).first()
    candidates = {candidate for items in candidates_by_column for candidate in items}
    return (
        normalized.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .where(hash_isin(["value"], candidates))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("estimated_rows"))
        .where(F.col("estimated_rows") / max(df.count(), 1) >= min_support)
    )
