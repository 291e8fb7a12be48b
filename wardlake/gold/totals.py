"""Additive totals underlying the marts, and the rounded metrics derived from them.

Totals are counts and exact decimal sums, so they can be added or subtracted without rounding error.
This lets several marts share one scan, and lets a mart be updated incrementally from a merge or a
stream without a full rebuild.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import money

TOTAL_COLUMNS = ("total_patients", "age_sum", "age_count", *money.SUM_PART_COLUMNS)
METRICS = ("total_patients", "average_age", "total_billing", "average_billing")
BILLING_METRICS = ("total_patients", "total_billing", "average_billing")


def aggregate_totals(records: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute `TOTAL_COLUMNS` for each group, ignoring nulls and non-finite amounts."""
    return (
        money.with_sum_parts(records, "billing_amount")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS total_patients"),
            F.expr("sum(age) AS age_sum"),
            F.expr("count(age) AS age_count"),
            *[F.expr(f"sum({name}) AS {name}") for name in money.SUM_PART_COLUMNS],
        )
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate the totals so that they are subtracted when summed with others."""
    return totals.withColumns({name: F.negative(name) for name in TOTAL_COLUMNS})


def sum_totals(totals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sum the totals by `group_keys`."""
    return totals.groupBy(*group_keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS]
    )


def compute_deltas(group_key: str, joining: DataFrame, leaving: DataFrame) -> DataFrame:
    """Return up to two delta rows per group: totals for `joining` and negated totals for `leaving`."""
    return aggregate_totals(joining, group_key).unionByName(
        negate_totals(aggregate_totals(leaving, group_key))
    )


def apply_deltas(totals: DataFrame, group_key: str, deltas: DataFrame) -> DataFrame:
    """Add the output of `compute_deltas` to the totals, dropping groups with no patients left."""
    combined = totals.select(group_key, *TOTAL_COLUMNS).unionByName(deltas)
    return sum_totals(combined, [group_key]).where("total_patients > 0")


def with_metrics(totals: DataFrame) -> DataFrame:
    """Add `METRICS`, rounded half away from zero to two decimals, or null if there are no values."""
    with_average_age = totals.withColumn(
        "average_age", money.mean_to_cents("age_sum", "age_count")
    )
    return money.with_total_and_mean(
        with_average_age, "total_billing", "average_billing"
    )
