"""Point-in-time marts reconstructed from the patient history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.months import month_number, month_start
from wardlake.gold import totals
from wardlake.operators import scd2
from wardlake.operators.ranking import dense_rank_by_count
from wardlake.schema import PATIENTS
from wardlake.sources.scratch import materialize


def compute_rank_changes(history: DataFrame, before: date, after: date) -> DataFrame:
    """Compare hospital patient counts and ranks on two dates. `rank_change` > 0 is an improvement."""
    snapshot_dates = {"before": before, "after": after}
    count_exprs = [
        F.count_if(F.col("day") == day).alias(f"patients_{label}")
        for label, day in snapshot_dates.items()
    ]
    snapshots = scd2.snapshots(history, PATIENTS.up_to("hospital"), [before, after])
    counts = materialize(snapshots.groupBy("hospital").agg(*count_exprs))
    for label in snapshot_dates:
        count_column = f"patients_{label}"
        rank_column = f"rank_{label}"
        ranked = dense_rank_by_count(counts, count_column, rank_column)
        counts = ranked.withColumn(
            rank_column, F.when(F.col(count_column) > 0, F.col(rank_column))
        )
    return counts.withColumn("rank_change", F.col("rank_before") - F.col("rank_after"))


def month_end_snapshots(
    history: DataFrame, group_key: str = "insurance_provider"
) -> DataFrame:
    """Return month-end patient counts and billing per group, through the latest version's month.

    To avoid exploding versions into one row per month, each contributes a positive delta at the first
    month end it covers and a negative one after the last. A running sum gives each month's totals.
    """
    final_month = history.agg(month_number(F.max(scd2.START))).first()[0] or 0
    spans = scd2.validity_spans(
        history, PATIENTS, [group_key, "age", "billing_amount"]
    ).withColumns(
        {
            "joins": month_number("first_day"),
            "leaves": F.least(
                month_number(F.date_add("last_day", 1)), F.lit(final_month + 1)
            ),
        }
    )
    cohort_totals = totals.aggregate_totals(
        spans.where("joins < leaves"), group_key, "joins", "leaves"
    )
    deltas = cohort_totals.withColumn("month", F.col("joins")).unionByName(
        totals.negate_totals(cohort_totals).withColumn("month", F.col("leaves"))
    )
    month_window = Window.partitionBy(group_key).orderBy("month")
    running_totals = totals.sum_totals(deltas, [group_key, "month"]).select(
        group_key,
        "month",
        F.lead("month").over(month_window).alias("next_event"),
        *[F.sum(name).over(month_window).alias(name) for name in totals.TOTAL_COLUMNS],
    )
    return (
        totals.with_metrics(running_totals.where("total_patients > 0"))
        .withColumn("month", F.explode(F.sequence("month", F.col("next_event") - 1)))
        .select(
            F.last_day(month_start("month")).alias("month_end"),
            group_key,
            *totals.BILLING_METRICS,
        )
    )
