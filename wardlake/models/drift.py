"""Monthly feature drift of admissions relative to the training data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.months import month_label
from wardlake.operators.joins import skew_join
from wardlake.sources.scratch import materialize_with_metrics


def input_drift(
    admissions: DataFrame, cutoff: date, features: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) per string feature and month from `cutoff` on.

    The baseline is all admissions before `cutoff`. Add-one smoothing is applied on both sides to
    every value seen in the month or the baseline, so PSI stays finite when a value is absent from
    one side. As a rule of thumb, 0.1 warrants investigation and 0.25 calls for retraining.
    """
    month = F.when(F.col("admission_date") >= cutoff, month_label("admission_date"))
    counts, metrics = materialize_with_metrics(
        admissions.withColumn("admission_month", month)
        .unpivot("admission_month", list(features), "feature", "value")
        .groupBy("admission_month", "feature", "value")
        .count(),
        months=F.array_join(F.collect_set("admission_month"), " "),
    )
    months = F.array_remove(F.split(F.lit(metrics["months"]), " "), "")
    keys = ["admission_month", "feature"]
    baseline = counts.where(F.isnull("admission_month")).withColumn(
        keys[0], F.explode(months)
    )
    smoothed_counts = (
        counts.where(F.isnotnull("admission_month"))
        .selectExpr(*keys, "value", "count AS now", "0L AS before")
        .union(baseline.selectExpr(*keys, "value", "0L", "count"))
        .groupBy(*keys, "value")
        .agg(F.expr("sum(now) + 1 AS now"), F.expr("sum(before) + 1 AS before"))
    )
    totals = smoothed_counts.groupBy(*keys).agg(
        F.expr("sum(now) AS all_now"), F.expr("sum(before) AS all_before")
    )
    return (
        skew_join(smoothed_counts, totals, keys)
        .withColumns({"p": F.expr("now / all_now"), "b": F.expr("before / all_before")})
        .groupBy(*keys)
        .agg(
            F.expr("sum(now - 1) AS records"),
            F.expr("sum((p - b) * ln(p / b)) AS stability_index"),
        )
    )
