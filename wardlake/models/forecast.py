"""Monthly admission forecasts per condition, using a linear trend and yearly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.analytics.dashboards import fill_missing_months, monthly_counts
from wardlake.functions.months import month_label, month_start
from wardlake.sources.scratch import materialize_with_metrics

# Pseudocount added to observed and expected admissions to shrink seasonal factors towards 1.
_SEASONALITY_PRIOR = 30


def forecast_year(admissions: DataFrame, year: int) -> DataFrame:
    """Forecast monthly admissions for `year` from earlier years, alongside the actual counts.

    The slope is estimated within each calendar month across years, so seasonality does not bias
    it. A month's seasonal factor is the ratio of observed admissions to those predicted by the
    trend. All conditions are fitted at once using window aggregates.
    """
    forecast_start = (year - 1970) * 12
    counts, metrics = materialize_with_metrics(
        monthly_counts(admissions), first=F.min("month")
    )
    first_month = (
        forecast_start
        if metrics["first"] is None
        else min(metrics["first"], forecast_start)
    )
    condition_window = Window.partitionBy("medical_condition")
    season_window = Window.partitionBy("medical_condition", F.pmod("month", F.lit(12)))

    past_month = F.when(F.col("month") < forecast_start, F.col("month"))
    past_count = F.when(F.col("month") < forecast_start, F.col("admissions"))
    slope = F.try_divide(
        F.sum(F.col("offset") * past_count).over(condition_window),
        F.sum(F.col("offset") ** 2).over(condition_window),
    )
    centered_month = F.col("month") - F.avg(past_month).over(condition_window)
    trend = F.greatest(
        F.col("level") + F.coalesce(slope, F.lit(0)) * centered_month, F.lit(0)
    )
    observed, expected = (
        F.coalesce(F.sum(value).over(season_window), F.lit(0)) + _SEASONALITY_PRIOR
        for value in (
            past_count,
            F.when(F.col("month") < forecast_start, F.col("trend")),
        )
    )
    return (
        fill_missing_months(counts, first_month, forecast_start + 11)
        .withColumn("level", F.avg(past_count).over(condition_window))
        .withColumn("offset", past_month - F.avg(past_month).over(season_window))
        .withColumn("trend", trend)
        .withColumn("forecast_admissions", F.col("trend") * observed / expected)
        .where((F.col("month") >= forecast_start) & (F.col("level") > 0))
        .select(
            "medical_condition",
            month_label(month_start("month")).alias("admission_month"),
            F.col("admissions").alias("actual_admissions"),
            "forecast_admissions",
        )
    )
