"""Reports on stays: clean admissions with a discharge date on or after the admission date.

The data can be heavily skewed: a placeholder name or a large hospital may account for a third of
all stays. To avoid self-joins, stays are aggregated per day before window functions are applied.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.months import month_label, month_number, month_start
from wardlake.operators.joins import skew_join
from wardlake.operators.quantiles import histogram_quantile
from wardlake.schema import NORMALIZED_NAME
from wardlake.silver.cleaning import has_valid_stay_dates, with_normalized_name
from wardlake.sources.scratch import materialize

READMISSION_DAYS = 30
DISCHARGE_KEY = (NORMALIZED_NAME, "discharge_date")


def stays_with_normalized_name(admissions: DataFrame) -> DataFrame:
    """Filter clean admissions to valid stays and add the patient's normalized name."""
    return with_normalized_name(admissions.where(has_valid_stay_dates()))


def length_of_stay(admissions: DataFrame) -> DataFrame:
    """Compute length of stay and billing per night by condition and admission type.

    Quantiles are exact and computed from a histogram.
    """
    group_keys = ["medical_condition", "admission_type"]
    group_window = Window.partitionBy(*group_keys)
    histogram = (
        admissions.where(has_valid_stay_dates())
        .groupBy(
            *group_keys, F.datediff("discharge_date", "admission_date").alias("nights")
        )
        .agg(F.count("*").alias("stays"), F.sum("billing_amount").alias("billed"))
        .withColumn("total", F.sum("stays").over(group_window))
        .withColumn("reached", F.sum("stays").over(group_window.orderBy("nights")))
    )
    total_nights = F.sum(F.col("nights") * F.col("stays"))
    return histogram.groupBy(*group_keys).agg(
        F.sum("stays").alias("stays"),
        (total_nights / F.sum("stays")).alias("average_nights"),
        histogram_quantile("nights", 0.5).alias("median_nights"),
        histogram_quantile("nights", 0.9).alias("p90_nights"),
        F.max("nights").alias("maximum_nights"),
        F.try_divide(F.sum("billed"), total_nights).alias("billing_per_night"),
    )


def summarize_discharges(
    stays: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute a readmission flag and a running discharge count for each `DISCHARGE_KEY`.

    Expects the output of `stays_with_normalized_name`. `readmitted` is true if any stay begins 1 to
    `within_days` days later. `discharges_so_far` counts the patient's distinct discharge dates up
    to and including this one, so it depends only on completed stays.
    """
    unpivot_dates_sql = (
        "stack(2, admission_date, true, discharge_date, false) AS (day, admits)"
    )
    daily_events = (
        stays.selectExpr(NORMALIZED_NAME, unpivot_dates_sql)
        .groupBy(NORMALIZED_NAME, "day")
        .agg(F.max("admits").alias("admits"), (~F.min("admits")).alias("discharges"))
    )
    patient_window = Window.partitionBy(NORMALIZED_NAME).orderBy("day")
    next_admission = F.expr("lead(if(admits, day, NULL)) IGNORE NULLS").over(
        patient_window
    )
    is_readmitted = F.datediff(next_admission, "day") <= within_days
    discharges = daily_events.select(
        NORMALIZED_NAME,
        F.col("day").alias("discharge_date"),
        "discharges",
        F.coalesce(is_readmitted, F.lit(False)).alias("readmitted"),
        F.count_if("discharges").over(patient_window).alias("discharges_so_far"),
    )
    return discharges.where("discharges").drop("discharges")


def readmission_rates(
    admissions: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute the fraction of each hospital's stays followed by a readmission to any hospital."""
    stays = materialize(
        stays_with_normalized_name(admissions).select(
            *DISCHARGE_KEY, "admission_date", "hospital"
        )
    )
    return (
        skew_join(stays, summarize_discharges(stays, within_days), DISCHARGE_KEY)
        .groupBy("hospital")
        .agg(F.count("*").alias("stays"), F.count_if("readmitted").alias("readmitted"))
        .withColumn("readmission_rate", F.col("readmitted") / F.col("stays"))
    )


def care_episodes(admissions: DataFrame) -> DataFrame:
    """Merge each patient's overlapping stays and same-day transfers into one row per episode."""
    admission_key = [NORMALIZED_NAME, "admission_date"]
    stays = materialize(
        stays_with_normalized_name(admissions).select(
            *admission_key, "discharge_date", "hospital", "billing_amount"
        )
    )
    patient_window = Window.partitionBy(NORMALIZED_NAME).orderBy("admission_date")
    max_prior_discharge = F.max("last_day").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = max_prior_discharge.isNull() | (
        F.col("admission_date") > max_prior_discharge
    )
    episode_starts = (
        stays.groupBy(*admission_key)
        .agg(F.max("discharge_date").alias("last_day"))
        .withColumn("opening", F.when(is_new_episode, F.col("admission_date")))
        .select(
            *admission_key, F.max("opening").over(patient_window).alias("episode_start")
        )
    )
    return (
        skew_join(stays, episode_starts, admission_key)
        .groupBy(NORMALIZED_NAME, "episode_start")
        .agg(
            F.max("discharge_date").alias("episode_end"),
            F.count("*").alias("stays"),
            F.count_distinct("hospital").alias("hospitals"),
            F.sum("billing_amount").alias("total_billing"),
        )
    )


def bed_occupancy(admissions: DataFrame) -> DataFrame:
    """Compute bed nights and peak occupancy per hospital and month, excluding the discharge day.

    Instead of exploding stays into one row per night, a running sum of admissions and discharges
    yields intervals of constant occupancy, which are then split at month boundaries.
    """
    hospital_window = Window.partitionBy("hospital").orderBy("day")
    occupancy_intervals = (
        admissions.where("discharge_date > admission_date")
        .selectExpr(
            "hospital",
            "stack(2, admission_date, 1, discharge_date, -1) AS (day, change)",
        )
        .groupBy("hospital", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("beds", F.sum("change").over(hospital_window))
        .withColumn("last_day", F.date_sub(F.lead("day").over(hospital_window), 1))
        .where("beds > 0")
    )
    months = F.explode(F.sequence(month_number("day"), month_number("last_day")))
    first_day = F.greatest("day", month_start("month"))
    last_day = F.least("last_day", F.last_day(month_start("month")))
    peak_sort_key = F.struct((-F.col("beds")).alias("order"), first_day.alias("day"))
    return (
        occupancy_intervals.withColumn("month", months)
        .groupBy("hospital", "month")
        .agg(
            F.sum(F.col("beds") * (F.datediff(last_day, first_day) + 1)).alias(
                "bed_nights"
            ),
            F.max("beds").alias("peak_beds"),
            F.min(peak_sort_key)["day"].alias("peak_date"),
        )
        .withColumn("month", month_label(month_start("month")))
        .withColumnRenamed("month", "occupancy_month")
    )
