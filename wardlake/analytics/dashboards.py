"""Precomputed dashboard tables. Functions take cleaned admissions unless noted otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions import money
from wardlake.functions.months import month_label, month_number, month_start
from wardlake.functions.names import normalize_text
from wardlake.operators import scd2
from wardlake.operators.joins import skew_join
from wardlake.schema import NORMALIZED_NAME, PATIENT_KEY, PATIENTS
from wardlake.silver.cleaning import with_normalized_name
from wardlake.sources.scratch import materialize, materialize_with_metrics

CUBE_CATEGORIES = ("medical_condition", "insurance_provider", "admission_type")
CUBE_DIMENSIONS = ("admission_year", *CUBE_CATEGORIES)

# `array_distinct` compares structs pairwise, so only use it on small arrays.
_SMALL_CELL_COUNT = 64


def billing_cube(admissions_df: DataFrame) -> DataFrame:
    """Build a cube of admissions, exact distinct patients and billing over `CUBE_DIMENSIONS`.

    Dimensions outside a grouping set are null. The exact sums are wide, so they are aggregated
    per cube cell rather than per patient. Distinct patients are counted separately.
    """
    billing_df = materialize(
        with_normalized_name(admissions_df)
        .withColumn("admission_year", F.year("admission_date"))
        .select(NORMALIZED_NAME, *CUBE_DIMENSIONS, "billing_amount")
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("admissions", *money.SUM_PART_COLUMNS)
    ]
    cube_df = (
        money.with_sum_parts(billing_df, "billing_amount")
        .withColumn("admissions", F.lit(1))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*sum_exprs)
        .cube(*CUBE_DIMENSIONS)
        .agg(F.grouping_id().alias("subset"), *sum_exprs)
        .unionByName(_additive_patient_counts(billing_df), allowMissingColumns=True)
        .groupBy("subset", *CUBE_DIMENSIONS)
        .agg(*sum_exprs, F.sum("patients").alias("patients"))
        .drop("subset")
    )
    return money.with_total_and_mean(cube_df, "total_billing", "average_billing").drop(
        *money.SUM_PART_COLUMNS
    )


def _additive_patient_counts(billing_df: DataFrame) -> DataFrame:
    """Return partial counts that sum to the distinct `patients` per grouping ID (`subset`) and cell.

    A cube with a distinct count expands every patient into sixteen grouping sets. Instead, each
    patient's cells are rolled up and deduplicated within an array, so tasks hold only one count
    per cell. Patient names in more than `_SMALL_CELL_COUNT` cells fall back to a regular cube.
    """
    patient_cells_df = (
        billing_df.select(NORMALIZED_NAME, *CUBE_DIMENSIONS)
        .distinct()
        .groupBy(NORMALIZED_NAME)
        .agg(F.collect_list(F.struct(*CUBE_DIMENSIONS)).alias("cells"))
    )
    rollup_fields_sql = ", ".join(
        f"if(getbit(subset, {bit}) = 0, cell.{name}, NULL) AS {name}"
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    )
    array_counts_df = (
        patient_cells_df.where(F.size("cells") <= _SMALL_CELL_COUNT)
        .selectExpr(
            "cells",
            f"explode(sequence(0L, {2 ** len(CUBE_DIMENSIONS) - 1}L)) AS subset",
        )
        .selectExpr(
            "subset", f"transform(cells, cell -> struct({rollup_fields_sql})) AS cells"
        )
        .selectExpr("subset", "inline(array_distinct(cells))")
        .groupBy("subset", *CUBE_DIMENSIONS)
        .agg(F.count("*").alias("patients"))
    )
    fallback_counts_df = (
        patient_cells_df.where(F.size("cells") > _SMALL_CELL_COUNT)
        .select(NORMALIZED_NAME, F.inline("cells"))
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().alias("subset"),
            F.count_distinct(NORMALIZED_NAME).alias("patients"),
        )
    )
    return array_counts_df.unionByName(fallback_counts_df)


def monthly_counts(admissions_df: DataFrame) -> DataFrame:
    """Count admissions per condition and `month`, where `month` is a `month_number` value."""
    month = month_number("admission_date").alias("month")
    return admissions_df.groupBy("medical_condition", month).agg(
        F.count("*").alias("admissions")
    )


def fill_missing_months(
    counts_df: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Zero-fill `monthly_counts` output for each condition from `first_month` through `last_month`."""
    months = F.explode(F.sequence(F.lit(first_month), F.lit(last_month))).alias("month")
    calendar_df = counts_df.select("medical_condition").distinct().select("*", months)
    return calendar_df.join(counts_df, ["medical_condition", "month"], "left").fillna(
        {"admissions": 0}
    )


def monthly_trend(admissions_df: DataFrame) -> DataFrame:
    """Return monthly admission counts per condition, including months with no admissions.

    Includes month-over-month and year-over-year changes and a three-month trailing average.
    """
    counts_df, month_range = materialize_with_metrics(
        monthly_counts(admissions_df), first=F.min("month"), last=F.max("month")
    )
    month_window = Window.partitionBy("medical_condition").orderBy("month")
    return fill_missing_months(
        counts_df, month_range["first"] or 0, month_range["last"] or 0
    ).select(
        "medical_condition",
        month_label(month_start("month")).alias("admission_month"),
        "admissions",
        (F.col("admissions") - F.lag("admissions", 1).over(month_window)).alias(
            "month_change"
        ),
        (F.col("admissions") - F.lag("admissions", 12).over(month_window)).alias(
            "year_change"
        ),
        F.avg("admissions")
        .over(month_window.rowsBetween(-2, 0))
        .alias("trailing_average"),
    )


def top_hospitals(admissions_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` hospitals by admissions per condition and year, breaking ties by name.

    Spark applies the top-N limit within each task before shuffling for the ranking window.
    """
    group_columns = ["medical_condition", "admission_year"]
    counts_df = materialize(
        admissions_df.withColumn("admission_year", F.year("admission_date"))
        .groupBy(*group_columns, "hospital")
        .agg(F.count("*").alias("admissions"))
    )
    rank_window = Window.partitionBy(*group_columns).orderBy(
        F.desc("admissions"), "hospital"
    )
    rank = F.row_number().over(rank_window)
    top_hospitals_df = counts_df.withColumn("place", rank).where(
        F.col("place") <= top_n
    )
    totals_df = counts_df.groupBy(*group_columns).agg(
        F.sum("admissions").alias("total")
    )
    return top_hospitals_df.join(totals_df, group_columns).selectExpr(
        *group_columns, "place", "hospital", "admissions", "admissions / total AS share"
    )


def medication_result_shares(admissions_df: DataFrame) -> DataFrame:
    """Compute each test result's share per condition and medication, and per condition overall."""
    group_columns = ["medical_condition", "medication", "test_results"]
    counts_df = materialize(
        admissions_df.groupBy(*group_columns).agg(F.count("*").alias("admissions"))
    )
    subtotal_keys = {
        "medicated": ["medical_condition", "medication"],
        "with_result": ["medical_condition", "test_results"],
        "with_condition": ["medical_condition"],
    }
    joined_df = counts_df
    for name, keys in subtotal_keys.items():
        joined_df = skew_join(
            joined_df,
            counts_df.groupBy(*keys).agg(F.sum("admissions").alias(name)),
            keys,
        )
    return joined_df.selectExpr(
        *group_columns,
        "admissions",
        "admissions / medicated AS share",
        "with_result / with_condition AS condition_share",
    )


def insurer_switches(history_df: DataFrame) -> DataFrame:
    """Count yearly switches between insurers in the SCD2 table, ignoring case and surrounding spaces."""
    versions_df = (
        scd2.preferred_versions(history_df, PATIENTS.up_to("insurance_provider"))
        .select(
            PATIENT_KEY,
            scd2.START,
            normalize_text("insurance_provider").alias("to_insurer"),
        )
        .dropna()
    )
    return (
        versions_df.withColumn(
            "from_insurer", F.lag("to_insurer").over(PATIENTS.timeline)
        )
        .where("from_insurer <> to_insurer")
        .groupBy(F.year(scd2.START).alias("switch_year"), "from_insurer", "to_insurer")
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct(PATIENT_KEY).alias("patients"),
        )
    )
