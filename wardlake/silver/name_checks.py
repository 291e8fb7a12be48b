"""Reports on how reliably names identify patients in the clean admissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.names import normalize_text
from wardlake.operators.rows import first_per_group, latest
from wardlake.schema import NORMALIZED_NAME, RECORD_COLUMNS
from wardlake.silver.cleaning import with_normalized_name

_IDENTITY_COLUMNS = ("gender", "blood_type")


def records_per_name(admissions_df: DataFrame) -> DataFrame:
    """Count the `records` for each normalized name."""
    normalized_df = with_normalized_name(admissions_df)
    return normalized_df.groupBy(NORMALIZED_NAME).agg(F.count("*").alias("records"))


def repeated_names(name_counts_df: DataFrame) -> DataFrame:
    """Filter `records_per_name` output to names with multiple records, most frequent first."""
    return name_counts_df.where("records > 1").orderBy(
        F.desc("records"), NORMALIZED_NAME
    )


def shared_name_conflicts(admissions_df: DataFrame) -> DataFrame:
    """Find names with conflicting gender, blood type or birth year, suggesting different patients.

    A birth year derived from age can be off by one, so a one-year spread is not a conflict.
    """
    birth_year = F.year("admission_date") - F.col("age").cast("bigint")
    profiles_df = (
        with_normalized_name(admissions_df)
        .groupBy(
            NORMALIZED_NAME,
            *[normalize_text(name).alias(name) for name in _IDENTITY_COLUMNS],
        )
        .agg(
            F.count("*").alias("records"),
            F.min(birth_year).alias("earliest_birth"),
            F.max(birth_year).alias("latest_birth"),
        )
    )
    return (
        profiles_df.groupBy(NORMALIZED_NAME)
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("gender").alias("genders"),
            F.count_distinct("blood_type").alias("blood_types"),
            (F.max("latest_birth") - F.min("earliest_birth")).alias(
                "birth_year_spread"
            ),
        )
        .where("greatest(genders, blood_types, birth_year_spread) > 1")
    )


def tied_latest_admissions(admissions_df: DataFrame) -> DataFrame:
    """Find patients with records tied on their latest admission date and list differing columns.

    Column order is the only tie-breaker for the current version, so these patients should be
    checked for corrections and may have a different current version in other systems.
    """
    column_diffs_sql = ", ".join(
        f"if(min(xxhash64({name})) < max(xxhash64({name})), '{name}', NULL)"
        for name in RECORD_COLUMNS
    )
    daily_df = (
        with_normalized_name(admissions_df)
        .groupBy(NORMALIZED_NAME, "admission_date")
        .agg(
            F.count("*").alias("records"),
            F.expr(f"concat_ws(', ', {column_diffs_sql})").alias("differing_columns"),
        )
    )
    return first_per_group(daily_df, [NORMALIZED_NAME], latest("admission_date")).where(
        "records > 1"
    )
