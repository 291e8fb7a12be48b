"""Named gold-layer queries over the patient table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.gold import jobs, marts, refresh, restatements, star
from wardlake.history.inputs import (
    create_lake_with_history,
    patient_changes,
    patient_history,
)
from wardlake.lake import Lake
from wardlake.operators.scd2 import current_versions
from wardlake.schema import NORMALIZED_NAME, PATIENT_KEY
from wardlake.silver.inputs import clean_admissions
from wardlake.sources.inputs import read_input


def gold_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each patient."""
    return marts.patient_summary(_read_current_versions(spark, data_dir))


def gold_hospital_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current patient count, average age and billing metrics per hospital."""
    return marts.HOSPITAL_ANALYTICS.of(_read_current_versions(spark, data_dir))


def gold_condition_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current patient count, average age and billing metrics per medical condition."""
    return marts.CONDITION_ANALYTICS.of(_read_current_versions(spark, data_dir))


def gold_insurance_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current patient count and billing metrics per insurer."""
    return marts.INSURANCE_ANALYTICS.of(_read_current_versions(spark, data_dir))


def gold_monthly_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current patient count and billing metrics per admission month."""
    return marts.MONTHLY_ADMISSION.of(_read_current_versions(spark, data_dir))


def gold_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current patient count and billing metrics per admission type."""
    return marts.ADMISSION_TYPE.of(_read_current_versions(spark, data_dir))


def gold_hospital_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hospitals by current patient count."""
    return marts.HOSPITAL_RANKING.of(_read_current_versions(spark, data_dir))


def gold_publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the seven marts, and return their row and patient counts."""
    lake = Lake.temporary(spark)
    jobs.publish_marts(lake, patient_history(spark, data_dir))
    return jobs.mart_counts(lake)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed and return the inserted, updated and deleted hospital mart rows."""
    lake = create_lake_with_history(spark, data_dir)
    return refresh.merge_and_refresh(lake, patient_changes(spark, data_dir))


def gold_rank_movement(
    spark: SparkSession,
    data_dir: str,
    before: date = date(2023, 12, 31),
    after: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the change in each hospital's rank between two dates."""
    return restatements.compute_rank_changes(
        patient_history(spark, data_dir), before, after
    )


def gold_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the insurer mart as of each historical month end."""
    return restatements.month_end_snapshots(patient_history(spark, data_dir))


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all clean admissions as a star schema and return the denormalized facts."""
    lake = Lake.temporary(spark)
    registry = read_input(spark, data_dir, "patient_registry")
    lake.patient_registry.overwrite(registry.select(NORMALIZED_NAME, PATIENT_KEY))
    star.publish_star(
        lake, lake.silver_admissions.overwrite(clean_admissions(spark, data_dir))
    )
    return star.read_denormalized_facts(lake).drop(NORMALIZED_NAME)


def _read_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(patient_history(spark, data_dir))
