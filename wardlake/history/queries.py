"""Named queries on the SCD2 patient table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.history import jobs
from wardlake.history.changes import detect_changes
from wardlake.history.inputs import (
    create_lake_with_history,
    patient_changes,
    patient_history,
)
from wardlake.history.lookups import FIRST_KEY, billing_history, with_key_and_version
from wardlake.history.registry import find_registry_mismatches
from wardlake.lake import Lake
from wardlake.operators import scd2
from wardlake.operators.joins import skew_join
from wardlake.schema import PATIENTS
from wardlake.silver.inputs import clean_admissions, valid_admissions
from wardlake.sources.inputs import read_input
from wardlake.sources.scratch import materialize


def silver_scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw admissions, assign keys and load each patient's latest record as the first version."""
    lake = Lake.temporary(spark)
    jobs.load_latest(lake, materialize(valid_admissions(spark, data_dir)))
    return lake.patient_scd.read()


def scd2_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the patient table with one version per patient and admission date."""
    lake = Lake.temporary(spark)
    jobs.load_full_history(lake, materialize(valid_admissions(spark, data_dir)))
    return lake.patient_scd.read()


def silver_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed with the safe merge and return the updated patient table."""
    lake = create_lake_with_history(spark, data_dir)
    jobs.merge_changes(lake, patient_changes(spark, data_dir))
    return lake.patient_scd.read()


def scd2_merge_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last change per key without guards, to reproduce a table during a migration."""
    lake = create_lake_with_history(spark, data_dir)
    jobs.merge_changes_unguarded(lake, patient_changes(spark, data_dir))
    return lake.patient_scd.read()


def scd2_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed, backfilling late-arriving changes at their effective dates."""
    lake = create_lake_with_history(spark, data_dir)
    jobs.backfill_changes(lake, patient_changes(spark, data_dir))
    return lake.patient_scd.read()


def scd2_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored patient table with one consistent timeline per patient."""
    lake = create_lake_with_history(spark, data_dir)
    jobs.repair(lake)
    return lake.patient_scd.read()


def scd2_merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the safe merge would handle each change, without modifying the table."""
    history = patient_history(spark, data_dir)
    changes = patient_changes(spark, data_dir)
    return scd2.explain_changes(history, changes, PATIENTS)


def scd2_merge_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose rows differ between the unguarded merge and the safe merge."""
    changes = patient_changes(spark, data_dir)
    keys = changes.select(PATIENTS.key).distinct()
    history = materialize(
        skew_join(patient_history(spark, data_dir), keys, keys.columns, "left_semi")
    )
    unguarded = scd2.merge_unguarded(history, changes, PATIENTS)
    return scd2.differences(
        unguarded, scd2.merge(history, changes, PATIENTS), PATIENTS
    ).toDF(
        PATIENTS.key, "only_unguarded", "only_safe", "current_unguarded", "current_safe"
    )


def scd2_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed for registered patients from the raw admissions."""
    registry = read_input(spark, data_dir, "patient_registry")
    admissions = valid_admissions(spark, data_dir)
    return detect_changes(patient_history(spark, data_dir), admissions, registry)


def scd2_key_history(
    spark: SparkSession, data_dir: str, key: str = FIRST_KEY
) -> DataFrame:
    """Return all versions of one patient, ordered by start date."""
    return billing_history(patient_history(spark, data_dir), key)


def scd2_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions from the patient table."""
    return scd2.current_versions(patient_history(spark, data_dir))


def scd2_snapshot_at_date(
    spark: SparkSession, data_dir: str, day: date = date(2023, 12, 31)
) -> DataFrame:
    """Return a point-in-time snapshot of the patient table as of `day`."""
    return scd2.snapshot(patient_history(spark, data_dir), PATIENTS, day)


def scd2_asof_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned admission to the patient version valid on its admission date."""
    registry = read_input(spark, data_dir, "patient_registry")
    admissions = materialize(clean_admissions(spark, data_dir))
    return with_key_and_version(admissions, registry, patient_history(spark, data_dir))


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SCD2 integrity violations in the stored history, by patient."""
    return scd2.integrity_faults(patient_history(spark, data_dir), PATIENTS)


def scd2_registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that are missing from the patient table or the registry, or whose names differ."""
    registry = read_input(spark, data_dir, "patient_registry")
    return find_registry_mismatches(patient_history(spark, data_dir), registry)


def scd2_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient attribute change with its date, old value and new value."""
    return scd2.change_log(patient_history(spark, data_dir), PATIENTS)
