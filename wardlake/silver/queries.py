"""Named queries for cleaning, data quality checks and key generation over a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.lake import Lake
from wardlake.operators.rows import deduplicate_with_counts
from wardlake.schema import CATEGORY_COLUMNS
from wardlake.silver import cleaning, jobs, keys, name_checks, quality
from wardlake.silver.inputs import clean_admissions, raw_admissions, valid_admissions
from wardlake.sources.inputs import read_input
from wardlake.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Columns shown for manual review of negative billing amounts.
REVIEW_COLUMNS = (
    "name",
    "age",
    "hospital",
    "medical_condition",
    "billing_amount",
    "admission_date",
    "discharge_date",
)


def silver_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize raw admission column names and types. Unparseable values become null."""
    return cleaning.conform(raw_admissions(spark, data_dir))


def silver_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed records and count the occurrences of each."""
    return deduplicate_with_counts(cleaning.conform(raw_admissions(spark, data_dir)))


def silver_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct typed records with no nulls or NaNs, before billing validation."""
    return cleaning.complete_records(raw_admissions(spark, data_dir))


def silver_clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the resulting silver table."""
    lake = Lake.temporary(spark)
    jobs.clean(lake, raw_admissions(spark, data_dir))
    return lake.silver_admissions.read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected raw rows with their rejection reason and failing column."""
    lake = Lake.temporary(spark)
    jobs.quarantine(lake, raw_admissions(spark, data_dir))
    return lake.quarantine.read()


def dq_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records retained and dropped at each cleaning stage."""
    return quality.stage_counts(raw_admissions(spark, data_dir))


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per column."""
    return quality.null_counts(raw_admissions(spark, data_dir))


def dq_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile age and billing ranges before billing validation."""
    return quality.numeric_profile(raw_admissions(spark, data_dir))


def dq_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose discharge date precedes their admission date."""
    return quality.invalid_dates(raw_admissions(spark, data_dir))


def dq_negative_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected for a negative billing amount, for review."""
    return cleaning.negative_billing(raw_admissions(spark, data_dir)).select(
        *REVIEW_COLUMNS
    )


def dq_stray_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistently cased or untrimmed category values, which split groups in the marts."""
    return quality.find_spelling_variants(
        clean_admissions(spark, data_dir, *CATEGORY_COLUMNS)
    )


def dq_repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names with more than one clean record, most frequent first."""
    name_counts_df, metrics = materialize_with_metrics(
        name_checks.records_per_name(clean_admissions(spark, data_dir, "name")),
        names=F.count("*"),
    )
    log.info("found %d distinct normalized names", metrics["names"])
    return name_checks.repeated_names(name_counts_df)


def dq_shared_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that are likely shared by multiple patients."""
    columns = ("name", "age", "gender", "blood_type", "admission_date")
    return name_checks.shared_name_conflicts(
        clean_admissions(spark, data_dir, *columns)
    )


def dq_tied_latest_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with records tied on the latest admission date, and the fields that differ."""
    return name_checks.tied_latest_admissions(clean_admissions(spark, data_dir))


def dq_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each key format preserves all records and uniquely identifies patients."""
    return keys.key_counts(clean_admissions(spark, data_dir, "name"))


def patient_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean admissions keyed by a hash of the patient name."""
    return keys.with_hash_keys(clean_admissions(spark, data_dir))


def patient_sequence_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential keys (P00001, P00002, ...) to all patients in name order."""
    return keys.assign_sequence_keys(
        keys.distinct_names(valid_admissions(spark, data_dir))
    )


def patient_fixed_width_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy six-character keys and the number of patients that collide on each."""
    return keys.fixed_width_keys(keys.distinct_names(valid_admissions(spark, data_dir)))


def patient_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new patients and return the full registry with an `is_new` flag."""
    lake = Lake.temporary(spark)
    existing_df = lake.patient_registry.overwrite(
        read_input(spark, data_dir, "patient_registry")
    )
    new_df = jobs.register_patients(lake, valid_admissions(spark, data_dir))
    existing_df = existing_df.withColumn("is_new", F.lit(False))
    return existing_df.unionByName(new_df.withColumn("is_new", F.lit(True)))


def patient_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map existing keys to those assigned by a full reload, which renumbers all patients."""
    registry_df = read_input(spark, data_dir, "patient_registry")
    return keys.crosswalk(registry_df, patient_sequence_keys(spark, data_dir))


def silver_keyed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean admission with its sequential patient key."""
    lake = Lake.temporary(spark)
    admissions_df = lake.silver_admissions.overwrite(clean_admissions(spark, data_dir))
    patient_count = jobs.renumber_patients(lake, admissions_df)
    log.info(
        "keyed %d records with %d distinct keys", admissions_df.count(), patient_count
    )
    return keys.with_keys(admissions_df, lake.patient_registry.read())


def silver_keyed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 keyed admissions to spot-check key assignment."""
    return keys.preview(valid_admissions(spark, data_dir))
