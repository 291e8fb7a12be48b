"""Validate incoming change feeds and derive change feeds from full exports."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.hashing import fingerprint
from wardlake.operators import scd2
from wardlake.operators.joins import apply_per_key, split_by_bloom_filter
from wardlake.schema import (
    NORMALIZED_NAME,
    PATIENT_KEY,
    PATIENTS,
    RECORD_COLUMNS,
    require_columns,
)
from wardlake.silver.cleaning import with_normalized_name
from wardlake.sources.scratch import materialize

# The patient table keyed by normalized name, for use before patient keys are assigned.
PATIENTS_BY_NAME = replace(PATIENTS, key=NORMALIZED_NAME)


def normalize_change_feed(changes: DataFrame) -> DataFrame:
    """Validate a feed's required columns and add defaults for missing optional ones.

    The end date and current flag default to an open version. `change_id` defaults to a hash of the
    row's values, which makes tie-breaking between conflicting changes arbitrary but deterministic.
    """
    required_columns = (PATIENT_KEY, *RECORD_COLUMNS, scd2.START)
    require_columns(changes, required_columns)
    defaults = {
        scd2.CHANGE_ID: fingerprint(required_columns)["high"],
        scd2.END: F.lit(scd2.OPEN_END),
        scd2.CURRENT: F.lit(True),
    }
    missing_columns = [
        value.alias(name)
        for name, value in defaults.items()
        if name not in changes.columns
    ]
    return changes.select("*", *missing_columns)


def latest_by_name(records: DataFrame) -> DataFrame:
    """Return the latest record for each normalized name as an open version."""
    return scd2.initial_versions(
        with_normalized_name(records), PATIENTS_BY_NAME, "admission_date"
    )


def classify_export(
    history: DataFrame, records: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each registered patient's latest record as an open version, with its merge action.

    Records are deduplicated by name before the registry join to avoid skew. Names that share a
    patient key are then deduplicated by key, reusing the shuffle that classification requires.
    """
    return _classify_registered(
        history, _latest_with_patient_key(with_normalized_name(records), registry)
    )


def materialize_merge_actions(
    history: DataFrame, records: DataFrame, registry: DataFrame
) -> DataFrame:
    """Materialize the same rows as `classify_export`. `records` should be cheap to scan.

    Records are shuffled once, by name. A key with a single name and no history must be new, so only
    the remaining keys are compared against the history.
    """
    normalized = with_normalized_name(records)
    latest = materialize(
        apply_per_key(
            normalized,
            NORMALIZED_NAME,
            lambda df: _latest_with_patient_key(df, registry),
        )
    )
    shared_keys = (
        registry.groupBy(PATIENT_KEY).count().where("count > 1").select(PATIENT_KEY)
    )
    keys_to_compare = history.select(PATIENT_KEY).union(materialize(shared_keys))
    possible_matches, new_records = split_by_bloom_filter(
        latest, keys_to_compare, [PATIENT_KEY]
    )
    classified = materialize(_classify_registered(history, possible_matches))
    return classified.unionByName(
        new_records.withColumn(scd2.ACTION, F.lit(scd2.Action.NEW_KEY))
    )


def detect_changes(
    history: DataFrame, records: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the latest records that would change `history`, labeled `new_key` or `new_version`."""
    changes = scd2.applied_changes(classify_export(history, records, registry))
    return changes.withColumnRenamed(scd2.ACTION, "change_type")


def _latest_with_patient_key(normalized: DataFrame, registry: DataFrame) -> DataFrame:
    latest = scd2.initial_versions(normalized, PATIENTS_BY_NAME, "admission_date")
    return latest.join(registry, NORMALIZED_NAME).select(*PATIENTS.columns)


def _classify_registered(history: DataFrame, keyed_records: DataFrame) -> DataFrame:
    candidates = scd2.initial_versions(keyed_records, PATIENTS, "admission_date")
    return scd2.decide(history, candidates, PATIENTS)
