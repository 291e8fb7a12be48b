"""Reconciliation between the patient table and the key registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators import scd2
from wardlake.operators.rows import first_per_group, latest
from wardlake.schema import NORMALIZED_NAME, PATIENT_KEY
from wardlake.silver.cleaning import with_normalized_name


def rebuild_registry(history: DataFrame) -> DataFrame:
    """Rebuild a missing key registry from the patient table.

    Each key was issued for the earliest name in its history. If several keys share the same
    earliest name, that name maps to the smallest key.
    """
    version_names = _select_version_names(history).dropna()
    earliest_names = first_per_group(version_names, [PATIENT_KEY], F.col(scd2.START))
    return earliest_names.groupBy(NORMALIZED_NAME).agg(
        F.min(PATIENT_KEY).alias(PATIENT_KEY)
    )


def find_registry_mismatches(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Return keys that are inconsistent between the two tables, classified by `problem`:

    - `unregistered`: the key has versions but no registry entry, so the next load would issue
      the patient a new key;
    - `no_history`: the key is registered but has no version;
    - `renamed`: the name in its latest version is null or differs from the registered name.
    """
    latest_versions = first_per_group(
        _select_version_names(history), [PATIENT_KEY], latest(scd2.START)
    )
    latest_names = latest_versions.withColumnRenamed(NORMALIZED_NAME, "latest_name")
    registered_names = registry.select(
        PATIENT_KEY, F.col(NORMALIZED_NAME).alias("registered_name")
    )
    problem = (
        F.when(F.isnull("registered_name"), "unregistered")
        .when(F.isnull(scd2.START), "no_history")
        .when(F.expr("NOT latest_name <=> registered_name"), "renamed")
    )
    return (
        latest_names.join(registered_names, PATIENT_KEY, "full")
        .select(PATIENT_KEY, problem.alias("problem"), "registered_name", "latest_name")
        .where(F.isnotnull("problem"))
    )


def _select_version_names(history: DataFrame) -> DataFrame:
    return with_normalized_name(history).select(
        PATIENT_KEY, scd2.START, NORMALIZED_NAME
    )
