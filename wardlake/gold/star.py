"""Star schema of all clean admissions: one fact table with foreign keys to six dimensions.

BI tools filter and group by these dimensions. Surrogate keys are assigned once and never change, so
saved filters and extracts remain valid when the schema is republished.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.lake import Lake
from wardlake.operators.compact import apply_with_packed_strings
from wardlake.operators.joins import can_broadcast, find_hot_keys, skew_join
from wardlake.operators.ranking import with_row_number
from wardlake.schema import (
    NORMALIZED_NAME,
    PATIENT_KEY,
    RECORD_COLUMNS,
    ValidationError,
)
from wardlake.session import run_concurrently
from wardlake.silver.cleaning import with_normalized_name
from wardlake.silver.jobs import register_patients
from wardlake.silver.keys import distinct_names
from wardlake.sources.scratch import compute_metrics

log = logging.getLogger(__name__)

FACTS = "fact_admissions"
PATIENTS = "dim_patient"
CALENDAR = "dim_calendar"

# Maps each foreign key in the fact table to its (dimension table, natural key column).
_SEQUENCE_KEY_DIMENSIONS = {
    "hospital_key": ("dim_hospital", "hospital"),
    "doctor_key": ("dim_doctor", "doctor"),
    "insurer_key": ("dim_insurer", "insurance_provider"),
    "condition_key": ("dim_condition", "medical_condition"),
}
_SURROGATE_KEY_DIMENSIONS = {
    PATIENT_KEY: (PATIENTS, NORMALIZED_NAME),
    **_SEQUENCE_KEY_DIMENSIONS,
}
_DATE_KEY_COLUMNS = {
    "admission_date_key": "admission_date",
    "discharge_date_key": "discharge_date",
}
FOREIGN_KEYS = (*_SURROGATE_KEY_DIMENSIONS, *_DATE_KEY_COLUMNS)

_NATURAL_KEY_COLUMNS = (
    *(column for _, column in _SURROGATE_KEY_DIMENSIONS.values()),
    *_DATE_KEY_COLUMNS.values(),
)
_FACT_VALUE_COLUMNS = tuple(
    name for name in RECORD_COLUMNS if name not in _NATURAL_KEY_COLUMNS
)


def publish_star(lake: Lake, admissions: DataFrame) -> int:
    """Update the dimensions, overwrite the fact table, validate both and return the fact count.

    `admissions` must be a materialized table of clean admissions. Patient keys come from the lake's
    registry, and new patients are registered. Dimensions are committed first, so readers never see
    an orphaned foreign key.
    """
    run_concurrently(
        lake.spark,
        partial(_write_patient_dimension, lake, admissions),
        partial(_write_date_dimension, lake, admissions),
        *[
            partial(_assign_surrogate_keys, lake, admissions, key)
            for key in _SEQUENCE_KEY_DIMENSIONS
        ],
    )
    dimensions = {
        column: lake.mart(name).read()
        for name, column in _SEQUENCE_KEY_DIMENSIONS.values()
    }
    dimensions[NORMALIZED_NAME] = lake.patient_registry.read()
    normalized = with_normalized_name(admissions.select(*RECORD_COLUMNS))
    facts = _join_dimensions(normalized, dimensions, replace=True)
    facts = facts.withColumns(
        {key: date_key(date_column) for key, date_column in _DATE_KEY_COLUMNS.items()}
    )
    lake.mart(FACTS).overwrite(facts.select(*FOREIGN_KEYS, *_FACT_VALUE_COLUMNS))
    return validate_star(lake, admissions.count())


def read_denormalized_facts(lake: Lake) -> DataFrame:
    """Read the fact table joined to its dimensions, keeping the foreign keys."""
    calendar = lake.mart(CALENDAR).read().select("date_key", "date")
    dimensions = {
        key: lake.mart(name).read()
        for key, (name, _) in _SURROGATE_KEY_DIMENSIONS.items()
    }
    dimensions |= {
        key: calendar.toDF(key, date_column)
        for key, date_column in _DATE_KEY_COLUMNS.items()
    }
    denormalized = _join_dimensions(lake.mart(FACTS).read(), dimensions)
    return denormalized.select(*FOREIGN_KEYS, *RECORD_COLUMNS, NORMALIZED_NAME)


def validate_star(lake: Lake, admissions: int) -> int:
    """Raise `ValidationError` unless there are `admissions` facts and each key matches exactly one row."""
    fact_count = lake.mart(FACTS).read().count()
    if fact_count != admissions or not _all_foreign_keys_resolve(lake):
        is_unresolved = " OR ".join(
            f"{name} IS NULL" for name in (*RECORD_COLUMNS, NORMALIZED_NAME)
        )
        unresolved_count = F.count_if(F.expr(is_unresolved))
        metrics = compute_metrics(
            read_denormalized_facts(lake), resolved=F.count("*"), lost=unresolved_count
        )
        raise ValidationError(
            f"{admissions} admissions gave {fact_count} facts that resolve to {metrics['resolved']} rows,"
            f" {metrics['lost']} of them with a key that its dimension lacks"
        )
    log.info("published %d facts", fact_count)
    return fact_count


def date_key(date_column: str) -> Column:
    """Convert a date to a yyyyMMdd integer key, e.g. 20240229."""
    return (
        F.year(date_column) * 10_000
        + F.month(date_column) * 100
        + F.dayofmonth(date_column)
    )


def _all_foreign_keys_resolve(lake: Lake) -> bool:
    """Check referential integrity one key column at a time, and that no fact value is null."""
    facts = lake.mart(FACTS).read()
    calendar = lake.mart(CALENDAR).read()
    dimensions = {
        key: lake.mart(name).read().select(key, column)
        for key, (name, column) in _SURROGATE_KEY_DIMENSIONS.items()
    } | dict.fromkeys(_DATE_KEY_COLUMNS, calendar.select("date_key", "date"))
    violations = [
        _find_invalid_keys(facts.select(key), dimension)
        for key, dimension in dimensions.items()
    ]
    violations.append(
        facts.where(" OR ".join(f"{name} IS NULL" for name in _FACT_VALUE_COLUMNS))
    )
    return not any(run_concurrently(lake.spark, *[df.count for df in violations]))


def _find_invalid_keys(foreign_keys: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return foreign keys that are null, unmatched, ambiguous or resolve to a null dimension value."""
    fact_keys = foreign_keys.toDF("key").selectExpr(
        "key", "true AS is_used", "0 AS weight"
    )
    dimension_keys = dimension.toDF("key", "value").selectExpr(
        "key", "false", "if(value IS NULL, 2, 1)"
    )
    is_invalid = F.expr(
        "bool_or(is_used) AND (key IS NULL OR sum(weight) <> 1) AS is_faulty"
    )
    return (
        fact_keys.union(dimension_keys)
        .groupBy("key")
        .agg(is_invalid)
        .where("is_faulty")
    )


def _join_dimensions(
    df: DataFrame, dimensions: Mapping[str, DataFrame], replace: bool = False
) -> DataFrame:
    """Left-join a materialized `df` to each dimension, dropping the join keys if `replace` is set.

    Joins are ordered so that rows are shuffled at their narrowest: broadcast dimensions go first
    when surrogate keys replace strings, and last when strings are added.
    """
    counts = run_concurrently(
        df.sparkSession, *[dimension.count for dimension in dimensions.values()]
    )
    row_counts = dict(zip(dimensions, counts))

    def join_all(joined: DataFrame) -> DataFrame:
        for join_key in sorted(row_counts, key=row_counts.get, reverse=not replace):
            hot_keys = (
                None
                if can_broadcast(df, row_counts[join_key])
                else find_hot_keys(df, [join_key])
            )
            joined = skew_join(
                joined,
                dimensions[join_key],
                [join_key],
                "left",
                hot_keys,
                row_counts[join_key],
            )
            joined = joined.drop(join_key) if replace else joined
        return joined

    return apply_with_packed_strings(df, dimensions, join_all)


def _write_patient_dimension(lake: Lake, admissions: DataFrame) -> None:
    """Write one row per patient key, using the minimum name if an imported registry has several."""
    register_patients(lake, admissions)
    patients = lake.patient_registry.read().join(
        distinct_names(admissions), NORMALIZED_NAME
    )
    canonical_name = F.min(NORMALIZED_NAME).alias(NORMALIZED_NAME)
    lake.mart(PATIENTS).overwrite(patients.groupBy(PATIENT_KEY).agg(canonical_name))


def _assign_surrogate_keys(lake: Lake, admissions: DataFrame, key: str) -> None:
    """Append new values to a dimension, with sequential keys starting after its current maximum."""
    table_name, natural_key = _SEQUENCE_KEY_DIMENSIONS[key]
    dimension = lake.mart(table_name)
    dimension.create_if_missing(f"{key} bigint, {natural_key} string")
    max_key = compute_metrics(dimension.read(), key=F.max(key))["key"] or 0
    new_values = (
        admissions.select(natural_key)
        .distinct()
        .join(dimension.read(), natural_key, "left_anti")
    )
    numbered = with_row_number(new_values, [natural_key], key)
    dimension.append(numbered.select((F.col(key) + max_key).alias(key), natural_key))


def _write_date_dimension(lake: Lake, admissions: DataFrame) -> None:
    """Write one row per day across the range of admission and discharge dates (at most 3.7 million)."""
    date_columns = list(_DATE_KEY_COLUMNS.values())
    min_date = F.min(F.least(*date_columns))
    max_date = F.max(F.greatest(*date_columns))
    date_range = admissions.agg(F.sequence(min_date, max_date).alias("days"))
    calendar = date_range.select(F.explode("days").alias("date")).select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayname("date").alias("weekday"),
    )
    lake.mart(CALENDAR).overwrite(calendar)
