"""Patient surrogate keys. A registry maps each normalized name, the natural key, to its key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.names import (
    fixed_width_key,
    hash_key,
    key_number,
    normalize_text,
    sequence_key,
)
from wardlake.operators.compact import apply_with_packed_strings
from wardlake.operators.joins import skew_join
from wardlake.operators.ranking import with_row_number
from wardlake.operators.rows import distinct_rows
from wardlake.schema import NORMALIZED_NAME, PATIENT_KEY
from wardlake.silver.cleaning import with_normalized_name
from wardlake.silver.name_checks import records_per_name

PREVIEW_COLUMNS = (PATIENT_KEY, "name", "age", "hospital", "admission_date")
PREVIEW_ROWS = 20


def distinct_names(df: DataFrame) -> DataFrame:
    """Return the distinct normalized names in `df`."""
    return with_normalized_name(df).select(NORMALIZED_NAME).distinct()


def with_hash_keys(df: DataFrame) -> DataFrame:
    """Prepend a hash-based patient key that is stable across loads and needs no registry."""
    return df.select(hash_key(normalize_text("name")).alias(PATIENT_KEY), "*")


def assign_sequence_keys(names_df: DataFrame, after: int = 0) -> DataFrame:
    """Assign sequential keys to distinct names in code point order, starting at `after + 1`."""
    key = sequence_key(F.col("number") + after).alias(PATIENT_KEY)
    return with_row_number(names_df, [NORMALIZED_NAME], "number").select(
        NORMALIZED_NAME, key
    )


def assign_new_keys(registry_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return registry rows for unregistered names, continuing from the highest existing key.

    Gaps are never filled, so a retired key cannot be reassigned to another patient.
    """
    max_key_number = registry_df.agg(F.max(key_number(PATIENT_KEY))).first()[0] or 0
    new_names_df = distinct_names(df).join(registry_df, NORMALIZED_NAME, "left_anti")
    return assign_sequence_keys(new_names_df, after=max_key_number)


def with_keys(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Prepend each record's registry key, replacing any existing key. Unmatched names get null."""
    df = df.drop(PATIENT_KEY)
    keyed_df = apply_with_packed_strings(
        df,
        ["name"],
        lambda packed_df: skew_join(
            with_normalized_name(packed_df), registry_df, [NORMALIZED_NAME], "left"
        ),
    )
    return keyed_df.select(PATIENT_KEY, *df.columns)


def preview(df: DataFrame) -> DataFrame:
    """Return the first `PREVIEW_ROWS` distinct records in `assign_sequence_keys` key order.

    A name's sequence number depends only on the preceding names, and every name has a record, so
    only the first names are numbered and broadcast, and only their records are shuffled.
    """
    preview_names_df = distinct_names(df).orderBy(NORMALIZED_NAME).limit(PREVIEW_ROWS)
    preview_keys_df = F.broadcast(assign_sequence_keys(preview_names_df))
    keyed_df = with_normalized_name(df).join(preview_keys_df, NORMALIZED_NAME)
    return (
        distinct_rows(keyed_df, *PREVIEW_COLUMNS)
        .orderBy(*PREVIEW_COLUMNS)
        .limit(PREVIEW_ROWS)
    )


def fixed_width_keys(names_df: DataFrame) -> DataFrame:
    """Return each name's legacy six-character key and the number of names sharing that key.

    There are at most 99,999 such keys, which bounds the broadcast size.
    """
    keys_df = with_row_number(names_df, [NORMALIZED_NAME], "number").select(
        NORMALIZED_NAME, fixed_width_key(F.col("number")).alias(PATIENT_KEY)
    )
    counts_df = keys_df.groupBy(PATIENT_KEY).agg(F.count("*").alias("names_sharing"))
    return keys_df.join(F.broadcast(counts_df), PATIENT_KEY).select(
        *keys_df.columns, "names_sharing"
    )


def key_counts(admissions_df: DataFrame) -> DataFrame:
    """Count keyed records, distinct keys and patients lost to collisions for each key format."""
    patients_df = with_row_number(
        records_per_name(admissions_df), [NORMALIZED_NAME], "number"
    )
    key_exprs = {
        "hash": hash_key(NORMALIZED_NAME),
        "sequence": sequence_key("number"),
        "fixed_width": fixed_width_key(F.col("number")),
    }
    summaries = [
        F.struct(
            F.lit(key_format).alias("key_form"),
            F.expr(
                f"coalesce(sum(if(`{key_format}` IS NULL, 0, records)), 0) AS records"
            ),
            F.count_distinct(key_format).alias("distinct_keys"),
            (F.count("*") - F.count_distinct(key_format)).alias("lost_patients"),
        )
        for key_format in key_exprs
    ]
    counts_df = patients_df.withColumns(key_exprs).agg(
        F.array(*summaries).alias("forms")
    )
    return counts_df.select(F.inline("forms"))


def crosswalk(old_registry_df: DataFrame, new_registry_df: DataFrame) -> DataFrame:
    """Return each name's old and new key with a status: added, absent, same or renumbered."""
    old_df = old_registry_df.select(
        NORMALIZED_NAME, F.col(PATIENT_KEY).alias("old_key")
    )
    new_df = new_registry_df.select(
        NORMALIZED_NAME, F.col(PATIENT_KEY).alias("new_key")
    )
    status = (
        F.when(F.isnull("old_key"), "added")
        .when(F.isnull("new_key"), "absent")
        .when(F.col("old_key") == F.col("new_key"), "same")
        .otherwise("renumbered")
    )
    return old_df.join(new_df, NORMALIZED_NAME, "full").withColumn("status", status)
