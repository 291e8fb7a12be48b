"""Key and point-in-time lookups on the SCD Type 2 patient table."""

from pyspark.sql import DataFrame

from wardlake.functions.names import normalize_text
from wardlake.operators import scd2
from wardlake.operators.compact import apply_with_packed_strings
from wardlake.operators.joins import skew_join
from wardlake.schema import NORMALIZED_NAME, PATIENT_KEY, PATIENTS, RECORD_COLUMNS
from wardlake.silver.cleaning import with_normalized_name
from wardlake.silver.keys import with_keys
from wardlake.sources.scratch import materialize

FIRST_KEY = "P00001"

_VERSION_COLUMNS = {
    scd2.START: "version_start_date",
    "hospital": "version_hospital",
    "insurance_provider": "version_insurance_provider",
}


def billing_history(history: DataFrame, patient_key: str) -> DataFrame:
    """Return a patient's name, billing amount and validity period per version, by start date."""
    output_columns = (
        PATIENT_KEY,
        "name",
        "billing_amount",
        scd2.START,
        scd2.END,
        scd2.CURRENT,
    )
    return scd2.key_history(history, PATIENTS, patient_key).select(*output_columns)


def with_version_at_admission(
    keyed_records: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the start date, hospital and insurer of the version effective on the admission date."""
    available_columns = [
        name for name in RECORD_COLUMNS if name in keyed_records.columns
    ]
    records = keyed_records.select(*available_columns, PATIENT_KEY)
    return scd2.as_of(records, history, PATIENTS, "admission_date", _VERSION_COLUMNS)


def with_key_and_version(
    records: DataFrame, registry: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the patient key and the `with_version_at_admission` columns to materialized `records`.

    Both are looked up per distinct name and admission date, so full records are shuffled only once.
    """
    visits = records.select(
        normalize_text("name").alias("name"), "admission_date"
    ).distinct()
    keyed_visits = materialize(with_keys(visits, registry).dropna(subset=PATIENT_KEY))
    lookup = with_version_at_admission(keyed_visits, history).withColumnRenamed(
        "name", NORMALIZED_NAME
    )
    join_keys = [NORMALIZED_NAME, "admission_date"]
    joined = apply_with_packed_strings(
        with_normalized_name(records),
        join_keys,
        lambda df: skew_join(df, lookup, join_keys, "left"),
    )
    return joined.drop(NORMALIZED_NAME)
