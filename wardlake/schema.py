"""Schemas for the fifteen admission fields and their column names in each layer."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardlake.operators.scd2 import CURRENT, END, START, Dimension


class Field(NamedTuple):
    """A field's header in exports and messages, its typed column name, and its SQL type."""

    header: str
    name: str
    type: str

    @property
    def raw_name(self) -> str:
        """The column name before parsing: the header in snake case."""
        return self.header.lower().replace(" ", "_")


# The fields of an admissions export, in source column order.
FIELDS = (
    Field("Name", "name", "string"),
    Field("Age", "age", "int"),
    Field("Gender", "gender", "string"),
    Field("Blood Type", "blood_type", "string"),
    Field("Medical Condition", "medical_condition", "string"),
    Field("Date of Admission", "admission_date", "date"),
    Field("Doctor", "doctor", "string"),
    Field("Hospital", "hospital", "string"),
    Field("Insurance Provider", "insurance_provider", "string"),
    Field("Billing Amount", "billing_amount", "double"),
    Field("Room Number", "room_number", "int"),
    Field("Admission Type", "admission_type", "string"),
    Field("Discharge Date", "discharge_date", "date"),
    Field("Medication", "medication", "string"),
    Field("Test Results", "test_results", "string"),
)

HEADERS = tuple(field.header for field in FIELDS)
RAW_COLUMNS = tuple(field.raw_name for field in FIELDS)
RECORD_COLUMNS = tuple(field.name for field in FIELDS)

RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
RECORD_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FIELDS)

# Categorical columns, each expected to hold one of a few fixed values.
CATEGORY_COLUMNS = (
    "gender",
    "blood_type",
    "medical_condition",
    "insurance_provider",
    "admission_type",
    "medication",
    "test_results",
)

PATIENT_KEY = "patient_key"
NORMALIZED_NAME = "normalized_name"

# Normalized placeholder names that front desks enter for unidentified patients.
PLACEHOLDER_NAMES = ("", "unknown patient")

PATIENTS = Dimension(key=PATIENT_KEY, attributes=RECORD_COLUMNS)
VERSION_SCHEMA = f"{PATIENT_KEY} string, {RECORD_SCHEMA}, {START} date, {END} date, {CURRENT} boolean"
REGISTRY_SCHEMA = f"{NORMALIZED_NAME} string, {PATIENT_KEY} string"


class ValidationError(Exception):
    """Raised when a table's columns or row counts do not match what a job expects."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise `ValidationError` listing any required columns missing from `df`."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValidationError(f"missing columns: {', '.join(missing_columns)}")


def with_raw_names(bronze_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Rename any export headers to raw names and select `passthrough_columns` and `RAW_COLUMNS`."""
    if set(HEADERS) & set(bronze_df.columns):
        bronze_df = bronze_df.withColumnsRenamed(dict(zip(HEADERS, RAW_COLUMNS)))
    require_columns(bronze_df, RAW_COLUMNS)
    return bronze_df.select(*passthrough_columns, *RAW_COLUMNS)
