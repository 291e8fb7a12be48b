"""Readers for the patient tables in a data directory, used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.lake import Lake
from wardlake.schema import PATIENTS
from wardlake.sources.inputs import read_input


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the SCD Type 2 patient table."""
    return read_input(spark, data_dir, "patient_history").select(*PATIENTS.columns)


def patient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending change feed for the patient table."""
    return read_input(spark, data_dir, "patient_changes")


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with a copy of the patient table that jobs can modify."""
    lake = Lake.temporary(spark)
    lake.patient_scd.overwrite(patient_history(spark, data_dir))
    return lake
