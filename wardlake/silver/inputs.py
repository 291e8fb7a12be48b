"""Readers that load a data folder's admissions at each cleaning stage for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.silver import cleaning
from wardlake.sources.inputs import read_input


def raw_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze admissions."""
    return read_input(spark, data_dir, "admissions_raw")


def valid_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid admissions without deduplicating, for queries unaffected by duplicates."""
    return cleaning.valid_records(raw_admissions(spark, data_dir))


def clean_admissions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated valid admissions, optionally selecting only `columns`."""
    return cleaning.clean_admissions(raw_admissions(spark, data_dir), *columns)
