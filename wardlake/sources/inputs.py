"""Input tables that the named queries read from a data directory.

| table                | grain                                                  |
|----------------------|--------------------------------------------------------|
| `admissions_raw`     | an admission as ingested, with all columns as strings  |
| `export_lines`       | a line of a landed CSV file                            |
| `admission_messages` | a live feed message delivery, with a JSON payload      |
| `patient_registry`   | a normalized name and its assigned key                 |
| `patient_history`    | a patient version in the existing SCD Type 2 table     |
| `patient_changes`    | a new version to be merged into that table             |
"""

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
