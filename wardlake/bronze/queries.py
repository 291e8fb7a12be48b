"""Named bronze queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.bronze import jobs
from wardlake.bronze.exports import audit_files
from wardlake.bronze.profile import profile_columns
from wardlake.lake import Lake
from wardlake.schema import with_raw_names
from wardlake.sources.csv_files import unpack_lines
from wardlake.sources.inputs import read_input
from wardlake.sources.scratch import create_scratch_folder


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed exports into a bronze table and return its rows."""
    lake = Lake.temporary(spark)
    landing_dir = str(lake.root / "landing")
    unpack_lines(read_input(spark, data_dir, "export_lines"), landing_dir)
    jobs.ingest_exports(lake, landing_dir)
    return with_raw_names(lake.bronze_admissions.read())


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed export for schema drift and malformed lines before loading."""
    return audit_files(read_input(spark, data_dir, "export_lines"))


def bronze_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw admissions through CSV; lossless except that empty strings become null."""
    export_dir = str(create_scratch_folder(spark, "handover") / "csv")
    reloaded = jobs.export_and_verify_csv(
        read_input(spark, data_dir, "admissions_raw"), export_dir
    )
    return with_raw_names(reloaded)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column, counting its non-null, blank and space-padded values."""
    return profile_columns(read_input(spark, data_dir, "admissions_raw"))
