"""Jobs that load the bronze table and export it to CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlake.bronze.exports import read_exports
from wardlake.lake import Lake
from wardlake.schema import HEADERS, ValidationError, require_columns, with_raw_names
from wardlake.session import run_concurrently
from wardlake.sources import csv_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionReport:
    """Total and rejected file counts for a load, and the output table's row and column counts."""

    files: int
    rejected_files: int
    rows: int
    columns: int


def ingest_exports(
    lake: Lake, folder: str, escape: str = csv_files.ESCAPE
) -> IngestionReport:
    """Overwrite the bronze table with the CSV files under `folder`.

    Files may have reordered or extra columns. A file in which an expected column is missing or
    duplicated is rejected entirely and recorded in `lake.rejected_files`. Blank lines are skipped,
    short lines are padded with nulls and long lines are truncated. Files that land during the job
    are picked up by the next run. For files that escape quotes by doubling them, pass a quote
    character as `escape`.
    """
    exports = read_exports(lake.spark, folder, escape)
    row_count, rejected_file_count = run_concurrently(
        lake.spark,
        lambda: lake.bronze_admissions.overwrite(exports.rows.drop("file_id")).count(),
        lambda: lake.rejected_files.overwrite(
            exports.headers.where("NOT accepted")
        ).count(),
    )
    report = IngestionReport(
        exports.files, rejected_file_count, row_count, len(HEADERS)
    )
    log.log(logging.WARNING if rejected_file_count else logging.INFO, "%s", report)
    return report


def export_and_verify_csv(bronze: DataFrame, folder: str) -> DataFrame:
    """Export bronze rows to a new folder of CSV files, then read them back and return the result.

    Raises `ValidationError` if the row count or the columns differ after the round trip.
    """
    spark = bronze.sparkSession
    exported = with_raw_names(bronze).toDF(*HEADERS)
    csv_files.write_lossless(exported, folder)
    reloaded = csv_files.read_lossless(spark, folder)
    require_columns(reloaded, HEADERS)
    exported_count, reloaded_count = run_concurrently(
        spark, exported.count, reloaded.count
    )
    if (reloaded_count, len(reloaded.columns)) != (exported_count, len(HEADERS)):
        raise ValidationError(
            f"wrote {exported_count} rows of {len(HEADERS)} columns to {folder},"
            f" read {reloaded_count} of {len(reloaded.columns)}"
        )
    log.info("handed over %d rows of %d columns", exported_count, len(HEADERS))
    return reloaded
