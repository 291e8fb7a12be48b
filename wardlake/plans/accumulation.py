"""Incremental, exactly-once ingestion of new exports from a landing folder.

Each export lands in a `file_id=<number>` subfolder as one or more CSV files. A run first persists
the selected file IDs as a numbered batch. Each table tracks its last committed batch, so the next
run completes an interrupted one, even if more exports have landed in the meantime.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.bronze.exports import read_exports
from wardlake.lake import Lake
from wardlake.schema import RECORD_COLUMNS, ValidationError, with_raw_names
from wardlake.silver import cleaning
from wardlake.silver.jobs import find_new_records
from wardlake.sources.csv_files import ESCAPE
from wardlake.sources.location import Location
from wardlake.sources.scratch import materialize, compute_metrics, release
from wardlake.sources.table import SourceProgress

log = logging.getLogger(__name__)

_PARTITION_PREFIX = "file_id="
_SOURCE = "landed exports"
_COUNT_COLUMNS = ("records", "invalid", "repeated", "added", "table_records")
_LEDGER_SCHEMA = f"file_id bigint, accepted boolean, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}"


def list_landed_exports(landing_dir: Location) -> list[int]:
    """Return the file IDs of the exports in a landing folder, in ascending order."""
    return sorted(
        int(name.removeprefix(_PARTITION_PREFIX))
        for name in landing_dir.names(f"{_PARTITION_PREFIX}*")
    )


def load_new_exports(
    lake: Lake, landing_dir: str, escape: str = ESCAPE, most_exports: int | None = None
) -> int:
    """Load exports not yet in `lake.export_ledger`, up to `most_exports`, and return their count.

    Raw rows are appended to `lake.landed_admissions` and new clean records to the silver table.
    For each export, the ledger stores whether it was `accepted`, how many of its `records` were
    `invalid`, `repeated` or `added`, and the resulting silver row count (`table_records`).
    """
    batch_table = lake.export_batch
    ledger = lake.export_ledger
    ledger.create_if_missing(_LEDGER_SCHEMA)
    if not lake.silver_admissions.has_reached(
        SourceProgress(_SOURCE, batch_table.position(_SOURCE))
    ):
        _load_batch(lake, landing_dir, escape)

    landed_df = _file_ids_df(
        lake, list_landed_exports(Location(lake.spark, landing_dir))
    )
    pending_df = landed_df.join(ledger.read(), "file_id", "left_anti")
    file_ids = sorted(row.file_id for row in pending_df.collect())[:most_exports]
    if file_ids:
        batch_table.overwrite(
            _file_ids_df(lake, file_ids),
            SourceProgress(_SOURCE, batch_table.position(_SOURCE) + 1),
        )
        _load_batch(lake, landing_dir, escape)
    return len(file_ids)


def _load_batch(lake: Lake, landing_dir: str, escape: str) -> None:
    """Load the stored batch into each table, writing silver last so retries get the same counts."""
    batch_df = lake.export_batch.read()
    progress = SourceProgress(_SOURCE, lake.export_batch.position(_SOURCE))
    export_dirs = [
        f"{landing_dir}/{_PARTITION_PREFIX}{row.file_id}" for row in batch_df.collect()
    ]
    exports = read_exports(lake.spark, export_dirs, escape)
    file_id = F.regexp_extract("file_id", f".*/{_PARTITION_PREFIX}(-?[0-9]+)/", 1).cast(
        "bigint"
    )
    raw_df = exports.rows.withColumn("file_id", file_id)
    if not lake.landed_admissions.has_reached(progress):
        raw_df = lake.landed_admissions.append(raw_df, progress)

    parsed_df = cleaning.with_parsed_values(with_raw_names(raw_df, "file_id"))
    typed_df = materialize(parsed_df.select("file_id", *cleaning.record_columns()))
    valid_df = typed_df.where(cleaning.is_valid())
    deduplicated_df = materialize(
        valid_df.groupBy(*RECORD_COLUMNS).agg(F.min("file_id").alias("file_id"))
    )
    added_df = materialize(find_new_records(lake, deduplicated_df))
    if not lake.export_ledger.has_reached(progress):
        headers_df = exports.headers.withColumn("file_id", file_id)
        entries_df = _build_ledger_entries(
            batch_df,
            headers_df,
            typed_df,
            added_df,
            lake.silver_admissions.read().count(),
        )
        lake.export_ledger.append(entries_df, progress)
    lake.silver_admissions.append(added_df.select(*RECORD_COLUMNS), progress)
    release(exports.headers, typed_df, deduplicated_df, added_df)

    entries_df = lake.export_ledger.read().join(batch_df, "file_id")
    expected_count = compute_metrics(entries_df, records=F.max("table_records"))[
        "records"
    ]
    if (actual_count := lake.silver_admissions.read().count()) != expected_count:
        raise ValidationError(
            f"the ledger counts {expected_count} clean admissions, the table {actual_count}"
        )
    log.info(
        "loaded %d exports; there are now %d clean admissions",
        len(export_dirs),
        actual_count,
    )


def _build_ledger_entries(
    batch_df: DataFrame,
    headers_df: DataFrame,
    typed_df: DataFrame,
    added_df: DataFrame,
    initial_count: int,
) -> DataFrame:
    """Build the ledger rows for a batch. The unpartitioned window has only one row per export."""
    header_status_df = headers_df.groupBy("file_id").agg(
        F.bool_and("accepted").alias("accepted")
    )
    counts_df = typed_df.groupBy("file_id").agg(
        F.count("*").alias("records"), F.count_if(~cleaning.is_valid()).alias("invalid")
    )
    return (
        batch_df.join(header_status_df, "file_id", "left")
        .join(counts_df, "file_id", "left")
        .join(
            added_df.groupBy("file_id").agg(F.count("*").alias("added")),
            "file_id",
            "left",
        )
        .fillna({"accepted": False, "records": 0, "invalid": 0, "added": 0})
        .withColumn("repeated", F.expr("records - invalid - added"))
        .withColumn(
            "table_records",
            initial_count + F.sum("added").over(Window.orderBy("file_id")),
        )
        .select("file_id", "accepted", *_COUNT_COLUMNS)
    )


def _file_ids_df(lake: Lake, file_ids: list[int]) -> DataFrame:
    id_array = F.from_json(F.lit(str(file_ids)), "array<bigint>")
    return lake.spark.range(1, numPartitions=1).select(
        F.explode(id_array).alias("file_id")
    )
