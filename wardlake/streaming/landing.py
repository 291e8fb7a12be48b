"""Append-only jobs that deduplicate messages into bronze and clean records into silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.lake import Lake
from wardlake.operators.joins import prefilter_by_keys
from wardlake.operators.rows import distinct_rows
from wardlake.schema import RAW_COLUMNS, RAW_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from wardlake.session import run_concurrently
from wardlake.silver.cleaning import valid_records
from wardlake.sources.table import SourceProgress, VersionedTable
from wardlake.streaming.feeds import MESSAGE_SCHEMA, StreamJob
from wardlake.streaming.messages import validate_messages, parse_messages


class BronzeJob(StreamJob):
    """Appends deduplicated, untyped messages to `lake.messages`. Malformed ones keep their payload."""

    def __init__(self, lake: Lake):
        self._messages = lake.messages
        self._messages.create_if_missing(
            f"{MESSAGE_SCHEMA}, well_formed boolean, {RAW_SCHEMA}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_messages(stream_df).withColumn(
            "payload", F.expr("if(well_formed, NULL, payload)")
        )

    def apply(self, batch_df: DataFrame, progress: SourceProgress) -> None:
        append_new_records(self._messages, batch_df, ["message_id"], progress)


class SilverJob(StreamJob):
    """Appends deduplicated clean records to `lake.live_admissions`.

    Invalid messages are deduplicated into `lake.rejected_messages` with their rejection reason.
    """

    def __init__(self, lake: Lake):
        self._admissions = lake.live_admissions
        self._rejected = lake.rejected_messages
        self._admissions.create_if_missing(RECORD_SCHEMA)
        self._rejected.create_if_missing(
            f"{MESSAGE_SCHEMA}, reason string, bad_column string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return validate_messages(stream_df)

    def apply(self, batch_df: DataFrame, progress: SourceProgress) -> None:
        rejected_df = batch_df.where(F.isnotnull("reason")).drop(
            "well_formed", *RAW_COLUMNS
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_new_records(
                self._admissions, valid_records(batch_df), RECORD_COLUMNS, progress
            ),
            lambda: append_new_records(
                self._rejected, rejected_df, ["message_id"], progress
            ),
        )


def read_existing_keys(
    table: VersionedTable, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Read the keys in `table` that may match `df`. Equal keys must map to the same partition."""
    partitions = table.partitions_of(df)
    return prefilter_by_keys(
        table.read(partitions).select(*key_columns),
        df,
        key_columns,
        sum(partitions.values()),
    )


def append_new_records(
    table: VersionedTable,
    df: DataFrame,
    key_columns: Sequence[str],
    progress: SourceProgress,
) -> None:
    """Append the distinct rows of `df` whose key is not already in `table`."""
    if not table.has_reached(progress):
        new_df = distinct_rows(df).join(
            read_existing_keys(table, df, key_columns), list(key_columns), "left_anti"
        )
        table.append(new_df.select(*df.columns), progress)
