"""Streaming readers for the live feeds, and helpers to run and replay streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlake.schema import VERSION_SCHEMA
from wardlake.sources.location import Location
from wardlake.sources.scratch import cached, create_scratch_folder
from wardlake.sources.table import SourceProgress

MESSAGE_SCHEMA = (
    "message_id bigint, sent_at timestamp, received_at timestamp, payload string"
)
CHANGE_SCHEMA = f"change_id bigint, received_at timestamp, {VERSION_SCHEMA}"

# Parsing costs far more than reading, so replay files use small row groups to split across tasks.
_ROW_GROUP_BYTES = 2**21


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches from a feed with `feed_schema` to tables."""

    feed_schema = MESSAGE_SCHEMA

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the streaming DataFrame."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, progress: SourceProgress) -> None:
        """Process one prepared micro-batch. Must be idempotent, even after a partial failure."""


def read_feed(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under `path`."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start(
    job: StreamJob,
    stream_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run `job` on a stream from any source, resuming from `checkpoint_dir`.

    With a `trigger_interval` such as `"1 minute"`, the query runs until it is stopped. Otherwise
    it processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        _build_stream_writer(job, stream_df, checkpoint_dir).trigger(**trigger).start()
    )


def replay_feed(job: StreamJob, archive_df: DataFrame, deliveries: int = 3) -> None:
    """Replay an archived feed through `job` in arrival order, to backfill or test a live job.

    The archive is split into `deliveries` equal periods of `received_at`. The query stops after
    each period and restarts from its checkpoint for the next, as a scheduled job would.
    """
    spark = archive_df.sparkSession
    replay_dir = create_scratch_folder(spark, "replay")
    input_dir = (replay_dir / "inbox").make_folder()
    stream_df = read_feed(spark, str(input_dir), job.feed_schema)
    writer = _build_stream_writer(
        job, stream_df, str(replay_dir / "checkpoint")
    ).trigger(availableNow=True)
    period_dirs = _split_by_arrival(
        archive_df.to(stream_df.schema), replay_dir / "periods", deliveries
    )
    for index, period_dir in enumerate(period_dirs):
        period_dir.move_to(input_dir / f"delivery-{index}")
        writer.start().awaitTermination()


def _build_stream_writer(
    job: StreamJob, stream_df: DataFrame, checkpoint_dir: str
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df):
            job.apply(batch_df, SourceProgress(f"stream {query_id}", batch_id))

    writer = job.prepare(stream_df).writeStream
    return writer.option("checkpointLocation", checkpoint_dir).foreachBatch(
        process_batch
    )


def _split_by_arrival(
    archive_df: DataFrame, output_dir: Location, num_periods: int
) -> Iterator[Location]:
    arrival_ms = F.unix_millis("received_at")
    min_ms, max_ms = archive_df.agg(F.min(arrival_ms), F.max(arrival_ms)).first()
    if min_ms is None:
        return
    period = F.floor((arrival_ms - min_ms) / (max_ms - min_ms + 1) * num_periods)
    writer = archive_df.withColumn("period", period).write.partitionBy("period")
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(str(output_dir))
    for index in range(num_periods):
        if (period_dir := output_dir / f"period={index}").exists():
            yield period_dir
