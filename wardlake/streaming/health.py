"""Hourly live feed metrics: redeliveries, malformed messages, rejected records and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.lake import Lake
from wardlake.sources.table import SourceProgress
from wardlake.streaming.feeds import StreamJob
from wardlake.streaming.landing import read_existing_keys
from wardlake.streaming.messages import validate_messages

COUNT_COLUMNS = ("deliveries", "messages", "malformed", "rejected", "late")


class FeedHealthJob(StreamJob):
    """Maintains `COUNT_COLUMNS` per UTC hour of `sent_at` in `lake.feed_health`, late data included.

    `deliveries` includes duplicates; the other metrics count each message ID once, when first seen.
    A message is late if its latency exceeds one hour. A null `sent_at` falls back to the hour of
    `received_at`. Metrics are committed before the IDs, so a retried batch is counted exactly once.
    """

    def __init__(self, lake: Lake):
        self._hours = lake.feed_health
        self._seen = lake.seen_messages
        counts_ddl = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
        self._hours.create_if_missing(f"hour_start timestamp, {counts_ddl}")
        self._seen.create_if_missing("message_id bigint, received_at timestamp")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        epoch_seconds = "unix_seconds(coalesce(sent_at, received_at))"
        return validate_messages(stream_df).selectExpr(
            "message_id",
            "received_at",
            f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, 3600)) AS hour_start",
            "1 AS messages",
            "if(well_formed, 0, 1) AS malformed",
            "if(well_formed AND reason IS NOT NULL, 1, 0) AS rejected",
            "if(unix_micros(received_at) - unix_micros(sent_at) > 3600 * 1000000L, 1, 0) AS late",
        )

    def apply(self, batch_df: DataFrame, progress: SourceProgress) -> None:
        if self._seen.has_reached(progress):
            return
        existing_ids_df = read_existing_keys(self._seen, batch_df, ["message_id"])
        new_messages_df = batch_df.distinct().join(
            existing_ids_df, "message_id", "left_anti"
        )
        if not self._hours.has_reached(progress):
            deliveries_df = batch_df.selectExpr("hour_start", "1 AS deliveries")
            hourly_metrics_df = (
                self._hours.read()
                .unionByName(deliveries_df, allowMissingColumns=True)
                .unionByName(new_messages_df, allowMissingColumns=True)
                .groupBy("hour_start")
                .agg(
                    *[
                        F.expr(f"coalesce(sum({name}), 0) AS {name}")
                        for name in COUNT_COLUMNS
                    ]
                )
            )
            self._hours.overwrite(hourly_metrics_df, progress)
        self._seen.append(new_messages_df.select("message_id", "received_at"), progress)
