"""Streaming inference that predicts the billing amount and test result for each admission."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.lake import Lake
from wardlake.models.jobs import ModelStore
from wardlake.models.tasks import BillingAmount, LabResult
from wardlake.silver import cleaning
from wardlake.sources.table import SourceProgress
from wardlake.streaming.feeds import StreamJob
from wardlake.streaming.landing import append_new_records
from wardlake.streaming.messages import parse_messages

# Maps each prediction column to its model task.
SCORED_TASKS = {"predicted_billing": BillingAmount(), "predicted_result": LabResult()}

_PREDICTION_SCHEMA = (
    "message_id bigint, received_at timestamp, scored boolean, "
    "predicted_billing double, predicted_result string"
)


class ScoringJob(StreamJob):
    """Writes one row per message to `lake.live_predictions`, deduplicating redeliveries.

    A message is `scored` if it parses to a valid record; otherwise its predictions are null.
    `models` holds a stored model for each of the `SCORED_TASKS` and defaults to the currently
    deployed models. If it is empty because there was no training data, no message is scored.
    """

    def __init__(self, lake: Lake, models: Mapping[str, PipelineModel] | None = None):
        if models is None:
            models = {
                column_name: ModelStore(lake, task).deployed()
                for column_name, task in SCORED_TASKS.items()
            }
        self._models = models
        self._predictions = lake.live_predictions
        self._predictions.create_if_missing(_PREDICTION_SCHEMA)

    def prepare(self, feed: DataFrame) -> DataFrame:
        parsed_df = cleaning.with_parsed_values(parse_messages(feed))
        df = parsed_df.select("message_id", "received_at", *cleaning.record_columns())
        df = df.withColumn("scored", cleaning.is_valid() & F.lit(bool(self._models)))
        df = df.withColumns(dict.fromkeys(SCORED_TASKS, F.lit(None)))
        for column_name, model in self._models.items():
            task = SCORED_TASKS[column_name]
            scored_df = task.score(model, df.withColumn("tokens", F.expr(task.tokens)))
            prediction = F.when(F.col("scored"), F.col("prediction"))
            df = scored_df.withColumn(column_name, prediction).drop("prediction")
        schema = self._predictions.read().schema
        return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])

    def apply(self, batch_df: DataFrame, progress: SourceProgress) -> None:
        append_new_records(self._predictions, batch_df, ["message_id"], progress)
