"""Named queries that replay the feeds in a data directory through the streaming jobs."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.gold.totals import METRICS
from wardlake.history.inputs import patient_changes, patient_history
from wardlake.lake import Lake
from wardlake.models.jobs import ModelStore, train
from wardlake.models.queries import CUTOFF
from wardlake.schema import PATIENTS, RAW_COLUMNS
from wardlake.silver.inputs import clean_admissions
from wardlake.sources.inputs import read_input
from wardlake.sources.scratch import materialize_counted
from wardlake.streaming.feeds import StreamJob, replay_feed
from wardlake.streaming.health import FeedHealthJob
from wardlake.streaming.landing import BronzeJob, SilverJob
from wardlake.streaming.patients import CurrentPatientsJob, HistoryJob, HospitalMartJob
from wardlake.streaming.scoring import SCORED_TASKS, ScoringJob


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every feed message into the bronze table exactly once, including malformed ones."""
    messages = _replay_messages(spark, data_dir, BronzeJob).messages.read()
    return messages.select("message_id", "received_at", "well_formed", *RAW_COLUMNS)


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and deduplicate admissions as they arrive."""
    return _replay_messages(spark, data_dir, SilverJob).live_admissions.read()


def stream_current_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each patient's latest admission from the feed."""
    return _replay_messages(spark, data_dir, CurrentPatientsJob).live_patients.read()


def stream_gold_hospital_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the hospital mart up to date as patients move between hospitals."""
    mart = _replay_messages(spark, data_dir, HospitalMartJob).live_hospital_analytics
    return mart.read().select("hospital", *METRICS)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, malformed messages, rejected records and delays per hour."""
    return _replay_messages(spark, data_dir, FeedHealthJob).feed_health.read()


def stream_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change stream into the SCD Type 2 patient table."""
    lake = Lake.temporary(spark)
    replay_feed(
        HistoryJob(lake, patient_history(spark, data_dir)),
        patient_changes(spark, data_dir),
    )
    return lake.live_patient_scd.read().select(*PATIENTS.columns)


def stream_score_admissions(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Score every message once using stored models trained on admissions before `cutoff`."""
    lake = Lake.temporary(spark)
    admissions = clean_admissions(spark, data_dir)
    training_df, row_count = materialize_counted(
        admissions.where(admissions.admission_date < cutoff)
    )
    models = {
        column_name: train(ModelStore(lake, task), task.examples(training_df))
        for column_name, task in SCORED_TASKS.items()
        if row_count
    }
    replay_feed(
        ScoringJob(lake, models), read_input(spark, data_dir, "admission_messages")
    )
    return lake.live_predictions.read().drop("received_at")


def _replay_messages(
    spark: SparkSession, data_dir: str, job: Callable[[Lake], StreamJob]
) -> Lake:
    lake = Lake.temporary(spark)
    replay_feed(job(lake), read_input(spark, data_dir, "admission_messages"))
    return lake
