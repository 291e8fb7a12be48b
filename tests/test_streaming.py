"""Tests that streaming jobs match their batch results regardless of arrival order or failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, run_sql_definition
from tests.records import make_df, make_message, raw, record, tuples, write_table
from wardlake.history.inputs import patient_history
from wardlake.models.jobs import ModelStore, train
from wardlake.sources.table import SourceProgress
from wardlake.sources.versions import VersionLog
from wardlake.streaming import feeds
from wardlake.streaming.health import FeedHealthJob
from wardlake.streaming.landing import BronzeJob, SilverJob
from wardlake.streaming.patients import CurrentPatientsJob, HistoryJob, HospitalMartJob
from wardlake.streaming.scoring import SCORED_TASKS, ScoringJob


@pytest.fixture
def deliver_with_a_failure(spark, tmp_path, monkeypatch):
    """Stream out-of-order rows in two batches. The second fails after its first commit and is retried."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream(job):
        stream_df = feeds.read_feed(spark, str(input_dir), job.feed_schema)
        feeds.start(job, stream_df, str(tmp_path / "checkpoint")).awaitTermination()

    def commit_and_fail(version_log, version, commit=VersionLog.commit):
        commit(version_log, version)
        if str(version_log.location).startswith(str(tmp_path)):
            raise OSError("made-up failure")

    def run_with_failure(job, source_path: str) -> None:
        rows = pq.read_table(source_path)
        pq.write_table(rows[: len(rows) // 2], input_dir / "first.parquet")
        run_stream(job)
        pq.write_table(rows[len(rows) // 2 :], input_dir / "second.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made"
        ):
            patch.setattr(VersionLog, "commit", commit_and_fail)
            run_stream(job)
        run_stream(job)

    return run_with_failure


def apply(spark, job, batch_id: int, *messages: dict) -> None:
    batch_df = job.prepare(make_df(spark, "admission_messages", *messages))
    job.apply(batch_df, SourceProgress("feed", batch_id))


@pytest.mark.parametrize(
    ("job", "table", "definition"),
    [
        (BronzeJob, "messages", "stream_bronze_ingest"),
        (SilverJob, "live_admissions", "stream_silver_clean"),
        (CurrentPatientsJob, "live_patients", "stream_current_patients"),
        (HospitalMartJob, "live_hospital_analytics", "stream_gold_hospital_analytics"),
        (FeedHealthJob, "feed_health", "stream_feed_health"),
    ],
)
def test_message_jobs_match_batch_after_failure(
    lake, awkward_dir, deliver_with_a_failure, job, table, definition
):
    deliver_with_a_failure(job(lake), f"{awkward_dir}/admission_messages.parquet")
    expected = run_sql_definition(definition, awkward_dir)
    assert_same_rows(
        lake.tables()[table].read().select(*expected.column_names), expected
    )


def test_history_job_matches_backfill_after_failure(
    spark, lake, awkward_dir, deliver_with_a_failure
):
    job = HistoryJob(lake, patient_history(spark, awkward_dir))
    deliver_with_a_failure(job, f"{awkward_dir}/patient_changes.parquet")
    expected = run_sql_definition("scd2_late_backfill", awkward_dir)
    assert_same_rows(lake.live_patient_scd.read().drop("change_id"), expected)


def test_every_message_is_scored_exactly_once(
    spark, lake, tmp_path, deliver_with_a_failure
):
    flu_fields = {
        "medical_condition": "Flu",
        "test_results": "Viral",
        "billing_amount": 900.0,
    }
    training_df = make_df(spark, "records", record(), record(**flu_fields))
    tasks = SCORED_TASKS.items()
    models = {
        name: train(ModelStore(lake, task), task.examples(training_df))
        for name, task in tasks
    }
    # Synthetic payloads, two of which are intentionally invalid.
    payloads = [
        raw(billing_amount="1"),
        raw(medical_condition="Flu"),
        "{",
        raw(age=None),
    ]
    messages = [make_message(number % 4, payloads[number % 4]) for number in range(7)]
    feed_path = write_table(tmp_path / "feed.parquet", "admission_messages", messages)
    deliver_with_a_failure(ScoringJob(lake, models), feed_path)
    assert tuples(lake.live_predictions.read().drop("received_at")) == [
        (0, True, pytest.approx(100, rel=0.01), "Clear"),
        (1, True, pytest.approx(900, rel=0.01), "Viral"),
        (2, False, None, None),
        (3, False, None, None),
    ]
    apply(spark, ScoringJob(lake, models={}), 0, make_message(4, raw()))
    assert tuples(lake.live_predictions.read().drop("received_at"))[4:] == [
        (4, False, None, None)
    ]


def test_invalid_messages_are_quarantined_without_duplicates(spark, lake):
    # Synthetic messages, two of which are intentionally invalid.
    messages = [
        make_message(1, raw()),
        make_message(2, '{"Name": "An'),
        make_message(3, raw(age="old")),
    ]
    for batch_id in range(2):
        for job in (BronzeJob(lake), SilverJob(lake)):
            apply(spark, job, batch_id, *messages * 2)
    malformed_df = lake.messages.read().where("NOT well_formed")
    assert tuples(malformed_df, "message_id", "payload") == [(2, '{"Name": "An')]
    reasons = tuples(
        lake.rejected_messages.read(), "message_id", "reason", "bad_column"
    )
    assert reasons == [(2, "malformed", None), (3, "unreadable_value", "age")]


def test_small_batch_rewrites_one_bucket_and_drops_hospital_without_patients(
    spark, lake
):
    job = HospitalMartJob(lake)
    initial_messages = [
        make_message(number, raw(f"patient {number}")) for number in range(40)
    ]
    apply(spark, job, 0, *initial_messages, make_message(50, raw(hospital="West")))
    files_before = set(lake.live_patients.read().inputFiles())
    apply(spark, job, 1, make_message(51, raw(admitted=5)))
    assert (
        len(files_before - set(lake.live_patients.read().inputFiles()))
        == 1
        < len(files_before)
    )
    mart_df = lake.live_hospital_analytics.read()
    assert tuples(mart_df, "hospital", "total_patients") == [("North", 41)]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, lake, tmp_path):
    job = BronzeJob(lake)
    input_dir = tmp_path / "inbox"
    for number in range(2):
        write_table(
            input_dir / f"{number}.parquet",
            "admission_messages",
            [make_message(number, raw())],
        )
        stream_df = feeds.read_feed(spark, str(input_dir), job.feed_schema)
        feeds.start(
            job, stream_df, str(tmp_path / f"checkpoint-{number}")
        ).awaitTermination()
    assert tuples(lake.messages.read(), "message_id") == [(0,), (1,)]


def test_replay_delivers_all_rows_across_multiple_batches(spark, awkward_dir):
    batch_sizes = {}

    class RowCountJob(feeds.StreamJob):
        def prepare(self, feed):
            return feed

        def apply(self, df, batch):
            batch_sizes[batch] = df.count()

    archive_df = spark.read.parquet(f"{awkward_dir}/admission_messages.parquet")
    feeds.replay_feed(RowCountJob(), archive_df, deliveries=4)
    assert [batch.position for batch in batch_sizes] == [0, 1, 2, 3]
    assert len({batch.source for batch in batch_sizes}) == 1
    assert sum(batch_sizes.values()) == archive_df.count()
