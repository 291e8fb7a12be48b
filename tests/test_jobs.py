"""Tests for batch job outputs, reports, idempotency and failure recovery."""

from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql_definition
from tests.records import (
    make_change,
    day,
    make_df,
    raw,
    record,
    tuples,
    version,
    write_export,
)
from wardlake.gold import jobs as gold
from wardlake.gold import marts, star
from wardlake.gold.queries import gold_star_schema
from wardlake.gold.refresh import merge_and_refresh
from wardlake.history import jobs as history
from wardlake.history.changes import detect_changes
from wardlake.history.inputs import patient_history
from wardlake.lake import Lake
from wardlake.operators.scd2 import CURRENT, END, OPEN_END, START
from wardlake.plans import runs
from wardlake.plans.accumulation import load_new_exports
from wardlake.plans.run_log import RunLog, RunStopped
from wardlake.schema import RECORD_COLUMNS, ValidationError
from wardlake.silver import jobs as silver
from wardlake.silver.inputs import valid_admissions
from wardlake.sources.inputs import read_input
from wardlake.sources.location import Location
from wardlake.sources.table import SourceProgress
from wardlake.streaming.patients import HistoryJob


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def crash(*_):
    raise SimulatedJobFailure


@pytest.fixture
def bronze(spark):
    return make_df(
        spark,
        "admissions_raw",
        raw("Ann", billing_amount="12.10"),
        raw("Ann", billing_amount="12.1"),
        raw(" ANN", admitted=9, hospital="South", age="60"),
        raw("Bob", discharge_date="2023-01-01"),
        raw("Cy", billing_amount="-1"),
        raw("Dee", age="47.5"),
        raw(None),
    )


def test_clean_reports_stage_counts_and_quarantines_negative_billing(lake, bronze):
    report = silver.clean(lake, bronze)
    assert report.stages == {"raw": 7, "deduplicated": 6, "complete": 4, "valid": 3}
    assert {name: nulls for name, nulls in report.nulls.items() if nulls} == {
        "name": 1,
        "age": 1,
    }
    assert (report.ranges["average_age"], report.ranges["minimum_billing"]) == (
        45.0,
        -1.0,
    )
    assert (report.invalid_dates, report.negative_billing, report.stored) == (1, 1, 3)
    assert tuples(lake.negative_billing.read(), "name") == [("Cy",)]


def test_clean_supports_date_enforcement_and_strict_parsing(lake, bronze):
    assert silver.clean(lake, bronze, enforce_dates=True).stored == 2
    with pytest.raises(Exception, match="column age holds text that is no int"):
        silver.clean(lake, bronze, strict=True)
    assert lake.silver_admissions.read().count() == 2


def test_clean_reports_missing_columns(lake, bronze):
    with pytest.raises(ValidationError, match="age, doctor"):
        silver.clean(lake, bronze.drop("doctor", "age"))


def test_quarantine_returns_counts_by_reason(lake, bronze):
    expected_counts = {"missing_value": 1, "unreadable_value": 1, "negative_billing": 1}
    assert silver.quarantine(lake, bronze) == expected_counts


def test_merge_is_idempotent_and_does_not_rewrite_closed_rows(spark, lake):
    table = lake.patient_scd
    table.overwrite(
        make_df(spark, "patient_history", version("A", 1, 4), version("A", 5))
    )
    closed_files = set(table.read().inputFiles()) - set(table.current().inputFiles())
    changes = (
        make_change(1, "A", 9, age=41),
        make_change(2, "A", 3),
        make_change(3, None, 9),
    )
    feed = make_df(spark, "patient_changes", *changes)
    for _ in range(2):
        history.merge_changes(lake, feed)
        assert table.version() == 2
        rejected = tuples(history.read_rejected_changes(lake), "change_id", "action")
        assert rejected == [(2, "late"), (3, "unusable")]
    assert set() < closed_files < set(table.read().inputFiles())


@pytest.mark.parametrize(
    "merge",
    [history.merge_changes, history.backfill_changes, history.merge_changes_unguarded],
)
def test_feed_requires_only_key_record_and_start_columns(spark, lake, merge):
    lake.patient_scd.overwrite(make_df(spark, "patient_history", version("A", 1)))
    feed = make_df(spark, "patient_history", *[version("A", 5, age=41)] * 2).drop(
        END, CURRENT
    )
    with pytest.raises(ValidationError, match=START):
        merge(lake, feed.drop(START))
    merge(lake, feed)
    assert tuples(lake.patient_scd.read(), "age", END) == [(40, day(4)), (41, OPEN_END)]


def test_no_changes_detected_after_merge(spark, lake, awkward_dir):
    registry = read_input(spark, awkward_dir, "patient_registry")
    inputs = valid_admissions(spark, awkward_dir), registry
    lake.patient_scd.overwrite(patient_history(spark, awkward_dir))
    merge_report = history.merge_changes(
        lake, detect_changes(lake.patient_scd.read(), *inputs)
    )
    assert merge_report.actions["new_version"]
    assert detect_changes(lake.patient_scd.read(), *inputs).isEmpty()


def stream_changes(lake, feed) -> None:
    HistoryJob(lake).apply(feed, SourceProgress("feed", 0))


@pytest.mark.parametrize(
    "merge",
    [
        history.merge_changes,
        history.backfill_changes,
        history.merge_changes_unguarded,
        stream_changes,
    ],
)
def test_single_change_reads_and_rewrites_only_affected_bucket(
    spark, lake, monkeypatch, merge
):
    versions = [
        version(f"K{key}", *period) for key in range(60) for period in [(1, 4), (5,)]
    ]
    lake.patient_scd.overwrite(make_df(spark, "patient_history", *versions))
    HistoryJob(lake)
    table = lake.live_patient_scd if merge is stream_changes else lake.patient_scd
    before = set(table.read().inputFiles())
    scanned = set()
    key_files = {
        row[0]
        for row in tuples(table.read().where("patient_key = 'K7'"), F.input_file_name())
    }

    def spy_read(*args, original_read=table.read):
        scanned.update(original_read(*args).inputFiles())
        return original_read(*args)

    with monkeypatch.context() as patch:
        patch.setattr(table, "read", spy_read)
        merge(lake, make_df(spark, "patient_changes", make_change(1, "K7", 9, age=41)))
    assert (
        set() < before - set(table.read().inputFiles()) <= scanned <= key_files < before
    )
    assert table.read().count() == 121


@pytest.mark.parametrize("failing", ["patient_scd", "patient_registry"])
def test_failed_full_load_cannot_reassign_patient_keys(
    spark, lake, monkeypatch, failing
):
    def make_export(*names, admitted=1):
        return make_df(
            spark, "admissions_raw", *[raw(name, admitted) for name in names]
        )

    runs.rebuild_silver(lake, make_export("Bob", "Cy"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(getattr(lake, failing), "overwrite", crash)
        runs.rebuild_silver(lake, make_export("Ann", "Bob", "Cy"))
    with pytest.raises(ValidationError, match="different numberings"):
        runs.incremental_load(lake, make_export("Ann", admitted=9))
    with pytest.raises(ValidationError, match="different numberings"):
        history.merge_changes(
            lake, make_df(spark, "patient_changes", make_change(1, "P00001", 9))
        )

    runs.rebuild_silver(lake, make_export("Ann", "Bob", "Cy"))
    lake.require_one_numbering()
    assert tuples(lake.patient_scd.read().where("patient_key = 'P00001'"), "name") == [
        ("Ann",)
    ]


def test_validation_detects_stale_mart(spark, lake):
    patients = make_df(
        spark, "patient_history", version("A", 1), version("B", 1), version("B", 0, 0)
    )
    expected_counts = dict.fromkeys(marts.MART_NAMES, 1) | {"patient_summary": 2}
    assert gold.publish_marts(lake, patients) == expected_counts
    gold.write_marts(lake, patients, ["admission_type"])
    with pytest.raises(ValidationError, match="'admission_type': 3"):
        gold.validate_marts(lake, patients)


def test_incremental_refresh_matches_rebuild_and_recovers_from_crash(
    spark, lake, monkeypatch
):
    def refresh_and_verify(*changes):
        feed = make_df(spark, "patient_changes", *changes)
        actions = tuples(merge_and_refresh(lake, feed), "hospital", "action")
        rebuilt_df = marts.HOSPITAL_ANALYTICS.of(lake.patient_scd.current())
        assert_same_rows(lake.mart("hospital_analytics").read(), rebuilt_df)
        return actions

    versions = [
        version("A", 1, hospital=None),
        version("B", 1),
        version("C", 1, hospital="West"),
    ]
    lake.patient_scd.overwrite(make_df(spark, "patient_history", *versions))
    updates = make_change(1, "A", 5, hospital="South"), make_change(
        2, "B", 5, billing_amount=None
    )
    assert refresh_and_verify(*updates) == [
        (None, "delete"),
        ("North", "update"),
        ("South", "insert"),
    ]
    published_version = lake.mart("hospital_analytics").version()
    assert refresh_and_verify(*updates) == []
    assert lake.mart("hospital_analytics").version() == published_version

    for start, amount, actions in [
        (2, 100.004, []),
        (3, 100.005, [("West", "update")]),
    ]:
        billing_change = make_change(
            10 + start, "C", start, hospital="West", billing_amount=amount
        )
        assert refresh_and_verify(billing_change) == actions

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(lake.hospital_totals, "overwrite", crash)
        refresh_and_verify(make_change(3, "C", 5))
    refresh_and_verify(make_change(4, "D", 5))


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_retracting_large_amount_preserves_hospital_total_precision(
    request, tmp_path, session
):
    lake = Lake(spark := request.getfixturevalue(session), str(tmp_path))
    amounts = {"A": 1.2345e300, "B": 5.01}
    versions = [
        version(key, 1, billing_amount=amount) for key, amount in amounts.items()
    ]
    lake.patient_scd.overwrite(make_df(spark, "patient_history", *versions))
    hospital_change = make_change(
        1, "A", 5, hospital="South", billing_amount=amounts["A"]
    )
    merge_and_refresh(lake, make_df(spark, "patient_changes", hospital_change))
    totals = tuples(lake.mart("hospital_analytics").read(), "hospital", "total_billing")
    assert totals == [("North", 5.01), ("South", amounts["A"])]


def test_run_resumes_after_each_stage_and_writes_each_table_once(spark, lake, tmp_path):
    exports = write_export(tmp_path / "landing" / "a.csv", raw("Ann"), raw("Bob"))
    feed = make_df(
        spark,
        "patient_changes",
        make_change(1, "old key", 9, name=" BOB ", hospital="South"),
    )
    stages = ["ingest", "clean", "load", "merge", "admission_type"]
    for stage_number, stage in enumerate([*stages, None], start=1):
        run_log = RunLog(lake, "nightly", stop_after=stage)
        with pytest.raises(RunStopped) if stage else nullcontext():
            runs.full_load(lake, exports, feed, run_log)
        assert run_log.finished() >= set(stages[:stage_number])

    written_once = [lake.bronze_admissions, lake.silver_admissions]
    written_once += map(lake.mart, marts.MART_NAMES)
    assert {table.version() for table in written_once} == {1}
    assert tuples(lake.patient_scd.read(), "patient_key", "hospital", CURRENT) == [
        ("P00001", "North", True),
        ("P00002", "North", False),
        ("P00002", "South", True),
    ]


def test_merge_without_completion_marker_is_not_reapplied(
    spark, lake, bronze, monkeypatch
):
    feed = make_df(
        spark, "patient_changes", make_change(1, None, 20, name="Bob", age=41)
    )
    create_text = Location.create_text

    def fail_on_merge_marker(file, text):
        return (
            crash()
            if str(file).endswith("nightly/merge.done")
            else create_text(file, text)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Location, "create_text", fail_on_merge_marker)
        runs.rebuild_silver(lake, bronze, feed, RunLog(lake, "nightly"))
    runs.rebuild_silver(lake, bronze, feed, RunLog(lake, "nightly"))
    assert (lake.patient_scd.version(), lake.patient_scd.read().count()) == (2, 3)


def test_incremental_load_preserves_keys_and_is_idempotent(spark, lake, bronze):
    runs.incremental_load(lake, bronze)
    next_export = make_df(
        spark, "admissions_raw", raw("Abe", 20), raw("bob", 20), raw("Ann", 2)
    )
    for _ in range(2):
        assert runs.incremental_load(lake, next_export)["patient_summary"] == 3
        expected_registry = [("abe", "P00003"), ("ann", "P00001"), ("bob", "P00002")]
        assert tuples(lake.patient_registry.read()) == expected_registry
        assert lake.silver_admissions.read().count() == 6
        assert tuples(lake.patient_scd.read(), "patient_key", START, CURRENT) == [
            ("P00001", day(9), True),
            ("P00002", day(1), False),
            ("P00002", day(20), True),
            ("P00003", day(20), True),
        ]


@pytest.mark.parametrize(
    "failing", ["landed_admissions", "export_ledger", "silver_admissions"]
)
def test_exports_load_exactly_once_if_more_arrive_after_crash(
    lake, tmp_path, monkeypatch, failing
):
    landing_dir = tmp_path / "landing"
    write_export(
        landing_dir / "file_id=2" / "a.csv",
        raw("Ann"),
        raw("Ann"),
        raw("Cy", age="old"),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(getattr(lake, failing), "append", crash)
        load_new_exports(lake, str(landing_dir))
    write_export(
        landing_dir / "file_id=10" / "a.csv",
        raw("Ann", billing_amount="100"),
        raw("Bob"),
    )
    assert [load_new_exports(lake, str(landing_dir)) for _ in range(2)] == [1, 0]
    expected_ledger = [(2, True, 3, 1, 1, 1, 1), (10, True, 2, 0, 1, 1, 2)]
    assert tuples(lake.export_ledger.read()) == expected_ledger
    assert tuples(lake.silver_admissions.read(), "name") == [("Ann",), ("Bob",)]
    assert lake.landed_admissions.read().count() == 5


def test_denormalized_star_schema_matches_clean_admissions(spread_spark, awkward_dir):
    denormalized = gold_star_schema(spread_spark, awkward_dir).toArrow()
    expected = run_sql_definition("silver_clean_admissions", awkward_dir)
    assert_same_rows(denormalized.select(RECORD_COLUMNS), expected)
    stable_keys = run_sql_definition("patient_stable_keys", awkward_dir).to_pylist()
    keys_by_name = {row["normalized_name"]: row["patient_key"] for row in stable_keys}
    for row in denormalized.to_pylist():
        assert row["patient_key"] == keys_by_name[row["name"].strip(" ").lower()]
        assert row["admission_date_key"] == int(
            row["admission_date"].isoformat().replace("-", "")
        )


def test_republished_star_schema_preserves_keys_and_detects_orphaned_facts(spark, lake):
    def publish(*hospitals):
        star.publish_star(
            lake, make_df(spark, "records", *[record(hospital=x) for x in hospitals])
        )
        return tuples(star.read_denormalized_facts(lake), "hospital_key", "hospital")

    assert publish("North", "north ") == [(1, "North"), (2, "north ")]
    assert publish("", "north ") == [(2, "north "), (3, "")]
    assert tuples(lake.mart(star.CALENDAR).read(), "date") == [
        (day(1),),
        (day(2),),
        (day(3),),
    ]
    dim_hospital = lake.mart("dim_hospital")
    dim_hospital.overwrite(dim_hospital.read().where("hospital_key < 3"))
    with pytest.raises(ValidationError, match="1 of them with a key"):
        star.validate_star(lake, 2)
