"""End-to-end CLI tests, from landed files to marts."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.records import (
    make_change,
    make_message,
    raw,
    tuples,
    version,
    write_export,
    write_table,
)
from wardlake.catalog import QUERIES
from wardlake.cli import main


@pytest.fixture
def run(lake):
    """Return a function that runs a CLI command against the test lake."""
    return lambda command, *options: main([command, "--lake", str(lake.root), *options])


@pytest.fixture
def result_of(run, tmp_path):
    """Return a function that runs a CLI command and returns its sorted output rows."""
    output_dirs = (tmp_path / f"result-{index}" for index in count())

    def run_and_collect(*args: str) -> list[tuple]:
        output_dir = next(output_dirs)
        run(*args, "--output", str(output_dir))
        return sorted(
            tuple(row.values()) for row in pq.read_table(output_dir).to_pylist()
        )

    return run_and_collect


def test_load_merge_and_publish(lake, run, result_of, tmp_path, capsys):
    first_export = write_export(tmp_path / "first" / "a.csv", raw("Bob"))
    second_export = write_export(
        tmp_path / "second" / "a.csv", raw("Ann"), raw("Cy", age="old")
    )
    change = make_change(1, "P00001", 9, hospital="South", billing_amount=321.0)
    feed_path = write_table(tmp_path / "feed.parquet", "patient_changes", [change])

    run(
        "full-load",
        "--exports",
        first_export,
        "--run-id",
        "one",
        "--stop-after",
        "clean",
    )
    assert not lake.patient_scd.exists()
    run("full-load", "--exports", first_export, "--run-id", "one")
    run("incremental-load", "--exports", second_export)
    assert [row[-1] for row in result_of("dry-run", "--changes", feed_path)] == [
        "new_version"
    ]
    run("merge", "--changes", feed_path)
    run("publish")
    summary = result_of("sql", "SELECT patient_key, hospital FROM patient_summary")
    assert summary == [("P00001", "South"), ("P00002", "North")]

    run("patient", "P00001")
    assert "321.0" in capsys.readouterr().out
    run("quarantine")
    assert tuples(lake.quarantine.read(), "name", "bad_column") == [("Cy", "age")]
    main(["audit", "--exports", first_export])
    assert "a.csv" in capsys.readouterr().out


def test_load_options(lake, run, tmp_path):
    csv_path = tmp_path / "landing" / "a.csv"
    rows = raw('Bo "Jo"'), raw("Cy", discharge_date="2020-01-01"), raw("Dee", age="old")
    load_args = (
        "full-load",
        "--exports",
        write_export(csv_path, *rows),
        "--stop-after",
        "clean",
    )
    csv_path.write_text(csv_path.read_text().replace('\\"', '""'))
    run(*load_args, "--escape", '"', "--enforce-dates")
    assert tuples(lake.silver_admissions.read(), "name") == [('Bo "Jo"',)]
    with pytest.raises(Exception, match="column age holds text that is no int"):
        run(*load_args, "--strict")


def test_adopt_and_repair_table(lake, run, result_of, tmp_path, capsys):
    renamed_versions = version("B", 1, 4, name=" BOB"), version("B", 5, name="Rob")
    versions = [version("A", 1), version("A", 1), *renamed_versions]
    history_path = write_table(
        tmp_path / "history.parquet", "patient_history", versions
    )
    run("adopt", "--history", history_path)
    assert tuples(lake.patient_registry.read()) == [("ann test", "A"), ("bob", "B")]
    assert result_of("compare", "--history", history_path) == []
    assert [row[0] for row in result_of("check")] == ["A"]

    run("repair")
    assert result_of("check") == []
    assert result_of("compare", "--history", history_path) == [("A", 0, 1, 1, 2)]

    run("tables")
    assert "patient_scd: version 2, 3 rows" in capsys.readouterr().out


def test_stream_feed_after_archive_replay(lake, run, tmp_path):
    archived_messages = [
        make_message(1, raw(hospital="West")),
        make_message(2, raw("Bob")),
    ]
    archive = write_table(
        tmp_path / "archive.parquet", "admission_messages", archived_messages
    )
    run("replay", "hospitals", "--archive", archive)
    new_message = make_message(3, raw(admitted=5))
    write_table(tmp_path / "feed" / "a.parquet", "admission_messages", [new_message])
    run("stream", "hospitals", "--feed", str(tmp_path / "feed"))
    mart_df = lake.live_hospital_analytics.read()
    assert tuples(mart_df, "hospital", "total_patients") == [("North", 2)]


def test_unpack_archive_with_spark_conf(spark, tmp_path):
    lines = [
        {"file_id": 1, "line_no": number, "line": f"line {number}"} for number in (2, 1)
    ]
    archive = write_table(tmp_path / "archive.parquet", "export_lines", lines)
    unpack_args = ["unpack", "--archive", archive, "--exports", str(tmp_path / "out")]
    main(["--conf", "spark.wardlake.example=a=b", *unpack_args])
    assert [file.read_text() for file in (tmp_path / "out").rglob("part-*")] == [
        "line 1\nline 2\n"
    ]
    assert spark.conf.get("spark.wardlake.example") == "a=b"


def test_retrain_uses_records_from_all_loads(run, result_of, tmp_path):
    for load, days in enumerate([(1, 2), (35, 70)]):
        exports = write_export(
            tmp_path / f"{load}" / "a.csv", *[raw(admitted=day) for day in days]
        )
        run("incremental-load", "--exports", exports, "--stop-after", "accumulate")
    run("retrain", "--today", "2024-04-01")
    log = result_of(
        "sql", "SELECT training_records, promoted FROM billing_amount_version_log"
    )
    assert log == [(3, True)]
    run("score", "--since", "2024-03-01")
    scored = result_of(
        "sql", "SELECT admission_date, prediction FROM billing_amount_predictions"
    )
    assert scored == [(date(2024, 3, 10), pytest.approx(100, rel=0.01))]


def test_accumulate_link_and_publish_star_schema(run, result_of, tmp_path):
    write_export(tmp_path / "landing" / "file_id=1" / "a.csv", raw("Ann"), raw("Bob"))
    run("accumulate", "--exports", str(tmp_path / "landing"))
    run("star")
    names_sql = "SELECT normalized_name FROM fact_admissions JOIN dim_patient USING (patient_key)"
    assert result_of("sql", names_sql) == [("ann",), ("bob",)]
    assert [row[0] for row in result_of("link")] == ["P00001", "P00002"]


def test_every_query_is_documented():
    docs_text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []


def test_list_and_write_named_queries(spark, awkward_dir, tmp_path, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(
        [
            "query",
            "dq_stage_counts",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert pq.read_table(tmp_path / "out").num_rows == 4
