"""Tests for table storage, scratch space and CSV files."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.records import (
    HEADER_LINE,
    columns,
    to_csv_line,
    make_df,
    raw,
    tuples,
    write_export,
)
from wardlake.bronze.exports import audit_files
from wardlake.bronze.jobs import IngestionReport, export_and_verify_csv, ingest_exports
from wardlake.lake import Lake
from wardlake.schema import HEADERS, RAW_COLUMNS
from wardlake.sources import scratch
from wardlake.sources.buckets import BucketedTable
from wardlake.sources.csv_files import read_lines, unpack_lines
from wardlake.sources.scratch import (
    materialize,
    observe_metrics,
    release,
    create_scratch_folder,
)
from wardlake.sources.table import SourceProgress, VersionedTable
from wardlake.sources.versions import TableVersion, VersionLog


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(lake) -> VersionedTable:
    return VersionedTable(lake.root / "numbers", partition_by="id % 2")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_from_same_table_preserves_reader_snapshot(spark, table):
    assert table.overwrite(spark.range(4)).count() == 4
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("id + 10 AS id"))
    assert ids(table.read()) == [10, 11, 12, 13]
    assert ids(snapshot_df) == [0, 1, 2, 3]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(4))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert (table.version(), ids(table.read())) == (1, [0, 1, 2, 3])


def test_replace_partitions_preserves_files_in_other_partitions(spark, table):
    table.overwrite(spark.range(4))
    odd_files = set(table.read(["1"]).inputFiles())
    added_df = table.replace_partitions(
        table.partitions_of(spark.range(1)), spark.range(6, 8)
    )
    assert ids(table.read()) == [1, 3, 6, 7]
    assert ids(added_df) == [6, 7]
    assert odd_files < set(table.read(["1"]).inputFiles())


def test_append_uses_existing_table_partitioning(spark, table):
    table.overwrite(spark.range(2))
    VersionedTable(table.location, partition_by="id % 5").append(spark.range(2, 6))
    assert ids(table.read(["0"])) == [0, 2, 4]


def test_progress_is_tracked_per_source(spark, table):
    table.append(spark.range(1), SourceProgress("a", 3))
    table.overwrite(spark.range(1), SourceProgress("b", 0))
    source_positions = [("a", 2), ("a", 3), ("a", 4), ("b", 0), ("c", 0)]
    assert [table.has_reached(SourceProgress(*args)) for args in source_positions] == [
        True,
        True,
        False,
        True,
        False,
    ]


def test_append_rejects_schema_mismatch(spark, table):
    table.append(spark.range(2))
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(2).selectExpr("int(id) AS id"))


@pytest.mark.parametrize("commits", [1, 2, 3, 8, 13])
def test_reader_sees_commits_from_another_writer(table, commits):
    writer = VersionLog(table.location)
    for expected_version in (commits, 2 * commits):
        for _ in range(commits):
            writer.commit(TableVersion(writer.latest().number + 1))
        assert table.version() == expected_version


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_upsert_replaces_all_rows_with_matching_keys(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    table, expected = (
        BucketedTable(Lake(spark, str(tmp_path)).root / "keyed", "key"),
        {},
    )
    table.create_if_missing("key bigint, batch bigint")
    for batch, keys in enumerate([[1, 1, 2, 3], [1, 4], [2, 2, *range(4, 20)]]):
        updates_df = columns(spark, key=keys, batch=[batch] * len(keys))
        table.touched_by(updates_df).replace_with(updates_df)
        expected |= {key: [(key, batch)] * keys.count(key) for key in keys}
        assert tuples(table.read()) == sorted(
            row for rows in expected.values() for row in rows
        )


def test_create_text_does_not_overwrite_existing_file(lake):
    file = lake.root / "note"
    file.create_text("first")
    with pytest.raises(FileExistsError):
        file.create_text("second")
    assert file.read_text() == "first"


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_only_scratch_tables_can_be_released(spark):
    materialized_df = materialize(spark.range(0, 3, 1, 1))
    file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(file)))
    assert file.exists()
    release(materialized_df)
    assert not file.exists()


def test_materialize_step_releases_intermediate_tables_and_keeps_input(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    input_df = materialize(session.range(3))

    def duplicate_rows(df):
        release(materialize(df))
        return materialize(df).union(scratch.materialize_step(materialize, df))

    result_df = scratch.materialize_step(duplicate_rows, input_df)
    with pytest.raises(IndexError):
        scratch.materialize_step(lambda: duplicate_rows(input_df).columns[1])
    assert (ids(input_df), ids(result_df)) == ([0, 1, 2], [0, 0, 1, 1, 2, 2])
    assert len(list(tmp_path.iterdir())) == 2


def test_metrics_are_computed_directly_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(scratch, "OBSERVATION_WAIT_SECONDS", 0.1)
    _, get_metrics = observe_metrics(spark.range(5), total=F.sum("id"))
    assert get_metrics() == {"total": 10}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_each_export_is_parsed_with_its_own_header(spark, lake, tmp_path):
    folder = Path(
        write_export(tmp_path / "landing zone" / "a b%20.csv", raw(' Bo, "Jo" '))
    )
    reversed_column_lines = [
        to_csv_line(HEADERS[::-1]),
        "  ",
        to_csv_line(list(raw("Cy").values())[::-1]),
    ]
    (folder / "windows.csv").write_bytes(
        ("\ufeff" + "\r\n".join(reversed_column_lines)).encode()
    )
    (folder / "renamed.csv").write_text(
        HEADER_LINE.replace("Age", "Years") + "\nDee,3\n"
    )

    for _ in range(2):
        assert ingest_exports(lake, str(folder)) == IngestionReport(3, 1, 2, 15)
    bronze_df = lake.bronze_admissions.read()
    assert tuple(bronze_df.columns) == HEADERS
    assert tuples(bronze_df, "Name", "Blood Type") == [
        (' Bo, "Jo" ', "A+"),
        ("Cy", "A+"),
    ]
    (rejected,) = lake.rejected_files.read().collect()
    assert rejected.file_id.endswith("renamed.csv")
    audit_df = audit_files(read_lines(spark, str(folder)))
    expected = [(False, 1, 0), (True, 1, 0), (True, 1, 1)]
    assert tuples(audit_df, "accepted", "data_lines", "blank_lines") == expected


def test_file_split_across_tasks_drops_only_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    names = [f"patient {number:03d}" for number in range(300)]
    folder = write_export(tmp_path / "landing" / "large.csv", *map(raw, names))
    lake = Lake(session, str(tmp_path / "lake"))
    ingest_exports(lake, folder)
    assert tuples(lake.bronze_admissions.read(), "Name") == [(name,) for name in names]
    assert len(lake.bronze_admissions.read().inputFiles()) > 4


def test_unpack_lines_splits_large_file_and_repeats_header(spark, tmp_path):
    lines_df = columns(
        spark, file_id=[7] * 5, line_no=[5, 4, 3, 2, 1], line=list("dcbaH")
    )
    unpack_lines(lines_df, str(tmp_path / "out"), lines_per_file=3)
    part_contents = sorted(
        path.read_text() for path in (tmp_path / "out").rglob("part-*")
    )
    assert part_contents == ["H\na\n", "H\nb\nc\nd\n"]


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic strings built from characters that CSV readers and writers often mishandle.
    rng = Random(2)
    tokens = [*',"\\\n\r\t #ø😀0\0\ufeff', "\r\n", '""', '\\"', "null", "x" * 5_000]
    values = [
        *tokens,
        *["".join(rng.choices(tokens, k=4)) for _ in range(400)],
        "",
        None,
    ]
    rows = [dict.fromkeys(RAW_COLUMNS, value) for value in values]
    rows += [dict(zip(RAW_COLUMNS, HEADERS))] * 2
    source_df = make_df(spark, "admissions_raw", *rows)
    exported_df = export_and_verify_csv(source_df, str(tmp_path / "csv"))
    assert tuples(exported_df) == tuples(source_df.replace("", None))


def test_csv_export_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        export_and_verify_csv(make_df(spark, "admissions_raw", raw()), str(tmp_path))
