"""Tests that jobs limit shuffles and that these optimizations preserve results. All data is synthetic."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.records import columns, make_df, record, tuples, version
from wardlake.analytics.dashboards import billing_cube
from wardlake.catalog import QUERIES
from wardlake.history.changes import classify_export, materialize_merge_actions
from wardlake.operators.compact import apply_with_packed_strings
from wardlake.operators.joins import (
    BROADCAST_ROWS_SETTING,
    apply_per_key,
    split_by_bloom_filter,
)

JOINED_TEXTS_COLUMN = "_joined_texts"


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#", column_list)) for column_list in exchange_inputs]


@pytest.fixture
def shuffles_of(spark, awkward_dir, monkeypatch):
    """Return a function listing the columns of each shuffle in a query, with auto-broadcast disabled."""
    session, written_dfs = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_ROWS_SETTING, "0")

    def capture_and_write(writer, *args, write=DataFrameWriter.parquet, **kwargs):
        if writer._spark is session:
            written_dfs.append(writer._df)
        write(writer, *args, **kwargs)

    def get_shuffles(query_name: str) -> list[set[str]]:
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
        result_df = QUERIES[query_name](session, awkward_dir)
        return [
            shuffle
            for df in (*written_dfs, result_df)
            for shuffle in get_shuffle_columns(df)
        ]

    return get_shuffles


def count_shuffles_with_columns(shuffles: list[set[str]], *column_names: str) -> int:
    return sum(not shuffle.isdisjoint(column_names) for shuffle in shuffles)


def test_packed_strings_round_trip_through_shuffle(spark):
    strings = [None, "", " ", "\x1f", "a\x1fb", "é😀\n"]
    a_values, b_values = zip(*[(a, b) for a in strings for b in strings])
    df = columns(spark, a=a_values, id=range(len(a_values)), b=b_values)
    df = df.selectExpr("*", "explode(array('', string(unhex('ff')))) AS c")
    shuffled_df = apply_with_packed_strings(
        df, (), lambda packed_df: packed_df.repartition("id")
    )
    compared_columns = ("id", "a", "b", F.hex("c"))
    assert shuffled_df.dtypes == df.dtypes
    assert tuples(shuffled_df, *compared_columns) == tuples(df, *compared_columns)
    assert not count_shuffles_with_columns(
        get_shuffle_columns(shuffled_df), "a", "b", "c"
    )


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = columns(spark, id=[None, *range(2_000), 0])
    candidates, unmatched = map(
        tuples, split_by_bloom_filter(df, df.where("id % 10 = 0"), ["id"])
    )
    assert len(candidates) + len(unmatched) == 2_002
    assert all(key is None or key % 10 for (key,) in unmatched)
    assert len(candidates) < 210


def test_apply_per_key_handles_hot_and_regular_keys(spread_spark):
    df = columns(spread_spark, key=[None, "a", "b", "b", *["hot"] * 50])
    counts_df = apply_per_key(
        df, "key", lambda subset_df: subset_df.groupBy("key").count()
    )
    assert tuples(counts_df) == [(None, 1), ("a", 1), ("b", 2), ("hot", 50)]


def test_star_schema_validation_does_not_shuffle_fact_rows(shuffles_of):
    write_and_read_join_count = 5 + 7
    shuffles = shuffles_of("gold_star_schema")
    assert (
        count_shuffles_with_columns(shuffles, "billing_amount")
        == write_and_read_join_count
    )
    assert not count_shuffles_with_columns(shuffles, "medication")


def test_cube_does_not_shuffle_per_patient_sums(shuffles_of):
    shuffles = shuffles_of("dashboard_billing_cube")
    patient_shuffles = [shuffle for shuffle in shuffles if "normalized_name" in shuffle]
    assert patient_shuffles
    assert not count_shuffles_with_columns(patient_shuffles, "sum", "billing_sum")


def test_cube_counts_distinct_patients_below_and_above_cell_threshold(spark):
    admissions = [
        record("Many", medical_condition=f"condition {number}") for number in range(70)
    ]
    admissions += [
        record("Few", medical_condition=f"condition {number}") for number in range(2)
    ]
    cube_df = billing_cube(make_df(spark, "records", *admissions))
    expected = [(None, 72, 2), ("condition 0", 2, 2), ("condition 1", 2, 2)]
    expected += [(f"condition {number}", 1, 1) for number in range(2, 70)]
    actual = tuples(cube_df, "medical_condition", "admissions", "patients")
    assert sorted(actual, key=str) == sorted(expected * 8, key=str)


def test_bucket_shuffles_use_packed_strings(shuffles_of):
    bucket_shuffles = [
        shuffle
        for shuffle in shuffles_of("medallion_incremental_run")
        if "part" in shuffle
    ]
    assert (
        count_shuffles_with_columns(bucket_shuffles, JOINED_TEXTS_COLUMN)
        == len(bucket_shuffles)
        == 2
    )


def test_materialized_merge_actions_cover_new_existing_and_shared_keys(spread_spark):
    keys_by_name = {"ann": "A", "bob": "B", "bobby": "B", "cy": "C", "di": "D"}
    registry_rows = [
        {"normalized_name": name, "patient_key": key}
        for name, key in keys_by_name.items()
    ]
    admissions = [
        record(name, admitted) for admitted, name in enumerate(keys_by_name, start=2)
    ]
    admissions += [record("Cy", admitted) for admitted in range(1, 20)]
    input_dfs = (
        make_df(spread_spark, "patient_history", version("A", 1), version("D", 30)),
        make_df(spread_spark, "records", *admissions, record("Unregistered")),
        make_df(spread_spark, "patient_registry", *registry_rows),
    )
    actions_df = materialize_merge_actions(*input_dfs)
    expected = [("A", "new_version"), ("B", "new_key"), ("C", "new_key"), ("D", "late")]
    assert tuples(actions_df, "patient_key", "action") == expected
    assert tuples(actions_df) == tuples(classify_export(*input_dfs))


def test_initial_load_shuffles_records_only_by_name_and_bucket(shuffles_of):
    assert (
        count_shuffles_with_columns(
            shuffles_of("silver_scd2_initial_load"),
            JOINED_TEXTS_COLUMN,
            "medication",
            "min",
        )
        == 2
    )


def test_change_feed_joins_registry_once(shuffles_of):
    assert (
        shuffles_of("silver_load_and_merge").count({"normalized_name", "patient_key"})
        == 1
    )


def test_full_history_shuffles_records_only_by_name_and_bucket(shuffles_of):
    assert (
        count_shuffles_with_columns(
            shuffles_of("scd2_full_history"), JOINED_TEXTS_COLUMN, "medication", "min"
        )
        == 2
    )


def test_as_of_lookup_shuffles_full_records_once(shuffles_of):
    assert (
        count_shuffles_with_columns(shuffles_of("scd2_asof_lookup"), "room_number") == 1
    )
