"""Tests for query plan scans and shuffles, output ordering and correctness under task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.records import tuples
from wardlake.catalog import QUERIES
from wardlake.operators.joins import HotKeys, skew_join
from wardlake.operators.ranking import with_row_number
from wardlake.sources.buckets import BucketedTable
from wardlake.sources.location import Location
from wardlake.sources.table import VersionedTable


@pytest.fixture
def plan_of(spread_spark, awkward_dir, capsys):
    def get_plan(query_name: str) -> str:
        QUERIES[query_name](spread_spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def all_plans_of(spark, awkward_dir, capsys, monkeypatch):
    """Return a function that captures the plans of a query's writes, followed by its final plan."""
    session = spark.newSession()

    def explain_and_write(writer, *args, write=DataFrameWriter.parquet, **kwargs):
        if writer._spark is session:
            writer._df.explain("formatted")
        write(writer, *args, **kwargs)

    def get_plans(query_name: str) -> str:
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        QUERIES[query_name](session, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return get_plans


def shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_mart_prunes_columns_and_pushes_down_is_current_filter(plan_of):
    plan = plan_of("gold_insurance_analytics")
    assert (
        "struct<insurance_provider:string,billing_amount:double,is_current:boolean>"
        in plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(is_current,true\)", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("scd2_key_history", "EqualTo(patient_key,P00001)"),
        ("scd2_snapshot_at_date", "LessThanOrEqual(effective_start_date,2023-12-31)"),
        ("dq_negative_billing", "StringContains(billing_amount,-)"),
        ("patient_hash_keys", "IsNotNull(name)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert re.search(f"PushedFilters: .*{re.escape(pushed)}", plan_of(name))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("silver_conform_types", 0),
        ("patient_hash_keys", 1),
        ("bronze_column_profile", 1),
        ("dq_stage_counts", 2),
        ("scd2_snapshot_at_date", 1),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("silver_scd2_initial_load", "admissions_raw"),
        ("scd2_full_history", "admissions_raw"),
        ("scd2_detect_changes", "admissions_raw"),
        ("gold_hospital_ranking", "patient_history"),
        ("gold_rank_movement", "patient_history"),
    ],
)
def test_large_table_is_scanned_once(all_plans_of, name, table):
    assert all_plans_of(name).count(f"/{table}.parquet]") == 1


def test_initial_load_has_no_joins(all_plans_of):
    assert "Join" not in all_plans_of("silver_scd2_initial_load")


def test_admissions_are_aggregated_before_registry_join(plan_of):
    plan_details = plan_of("scd2_detect_changes").partition("\n(1) ")[2]
    assert re.search(
        r"Aggregate\n.*\nKeys \[1\]: \[normalized_name",
        plan_details.partition("Join")[0],
    )


def test_billing_amount_is_parsed_once(plan_of):
    assert plan_of("patient_hash_keys").count("RLIKE(billing_amount") == 1


def test_registry_check_does_not_shuffle_full_records(plan_of):
    shuffled = shuffled_columns(plan_of("scd2_registry_mismatches"))
    assert "patient_key" in shuffled
    assert not shuffled & {"hospital", "doctor", "billing_amount"}


def test_small_key_lookup_does_not_shuffle_large_table(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    table = BucketedTable(Location(session, str(tmp_path / "keyed")), "id")
    table.overwrite(session.range(5_000).selectExpr("id", "string(id) AS payload"))
    matched_df = table.touched_by(session.range(3)).rows()
    matched_df.explain("formatted")
    assert "payload" not in shuffled_columns(capsys.readouterr().out)
    assert tuples(matched_df) == [(0, "0"), (1, "1"), (2, "2")]


@pytest.mark.parametrize(
    "name",
    [
        "gold_hospital_ranking",
        "gold_rank_movement",
        "gold_month_end_snapshots",
        "scd2_merge_dry_run",
        "scd2_asof_lookup",
        "silver_keyed_admissions",
        "hospital_readmission_rates",
        "patient_name_near_matches",
    ],
)
def test_plan_has_no_global_window_cross_join_or_python_udf(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC) |specifiedwindowframe)", plan
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("gold_hospital_analytics", "total_patients", True),
        ("gold_condition_analytics", "total_patients", True),
        ("gold_insurance_analytics", "total_patients", True),
        ("gold_admission_type", "total_patients", True),
        ("gold_monthly_admission", "admission_month", False),
        ("gold_hospital_ranking", "hospital_rank", False),
        ("dq_repeated_names", "records", True),
        ("scd2_key_history", "effective_start_date", False),
        ("silver_keyed_preview", "patient_key", False),
    ],
)
def test_output_is_sorted(spread_spark, sample_dir, name, column, descending):
    rows = QUERIES[name](spread_spark, sample_dir).collect()
    values = [row[column] for row in rows if row[column] is not None]
    assert len(values) > 1
    assert values == sorted(values, reverse=descending)


def test_row_numbers_joins_and_counts_are_correct_after_task_retries(
    spread_spark, lake
):
    @F.udf("bigint")
    def fail_first_attempt(value):
        if value % 100 == 99 and not TaskContext.get().attemptNumber():
            raise OSError("made-up loss of a task")
        return value

    ids_df = spread_spark.range(0, 900, 1, 3).select(
        fail_first_attempt("id").alias("id")
    )
    numbered_df = with_row_number(ids_df.toDF("key"), ["key"], "number")
    facts_df = ids_df.selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    hot_keys = HotKeys(
        spread_spark.range(1).select(F.xxhash64("id"), F.lit(3)), count=1
    )
    joined_df = skew_join(facts_df, numbered_df, ["key"], hot=hot_keys)

    table = VersionedTable(lake.root / "joined")
    assert (
        table.overwrite(
            joined_df.select(fail_first_attempt("id").alias("id"), "number")
        ).count()
        == 900
    )
    assert tuples(table.read()) == [(i, i + 1 if i % 3 else 1) for i in range(900)]


def test_name_variants_are_generated_once(all_plans_of):
    plans = all_plans_of("patient_identity_clusters")
    assert len(re.findall(r"explode\(sequence\(\d, length\(text", plans)) == 1


def test_only_names_with_shared_variant_are_compared(plan_of):
    plan = plan_of("patient_name_near_matches")
    assert "overlay" not in plan
    assert re.search(r"BroadcastHashJoin\nLeft keys \[1\]: \[pmod\(xxhash64\(id#", plan)
