"""Tests for the SCD2 operators: hand-written timelines and invariants on the edge-case tables."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.records import make_change, columns, day, make_df, tuples, version
from wardlake.history.inputs import patient_changes, patient_history
from wardlake.operators import scd2
from wardlake.operators.scd2 import CURRENT, END, OPEN_END, START
from wardlake.schema import PATIENTS
from wardlake.sources.scratch import materialize


def timeline(history_df) -> list[tuple]:
    return tuples(history_df, "patient_key", START, END, CURRENT, "hospital")


def run_merge(spark, merge_fn, versions, changes) -> list[tuple]:
    history_df = make_df(spark, "patient_history", *versions)
    return timeline(
        merge_fn(history_df, make_df(spark, "patient_changes", *changes), PATIENTS)
    )


def test_merge_applies_successive_changes_and_inserts_new_key_once(spark):
    changes = [
        make_change(1, "A", 10, hospital="superseded"),
        make_change(2, "A", 10, hospital="South"),
        make_change(3, "A", 15, hospital="South"),
        make_change(4, "A", 20),
        *[make_change(5, "B", 7)] * 2,
    ]
    assert run_merge(spark, scd2.merge, [version("A", 1)], changes) == [
        ("A", day(1), day(9), False, "North"),
        ("A", day(10), day(19), False, "South"),
        ("A", day(20), OPEN_END, True, "North"),
        ("B", day(7), OPEN_END, True, "North"),
    ]


def test_explain_changes_reports_every_action_type(spark):
    history_df = make_df(
        spark, "patient_history", version("A", 5, age=None), version("C", 1, 3)
    )
    changes_by_action = {
        "unusable": make_change(1, None, 9),
        "late": make_change(2, "A", 5, hospital="South"),
        "superseded": make_change(3, "A", 9, hospital="South"),
        "unchanged": make_change(4, "A", 9, age=None),
        "new_key": make_change(5, "B", 9),
        "new_version": make_change(6, "C", 9),
    }
    changes_df = make_df(spark, "patient_changes", *changes_by_action.values())
    actual = tuples(
        scd2.explain_changes(history_df, changes_df, PATIENTS), "change_id", "action"
    )
    assert [action for _, action in actual] == list(changes_by_action)


def test_unguarded_merge_produces_inverted_ranges_and_duplicates(spark):
    changes = [make_change(1, "A", 5), make_change(2, "B", 7)]
    assert run_merge(spark, scd2.merge_unguarded, [version("A", 5)], changes) == [
        ("A", day(5), day(4), False, "North"),
        ("A", day(5), OPEN_END, True, "North"),
        *[("B", day(7), OPEN_END, True, "North")] * 2,
    ]


def test_backfill_splits_version_at_late_arriving_change(spark):
    versions = [version("A", 1, 19), version("A", 20), *[version("B", 9, 2)] * 2]
    assert run_merge(
        spark, scd2.backfill, versions, [make_change(1, "A", 10, hospital="South")]
    ) == [
        ("A", day(1), day(9), False, "North"),
        ("A", day(10), day(19), False, "South"),
        ("A", day(20), OPEN_END, True, "North"),
        *[("B", day(9), day(2), False, "North")] * 2,
    ]


@pytest.mark.parametrize("merge", [scd2.merge, scd2.backfill])
def test_applying_changes_is_idempotent(spark, awkward_dir, merge):
    changes_df = patient_changes(spark, awkward_dir)
    merged_df = materialize(
        merge(patient_history(spark, awkward_dir), changes_df, PATIENTS)
    )
    assert_same_rows(merge(merged_df, changes_df, PATIENTS), merged_df)


def test_repaired_table_passes_integrity_checks_and_keeps_all_keys(spark, awkward_dir):
    history_df = patient_history(spark, awkward_dir)
    repaired_df = materialize(scd2.repair(history_df, PATIENTS))
    assert not scd2.integrity_faults(history_df, PATIENTS).isEmpty()
    assert scd2.integrity_faults(repaired_df, PATIENTS).isEmpty()
    assert set(tuples(repaired_df, "patient_key")) == set(
        tuples(history_df, "patient_key")
    )
    assert_same_rows(scd2.repair(repaired_df, PATIENTS), repaired_df)


def test_validity_spans_resume_outer_version_after_nested_version_ends(spark):
    versions = [
        version("A", 1, 30, hospital="outer"),
        version("A", 5, 20, hospital="middle"),
        version("A", 10, 12, hospital="inner"),
        version("A", 15, 14, hospital="inverted"),
        version("A", 40, hospital="after a gap"),
    ]
    spans_df = scd2.validity_spans(
        make_df(spark, "patient_history", *versions), PATIENTS, ["hospital"]
    )
    assert tuples(spans_df, "first_day", "last_day", "hospital") == [
        (day(1), day(4), "outer"),
        (day(5), day(9), "middle"),
        (day(10), day(12), "inner"),
        (day(13), day(20), "middle"),
        (day(21), day(30), "outer"),
        (day(40), OPEN_END, "after a gap"),
    ]


def test_validity_spans_match_brute_force_on_random_timelines(spark):
    rng = Random(6)
    starts = [
        (f"K{key}", rng.randrange(40)) for key in range(150) for _ in range(key % 12)
    ]
    periods = [(key, start, start + rng.randrange(-2, 25)) for key, start in starts]
    history_df = make_df(
        spark, "patient_history", *[version(*period) for period in periods]
    )
    spans_df = scd2.validity_spans(history_df, PATIENTS, [START])
    daily_df = spans_df.select(
        "patient_key", F.explode(F.sequence("first_day", "last_day")), START
    )
    expected_starts = {
        (key, day(day_number)): day(start)
        for key, start, end in sorted(periods)
        for day_number in range(start, end + 1)
    }
    assert tuples(daily_df) == sorted(
        (*key_and_date, start) for key_and_date, start in expected_starts.items()
    )


def test_differences_counts_duplicate_rows(spark):
    common_versions = [version("A", 1, age=None), version("B", 1)]
    left_df = make_df(
        spark, "patient_history", *common_versions, version("B", 1), version("C", 1)
    )
    right_df = make_df(
        spark,
        "patient_history",
        *common_versions,
        version("C", 1, age=41),
        version("D", 1, 2),
    )
    assert tuples(scd2.differences(left_df, right_df, PATIENTS)) == [
        ("B", 1, 0, 2, 1),
        ("C", 1, 1, 1, 1),
        ("D", 0, 1, 0, 0),
    ]


def test_as_of_join_matches_brute_force_lookup(spark, awkward_dir):
    history_df = patient_history(spark, awkward_dir)
    periods = tuples(history_df, "patient_key", START, END)
    lookups = [
        (key, day(-70) + timedelta(days=offset))
        for key in (None, "P00001", "P00004", "P00009", "unknown")
        for offset in range(900)
    ]
    keys, dates = zip(*lookups)
    facts_df = columns(spark, patient_key=keys, day=dates)
    result_df = scd2.as_of(facts_df, history_df, PATIENTS, "day", {START: "start"})
    assert tuples(result_df) == [
        (
            key,
            date,
            max(
                (s for k, s, e in periods if k == key and s <= date <= e), default=None
            ),
        )
        for key, date in lookups
    ]


def test_operators_support_custom_key_and_attributes(spark):
    price_dimension = scd2.Dimension("product", ("price",))
    observed_dates = [day(1), day(4), day(2)]
    prices_df = columns(
        spark, product=[1, 1, 2], price=[5.0, 6.5, 9.0], seen=observed_dates
    )
    history_df = scd2.full_history(prices_df, price_dimension, "seen")
    changes_df = history_df.where("product = 2").withColumns(
        {"change_id": F.lit(1), "price": F.lit(8.0), START: F.lit(day(6))}
    )
    assert tuples(
        scd2.change_log(
            scd2.merge(history_df, changes_df, price_dimension), price_dimension
        )
    ) == [
        (1, day(4), "price", "5.000000", "6.500000"),
        (2, day(6), "price", "9.000000", "8.000000"),
    ]
