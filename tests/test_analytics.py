"""Test stay reports on hand-written records, and estimates and scores against exact results."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql_definition
from tests.records import day, make_df, record, tuples
from tests.test_operators import solve_page_rank
from wardlake.analytics import queries, stays
from wardlake.schema import RECORD_COLUMNS


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def admissions(data_dir) -> pd.DataFrame:
    return run_sql_definition("named_admissions", data_dir).to_pandas()


def test_readmission_window_is_one_to_thirty_days_after_discharge(spark):
    return_days = {
        "same day": [3],
        "day 1": [4],
        "day 30": [33],
        "day 31": [34],
        "transfer": [3, 9],
    }
    records = [
        record(name, admitted=1, nights=2, hospital=name) for name in return_days
    ]
    records += [
        record(name, return_day, nights=90)
        for name, days in return_days.items()
        for return_day in days
    ]
    rates_df = stays.readmission_rates(make_df(spark, "records", *records)).where(
        "readmitted > 0"
    )
    assert tuples(rates_df, "hospital") == [("day 1",), ("day 30",), ("transfer",)]


def test_overlapping_stays_merge_into_one_episode(spark):
    periods = [(1, 9), (2, 1), (10, 2), (13, 0), (20, -1)]
    records_df = make_df(
        spark, "records", *[record("Ann", *period) for period in periods]
    )
    episodes = tuples(
        stays.care_episodes(records_df), "episode_start", "episode_end", "stays"
    )
    assert episodes == [(day(1), day(12), 3), (day(13), day(13), 1)]


def test_bed_nights_are_split_at_month_end(spark):
    records = record("Ann", 30, 4), record("Bob", 31, 2), record("Cy", 31, 0)
    assert tuples(
        stays.bed_occupancy(make_df(spark, "records", *records)).drop("hospital")
    ) == [
        ("2024-01", 3, 2, day(31)),
        ("2024-02", 3, 2, day(32)),
    ]


def test_approx_distinct_patients_are_within_five_percent(spark, data_dir, admissions):
    names_by_group = {}
    for row in admissions.itertuples():
        for insurer in (row.insurance_provider, None):
            for month in (f"{row.admission_date:%Y-%m}", None):
                names_by_group.setdefault((insurer, month), []).append(
                    row.normalized_name
                )
    estimates = queries.approx_distinct_patients(spark, data_dir).collect()
    assert len(estimates) == len(names_by_group)
    for insurer, month, record_count, patient_count in estimates:
        names = names_by_group[insurer, month]
        assert record_count == len(names)
        assert patient_count == pytest.approx(len(set(names)), rel=0.05)


def test_approx_billing_quantiles_are_within_rank_error_bound(
    spark, data_dir, admissions
):
    groups = admissions.groupby(
        ["medical_condition", "insurance_provider"]
    ).billing_amount
    estimates = queries.approx_billing_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for condition, insurer, size, *quantiles in estimates:
        amounts = sorted(groups.get_group((condition, insurer)))
        assert size == len(amounts)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            rank_bounds = (
                math.floor((q - 0.002) * size),
                math.ceil((q + 0.002) * size) + 1,
            )
            min_rank, max_rank = np.clip(rank_bounds, 1, size)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_frequent_values_are_exact(spark, data_dir):
    bronze_pdf = pd.read_parquet(f"{data_dir}/admissions_raw.parquet")
    counts = Counter(
        (column, value.strip(" ").lower())
        for column in ("name", "doctor", "hospital")
        for value in bronze_pdf[column].dropna()
    )
    expected = sorted(
        (*key, count) for key, count in counts.items() if 200 * count >= len(bronze_pdf)
    )
    assert tuples(queries.approx_frequent_values(spark, data_dir)) == expected


def test_flow_rank_matches_exact_page_rank(spark, data_dir, admissions):
    hospital_ids = {name: i for i, name in enumerate(sorted(set(admissions.hospital)))}
    visit_key = ["normalized_name", "admission_date"]
    visits_pdf = (
        admissions.sort_values(list(RECORD_COLUMNS))
        .drop_duplicates(visit_key)
        .sort_values(visit_key)
    )
    edge_weights = Counter(
        (hospital_ids[earlier.hospital], hospital_ids[later.hospital])
        for earlier, later in pairwise(visits_pdf.itertuples())
        if earlier.normalized_name == later.normalized_name
        and earlier.hospital != later.hospital
    )
    out_degree, in_degree = (
        Counter(endpoints) for endpoints in zip(*edge_weights.elements())
    )
    scores = solve_page_rank(len(hospital_ids), edge_weights)
    assert tuples(queries.hospital_flow_rank(spark, data_dir)) == [
        (name, in_degree[i], out_degree[i], pytest.approx(scores[i], rel=1e-7))
        for name, i in hospital_ids.items()
    ]
