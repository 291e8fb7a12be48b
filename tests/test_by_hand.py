"""Test catalog queries on a small dataset against hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.records import (
    HEADER_LINE,
    to_csv_line,
    day,
    make_df,
    raw,
    tuples,
    version,
    write_tables,
)
from wardlake.catalog import QUERIES

ADMISSIONS = [
    raw("Ann", 1, billing_amount="10", discharge_date="2024-01-02"),
    raw("ann ", 1, billing_amount="20", blood_type="B+", age="43"),
    raw("Anne", 2, billing_amount="30.01", hospital="South", test_results="Unclear"),
    raw("Bob", 61, billing_amount="40", medication="Rest", discharge_date="2024-03-06"),
    raw("Cy", 62, billing_amount="900", hospital="South", gender="female "),
    raw("Dee", 367, billing_amount="5", medical_condition="Flu"),
    raw("Ann", 1, billing_amount="10.0", discharge_date="2024-01-02"),
    raw(None, age="old"),
    raw(None, age="older"),
    raw(" ", age=None),
]
HISTORY = [
    version("P00001", 0, 31, name="Ann", billing_amount=1.0),
    version(
        "P00001", 32, name="Ann", hospital="South", insurance_provider="Best", age=41
    ),
    version("P00002", 0, name="Rob", billing_amount=0.005, admission_type=None),
    version(
        "P00009", 40, hospital="South", billing_amount=None, admission_date=day(40)
    ),
]
REGISTRY = {"ann": "P00001", "bob": "P00002", "zed": "P00007"}

EXPECTED = {
    "gold_condition_analytics": [("Fracture", 3, 40.33, 100.01, 50.0)],
    "gold_insurance_analytics": [("Acme", 2, 0.01, 0.01), ("Best", 1, 100.0, 100.0)],
    "gold_monthly_admission": [
        ("2024-01", 2, 100.01, 50.0),
        ("2024-02", 1, None, None),
    ],
    "gold_admission_type": [(None, 1, 0.01, 0.01), ("Planned", 2, 100.0, 100.0)],
    "gold_rank_movement": [("North", 2, 1, 1, 2, -1), ("South", 0, 2, None, 1, None)],
    "gold_month_end_snapshots": [
        (date(2023, 12, 31), "Acme", 2, 1.01, 0.5),
        (date(2024, 1, 31), "Acme", 2, 1.01, 0.5),
        (date(2024, 2, 29), "Acme", 2, 0.01, 0.01),
        (date(2024, 2, 29), "Best", 1, 100.0, 100.0),
    ],
    "insurer_switch_flows": [(2024, "acme", "best", 1, 1)],
    "scd2_registry_mismatches": [
        ("P00002", "renamed", "bob", "rob"),
        ("P00007", "no_history", "zed", None),
        ("P00009", "unregistered", None, "ann test"),
    ],
    "dq_stray_spellings": [("gender", "female ", 1, "Female", 5)],
    "dq_tied_latest_admissions": [
        ("ann", day(1), 2, "name, age, blood_type, billing_amount, discharge_date")
    ],
    "dq_shared_name_conflicts": [("ann", 2, 1, 2, 3)],
    "patient_key_crosswalk": [
        ("ann", "P00001", "P00001", "same"),
        ("anne", None, "P00002", "added"),
        ("bob", "P00002", "P00003", "renumbered"),
        ("cy", None, "P00004", "added"),
        ("dee", None, "P00005", "added"),
        ("zed", "P00007", None, "absent"),
    ],
    "patient_identity_clusters": [
        ("ann", "ann", 2, 3),
        ("anne", "ann", 2, 3),
        *[(name, name, 1, 1) for name in ("bob", "cy", "dee")],
    ],
    "top_hospitals_by_condition": [
        ("Flu", 2025, 1, "North", 1, 1.0),
        ("Fracture", 2024, 1, "North", 3, 0.6),
        ("Fracture", 2024, 2, "South", 2, 0.4),
    ],
    "medication_result_shares": [
        ("Flu", "Placebo", "Clear", 1, 1.0, 1.0),
        ("Fracture", "Placebo", "Clear", 3, 0.75, 0.8),
        ("Fracture", "Placebo", "Unclear", 1, 0.25, 0.2),
        ("Fracture", "Rest", "Clear", 1, 1.0, 0.8),
    ],
    "length_of_stay_stats": [
        ("Flu", "Planned", 1, 2.0, 2.0, 2.0, 2, 2.5),
        (
            "Fracture",
            "Planned",
            5,
            2.4,
            2.0,
            pytest.approx(3.8),
            5,
            pytest.approx(1000.01 / 12),
        ),
    ],
}

# For larger results: a filter condition and the rows expected to match it.
EXPECTED_SUBSETS = {
    "bronze_column_profile": (
        "position < 3",
        [(1, "name", 10, 8, 1, 1, 4), (2, "age", 10, 9, 0, 0, 5)],
    ),
    "dq_null_counts": ("deduplicated_nulls > 0", [("age", 1, 2, 2), ("name", 2, 0, 1)]),
    "dashboard_billing_cube": (
        "coalesce(medical_condition, insurance_provider, admission_type) IS NULL",
        [
            (None, None, None, None, 6, 5, 1005.01, 167.5),
            (2024, None, None, None, 5, 4, 1000.01, 200.0),
            (2025, None, None, None, 1, 1, 5.0, 5.0),
        ],
    ),
    "dashboard_monthly_trend": (
        "medical_condition = 'Fracture' AND admission_month IN ('2024-02', '2024-03', '2025-01')",
        [
            ("Fracture", "2024-02", 0, -3, None, 1.5),
            ("Fracture", "2024-03", 2, 2, None, pytest.approx(5 / 3)),
            ("Fracture", "2025-01", 0, 0, -3, 0.0),
        ],
    ),
    "model_input_drift": (
        "feature = 'medical_condition'",
        [
            (
                "2025-01",
                "medical_condition",
                1,
                pytest.approx((2 / 3 - 1 / 7) * math.log(12)),
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    registry = [
        {"normalized_name": name, "patient_key": key} for name, key in REGISTRY.items()
    ]
    tables = dict(
        admissions_raw=ADMISSIONS, patient_history=HISTORY, patient_registry=registry
    )
    return write_tables(tmp_path_factory.mktemp("by_hand"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert tuples(QUERIES[name](spark, data_dir)) == EXPECTED[name]


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_filtered_query_returns_expected_rows(spark, data_dir, name):
    condition, expected = EXPECTED_SUBSETS[name]
    assert tuples(QUERIES[name](spark, data_dir).where(condition)) == expected


def test_outlier_fence_is_three_iqr_above_upper_quartile(spark, data_dir):
    outliers_df = QUERIES["billing_outliers"](spark, data_dir)
    assert tuples(outliers_df, "name", "upper_fence") == [("Cy", 100)]


def test_six_character_keys_collide_beyond_99999_patients(spark, tmp_path):
    name_col = F.format_string("patient %06d", F.col("number"))
    template_df = make_df(spark, "admissions_raw", raw())
    admissions_df = template_df.selectExpr(
        "*", "explode(sequence(1, 100010)) number"
    ).withColumn("name", name_col)
    admissions_df.drop("number").write.parquet(f"{tmp_path}/admissions_raw.parquet")
    assert tuples(QUERIES["dq_key_counts"](spark, str(tmp_path))) == [
        ("fixed_width", 100_010, 99_999, 11),
        ("hash", 100_010, 100_010, 0),
        ("sequence", 100_010, 100_010, 0),
    ]
    collisions_df = QUERIES["patient_fixed_width_keys"](spark, str(tmp_path)).where(
        "names_sharing > 1"
    )
    assert tuples(collisions_df) == [
        ("patient 010000", "P10000", 11),
        ("patient 010001", "P10001", 2),
        *[(f"patient {number}", "P10000", 11) for number in range(100_000, 100_010)],
        ("patient 100010", "P10001", 2),
    ]


def test_file_audit_and_csv_ingest_ignore_byte_order_mark(spark, tmp_path):
    lines = ["﻿" + HEADER_LINE, to_csv_line(raw().values())]
    rows = [
        {"file_id": 1, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]
    data_dir = write_tables(tmp_path, export_lines=rows)
    assert tuples(QUERIES["bronze_file_audit"](spark, data_dir), "accepted") == [
        (True,)
    ]
    assert tuples(QUERIES["bronze_ingest_csv"](spark, data_dir), "name") == [
        ("Ann Test",)
    ]
