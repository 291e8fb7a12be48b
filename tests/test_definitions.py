"""Check that each query with a SQL definition matches that definition's result in DuckDB."""

import math

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql_definition
from wardlake.catalog import QUERIES
from wardlake.definitions import list_definition_names

# These queries sum or interpolate doubles, so floating-point rounding depends on row order.
INEXACT_QUERIES = {
    "billing_outliers",
    "dq_numeric_profile",
    "length_of_stay_stats",
    "model_input_drift",
    "patient_care_episodes",
}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_definition_names()))
def test_query_matches_sql_definition(request, query_result, name, tables):
    expected = run_sql_definition(name, request.getfixturevalue(f"{tables}_dir"))
    assert_same_rows(query_result, expected, 1e-9 if name in INEXACT_QUERIES else 0.0)
    assert expected.num_rows or tables == "empty"


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - list_definition_names()))
def test_estimates_are_finite_on_edge_case_input(query_result, name, tables):
    float_cols = [
        column for column in query_result.columns if pa.types.is_floating(column.type)
    ]
    assert all(
        math.isfinite(x)
        for column in float_cols
        for x in column.drop_null().to_pylist()
    )
    assert query_result.num_rows or tables == "empty"
