"""Test the generic operators against brute-force reference implementations in Python."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.records import columns, tuples
from wardlake.operators.components import connected_components
from wardlake.operators.joins import (
    BROADCAST_ROWS_SETTING,
    find_hot_keys,
    skew_join,
    prefilter_by_keys,
)
from wardlake.operators.page_rank import page_rank
from wardlake.operators.quantiles import exact_quantiles
from wardlake.operators.ranking import dense_rank_by_count, with_row_number
from wardlake.operators.rows import (
    deduplicate_with_counts,
    count_rows,
    first_per_group,
    descending_key,
)


def test_deduplicate_collapses_nulls_nans_and_signed_zeros(spark):
    df = columns(spark, x=[None, None, float("nan"), float("nan"), 0.0, -0.0, 1.0])
    assert sorted(row.copies for row in deduplicate_with_counts(df).collect()) == [
        1,
        2,
        2,
        2,
    ]


def test_deduplicate_compares_unselected_columns(spark):
    values = product(
        [1, 2], [None, "", "a", "aa"], [None, "", "a"], [None, np.nan, 0.0, -0.0]
    )
    df = columns(spark, **dict(zip(("kept", "x", "y", "z"), zip(*values))))
    assert tuples(deduplicate_with_counts(df, "kept")) == tuples(
        deduplicate_with_counts(df), "kept", "copies"
    )


def test_count_rows_includes_empty_tables(spark):
    tables = {
        "empty": spark.range(0),
        "plain": spark.range(4),
        "weighted": spark.range(4),
    }
    counts = tuples(count_rows(tables, {"weighted": "id"}))
    assert counts == [("empty", 0, 0), ("plain", 4, 4), ("weighted", 4, 6)]


@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_first_per_group_breaks_ties_in_column_order(spark, partitions):
    df = columns(
        spark,
        text=["b", "a", None, "😀", "～", "a"],
        key=[1, 1, 1, None, None, None],
        rank=[5, 5, 5, 0, 0, -(2**63)],
    )
    result_df = first_per_group(
        df.repartition(partitions), ["key"], descending_key("rank")
    )
    assert tuples(result_df) == [(None, 1, 5), ("～", None, 0)]


@pytest.fixture
def skewed_facts(spread_spark):
    """Return rows where a third are duplicates of one hot key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    return spread_spark.range(0, 6_000, 1, 12).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(spread_spark, skewed_facts, how):
    lookup_df = spread_spark.range(4_000).selectExpr("id div 2 AS key", "id AS value")
    assert find_hot_keys(skewed_facts, ["key"]).count == 2
    expected_df = skewed_facts.join(lookup_df, "key", how)
    assert_same_rows(skew_join(skewed_facts, lookup_df, ["key"], how), expected_df)


def test_skew_join_distributes_duplicate_hot_key_rows_across_partitions(
    spread_spark, skewed_facts
):
    joined_df = skew_join(skewed_facts, spread_spark.range(6_000).toDF("key"), ["key"])
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if not key
    )
    assert len(rows_per_partition) == 3
    assert max(rows_per_partition.values()) < 0.6 * rows_per_partition.total()


def test_salt_count_scales_with_frequency_for_many_hot_keys(spread_spark):
    df = spread_spark.range(0, 18_000, 1, 12).selectExpr(
        "if(id < 3000, -1, id % 1500) AS key"
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert tuples(hot_keys.spreads.groupBy("spread").count()) == [(2, 1_500), (12, 1)]
    lookup_df = spread_spark.range(-1, 1_400).toDF("key")
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], hot=hot_keys), df.join(lookup_df, "key")
    )


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "100")
    df = session.range(5_000)
    assert tuples(prefilter_by_keys(df, session.range(2), ["id"], at_most=2)) == [
        (0,),
        (1,),
    ]
    assert prefilter_by_keys(df, session.range(1_000), ["id"], at_most=1_000) is df


def test_row_numbers_are_consecutive_and_output_stays_partitioned(spread_spark):
    words = [
        f"{letter}{number}" for letter in ("", *"aZø😀～") for number in range(500)
    ]
    numbered_df = with_row_number(
        columns(spread_spark, word=words).repartition(5), ["word"], "number"
    )
    assert tuples(numbered_df, "number", "word") == list(
        enumerate(sorted(words), start=1)
    )
    assert len(numbered_df.inputFiles()) == 3


def test_dense_rank_assigns_same_rank_to_equal_counts(spark):
    ranked_df = dense_rank_by_count(columns(spark, n=[5, 3, 5, 1]), "n", "rank")
    assert tuples(ranked_df) == [(1, 3), (3, 2), (5, 1), (5, 1)]


def test_exact_quantiles_match_numpy(spread_spark):
    rng = Random(3)
    groups = {
        "large": [rng.random() for _ in range(1_000)],
        "tied": [7.0] * 300 + [1.0, 9.0],
        "pair": [1.0, 2.0],
        None: [4.0],
    }
    df = columns(
        spread_spark,
        key=[key for key, values in groups.items() for _ in values],
        x=[value for values in groups.values() for value in values],
    )
    quantiles = {"low": 0.0, "third": 1 / 3, "median": 0.5, "p999": 0.999, "high": 1.0}
    actual = {
        key: rest
        for key, *rest in exact_quantiles(df, ["key"], "x", quantiles).collect()
    }
    probabilities = list(quantiles.values())
    assert actual == {
        key: pytest.approx(np.quantile(x, probabilities)) for key, x in groups.items()
    }


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_connected_components_of_chain_star_and_self_loop(spread_spark):
    chain = [(i, i + 1) for i in range(150)]
    star = [(1_000 + i, 1_000) for i in range(1, 100)]
    source, target = zip(*chain, *star, *star, (2_000, 2_001), (3_000, 3_000))
    edges = columns(spread_spark, source=source, target=target)
    members = {}
    for node, component in tuples(connected_components(edges)):
        members.setdefault(component, []).append(node)
    expected = [list(range(151)), list(range(1_000, 1_100)), [2_000, 2_001], [3_000]]
    assert sorted(members.values()) == expected
    assert all(component in nodes for component, nodes in members.items())


def solve_page_rank(num_nodes: int, weights: dict[tuple[int, int], int]) -> np.ndarray:
    matrix = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        matrix[edge] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * matrix.T, np.full(num_nodes, 0.15 / num_nodes)
    )


def test_page_rank_matches_linear_system_solution(spread_spark):
    rng = Random(5)
    weights = {
        (rng.randrange(30), rng.randrange(40)): rng.randint(1, 9) for _ in range(90)
    }
    weights |= {(0, node): 1 for node in range(1, 41)}
    weights |= dict.fromkeys([(40, 41), (41, 40), (42, 43), (43, 44), (44, 42)], 1)
    source, target = zip(*weights)
    edges = columns(
        spread_spark, source=source, target=target, weight=list(weights.values())
    )
    scores = [
        score
        for _, score in tuples(page_rank(spread_spark.range(50).toDF("node"), edges))
    ]
    assert scores == pytest.approx(solve_page_rank(50, weights), abs=1e-9)


def test_page_rank_without_edges_is_uniform(spark):
    edges = spark.range(0).selectExpr("id AS source", "id AS target", "id AS weight")
    scores = [
        row.score for row in page_rank(spark.range(4).toDF("node"), edges).collect()
    ]
    assert scores == pytest.approx([0.25] * 4)
