"""Test source mixing against hand-computed targets and the invariants of dependent rounding."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpus import make_documents_df, collect_sorted_rows
from tests.records import tuples
from wardlake.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    fixed_weights,
    round_robin_weights,
)
from wardlake.llm.pivotal import pivotal_sample


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    source_sizes = {None: 600, "a": 70, "B": 10, "é": 0, "～": 220, "😀": 100}
    docs = make_documents_df(
        spark,
        ["w " * size for size in source_sizes.values()],
        sources=list(source_sizes),
    )
    plan = plan_mix(docs, MixConfig(round_robin_weights(3, 1, 2), budget=1.5))
    expected_targets = {"B": 20, "a": 140, "é": 0, "～": 440, "😀": 200, None: 700}
    assert dict(tuples(plan, "source", "target")) == expected_targets

    plan = plan_mix(docs, MixConfig(round_robin_weights(3, 1, 2), budget=0.37))
    expected_targets = {"B": 20, "a": 50, "é": 0, "～": 150, "😀": 50, None: 100}
    assert dict(tuples(plan, "source", "target")) == pytest.approx(expected_targets)


def test_each_source_meets_target_regardless_of_partitioning(spread_spark):
    rng = Random(1)
    sources = rng.choices(["hot", "warm", "cold", "unwanted"], [60, 30, 5, 5], k=1_500)
    docs = make_documents_df(
        spread_spark, ["w " * rng.randint(0, 60) for _ in sources], sources=sources
    )
    config = MixConfig(
        fixed_weights({"hot": 1, "warm": 2, "cold": 1}), most_copies=3, fan_in=8
    )
    plan, repartitioned_plan = (
        collect_sorted_rows(plan_mix(docs.repartition(n), config)) for n in (1, 7)
    )
    assert plan == repartitioned_plan
    residuals = {row["source"]: row["target"] for row in plan}
    for row in plan:
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1
        residuals[row["source"]] -= row["taken"]
    assert max(map(abs, residuals.values())) <= 30
    copies_by_source = {
        source: {row["copies"] for row in plan if row["source"] == source}
        for source in residuals
    }
    assert copies_by_source == {
        "hot": {0, 1},
        "warm": {1, 2},
        "cold": {3},
        "unwanted": {0},
    }


def test_pivotal_sample_preserves_inclusion_probabilities_and_group_totals(spark):
    units = spark.range(400 * 90).selectExpr(
        "id div 90 AS group",
        "id % 90 AS unit",
        "array(1, 4, 10)[int(id % 3)] AS size",
        "array(0.1D, 0.5D, 0.8D)[int(id div 3 % 3)] AS chance",
        "90 AS members",
    )
    sampled_rows = units.join(
        pivotal_sample(units, 90, seed=1, fan_in=10), ["group", "unit"]
    ).collect()
    sample_counts = Counter((row["size"], row.chance) for row in sampled_rows)
    group_totals = defaultdict(int)
    assert len(sample_counts) == 9
    for (_, probability), count in sample_counts.items():
        assert count / 4_000 == pytest.approx(probability, abs=0.025)
    for row in sampled_rows:
        group_totals[row.group] += row["size"]
    assert all(abs(total - 210) <= 5 for total in group_totals.values())


def test_upsampling_preserves_edge_case_rows(spark):
    texts = [None, "", "twice", "twice", "no id", "w " * 300_000, "left out"]
    sources = [None, "a", "a", "a", None, "a", "b"]
    docs = make_documents_df(
        spark, texts, ids=[0, 1, 2, 2, None, 3, 4], sources=sources
    )
    config = MixConfig(fixed_weights({"b": 0}, otherwise=1), budget=5)
    included_df = docs.where("source IS DISTINCT FROM 'b'")
    assert collect_sorted_rows(mix_documents(docs, config)) == collect_sorted_rows(
        included_df.union(included_df)
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="finite weight"):
        plan_mix(make_documents_df(spark, ["w"]), MixConfig(fixed_weights({"web": -1})))
