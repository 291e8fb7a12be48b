"""Test exact top-k search against a brute-force Python reference."""

import math
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.records import tuples
from wardlake.llm.top_k import CANDIDATES_PER_PANEL, quantize, top_k


def make_sparse_vectors_df(spark, vectors: list[tuple[int | None, dict[int, int]]]):
    data = {
        "id": pa.array([vector_id for vector_id, _ in vectors], pa.int64()),
        "terms": pa.array(
            [list(term_weights) for _, term_weights in vectors], pa.list_(pa.int32())
        ),
        "weights": pa.array(
            [list(term_weights.values()) for _, term_weights in vectors],
            pa.list_(pa.int64()),
        ),
    }
    return with_conflicting_columns(spark, pa.table(data))


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        ranked = sorted(
            (
                -sum(weight * candidate.get(term, 0) for term, weight in query.items()),
                candidate_id,
            )
            for candidate_id, candidate in candidates
            if candidate_id != query_id
        )
        rows += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(("terms", "largest"), [(8, 2), (400, 10**8)])
def test_matches_brute_force_on_dense_ties_and_sparse_large_weights(
    spread_spark, terms, largest
):
    rng = Random(terms)
    vectors = [
        (
            i,
            {
                term: rng.randint(-largest, largest)
                for term in rng.sample(range(terms), i % 9)
            },
        )
        for i in range(-100, 300)
    ]
    queries = vectors[::2]
    result_df = top_k(
        make_sparse_vectors_df(spread_spark, queries),
        make_sparse_vectors_df(spread_spark, vectors),
        7,
        block_cells=750,
    )
    assert tuples(result_df) == brute_force_top_k(queries, vectors, 7)


@pytest.mark.parametrize("k", [3, CANDIDATES_PER_PANEL + 1])
def test_merges_top_candidates_and_ties_across_panels(spark, k):
    count = 2 * CANDIDATES_PER_PANEL * spark.sparkContext.defaultParallelism + 1
    vectors = [(i, {0: i % 97 - 48, 1 + i % 5: 1}) for i in range(count)]
    queries = [vectors[0], vectors[48], vectors[96], vectors[-1]]
    result_df = top_k(
        make_sparse_vectors_df(spark, queries),
        make_sparse_vectors_df(spark, vectors),
        k,
    )
    assert tuples(result_df) == brute_force_top_k(queries, vectors, k)


def test_handles_overflow_duplicates_null_ids_and_empty_input(spark):
    vectors_df = make_sparse_vectors_df(
        spark, [(1, {0: 2**62}), (2, {0: -4}), (2, {0: -4}), (3, {}), (None, {0: 1})]
    )
    assert tuples(
        top_k(vectors_df.where("id = 1"), vectors_df, 5, skip_own_id=False)
    ) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 3, 0),
        (1, 3, 2, 1 - 2**63),
    ]
    assert top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, 0.01, -0.01],
        [],
        [1e38],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1.0],
    ]
    data = {"vec_id": [*range(7), None], "v": pa.array(vectors, pa.list_(pa.float32()))}
    result_df = quantize(with_conflicting_columns(spark, pa.table(data)), "vec_id", "v")
    assert tuples(result_df) == [
        (0, [0, 2], [32, -1]),
        (1, [], []),
        (2, [0], [2**63 - 1]),
    ]
