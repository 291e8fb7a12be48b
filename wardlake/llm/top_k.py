"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks, and each task scores one pair of blocks
(a tile). It builds an inverted index per candidate chunk, scatter-adds each term's weighted
postings into a dense score array, and selects each query's top k with a partial sort. Results are
merged across chunks within the task and across blocks by Spark. The full set of scored pairs is
never materialized as rows.

A sparse vector is a row of `id`, `terms` (non-zero indices) and `weights` (their integer values).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardlake.llm.batches import run_start_mask
from wardlake.sources.scratch import materialize_with_metrics

BLOCK_CELLS = 2**21

# Query and candidate chunk sizes, chosen so that the score matrix fits in the CPU cache.
QUERIES_PER_STRIP = 64
CANDIDATES_PER_PANEL = 4_096

_SCORE_SCHEMA = "query_id bigint, id bigint, score bigint"
_LOWEST_SCORE = -(2**63) + 1
_HIGHEST_SCORE = 2**63 - 1


def quantize(df: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """Convert dense vectors to sparse ones, quantizing each component x to floor(`scale` * x).

    Drops rows with a null id, and vectors that are null or contain a null, NaN or infinity.
    Components are clamped to the 64-bit range.
    """
    dense = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    scaled = f"floor(greatest(least({scale} * x, {_HIGHEST_SCORE}D), {_LOWEST_SCORE}D))"
    cells = f"transform(vector, (x, term) -> struct(term, {scaled} AS weight))"
    return (
        dense.where(
            "id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity'))"
        )
        .selectExpr("id", f"filter({cells}, cell -> cell.weight <> 0) AS cells")
        .selectExpr("id", "cells.term AS terms", "cells.weight AS weights")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `id` and `score`.

    Ties are broken by ascending id. Candidates with no shared terms score 0, so a query has fewer
    than `k` rows only if there are too few candidates. Self-matches are excluded unless
    `skip_own_id` is False. Scores are clamped to the 64-bit range.

    Rows containing nulls are dropped, and rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored. If either input is empty, the result is empty.

    Each block has about `block_cells` non-zero components, so task memory is independent of vector
    length. Each side is shuffled once per block of the other side.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_query_blocks = _materialize_vectors(queries, block_cells)
    candidates, n_candidate_blocks = _materialize_vectors(candidates, block_cells)
    n_candidate_blocks = max(
        n_candidate_blocks,
        math.ceil(
            candidates.sparkSession.sparkContext.defaultParallelism / n_query_blocks
        ),
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> GroupedData:
        bucketed = df.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        return replicated.groupBy("across", "down")

    tile_top_k = (
        group_by_tile(queries, "across", n_query_blocks, "down", n_candidate_blocks)
        .cogroup(
            group_by_tile(
                candidates, "down", n_candidate_blocks, "across", n_query_blocks
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k, skip_own_id), _SCORE_SCHEMA
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def _materialize_vectors(vectors: DataFrame, block_cells: int) -> tuple[DataFrame, int]:
    """Materialize valid vectors and return them with their block count. An id counts as a cell."""
    materialized, metrics = materialize_with_metrics(
        _deduplicate_by_id(vectors), cells=F.sum(F.size("terms") + 1)
    )
    return materialized, math.ceil((metrics["cells"] or 1) / block_cells)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    is_valid = "size(terms) = size(weights) AND forall(concat(terms, weights), x -> x IS NOT NULL)"
    valid = vectors.select("id", "terms", "weights").dropna().where(is_valid)
    deduplicated = valid.groupBy("id").agg(
        F.max(F.struct("terms", "weights")).alias("vector")
    )
    return deduplicated.selectExpr("bigint(id) AS id", "vector.*")


class _Postings(NamedTuple):
    """Inverted index of the vectors `ids`. Postings for `terms[i]` span `bounds[i]:bounds[i + 1]`."""

    ids: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def of(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(*self.bounds[term_index : term_index + 2])
        return self.rows[span], self.weights[span]


def _build_inverted_index(vectors: pa.Table, dtype: type) -> _Postings:
    term_lists = vectors["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    starts = np.flatnonzero(run_start_mask(terms[order]))
    rows = pc.list_parent_indices(term_lists).to_numpy()[order]
    weights = pc.list_flatten(vectors["weights"]).to_numpy()[order].astype(dtype)
    bounds = np.append(starts, len(terms))
    return _Postings(
        vectors["id"].to_numpy(), terms[order[starts]], bounds, rows, weights
    )


def _build_chunked_indexes(
    vectors: pa.Table, chunk_size: int, dtype: type
) -> Iterator[_Postings]:
    return (
        _build_inverted_index(vectors.slice(start, chunk_size), dtype)
        for start in range(0, len(vectors), chunk_size)
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    dtype = _score_type(queries, candidates)
    candidate_chunks = list(
        _build_chunked_indexes(candidates.sort_by("id"), CANDIDATES_PER_PANEL, dtype)
    )
    query_chunks = _build_chunked_indexes(queries, QUERIES_PER_STRIP, dtype)
    results = [
        _search_query_chunk(chunk, candidate_chunks, k, skip_own_id)
        for chunk in query_chunks
    ]
    columns = np.hstack([np.empty((3, 0), np.int64), *results])
    return pa.table(list(columns), ["query_id", "id", "score"])


def _search_query_chunk(
    queries: _Postings, candidate_chunks: list[_Postings], k: int, skip_own_id: bool
) -> np.ndarray:
    """Return the query ids, candidate ids and scores of the top `k` matches for each query.

    Candidate chunks are sorted by id and appended to the right of the running top k, so the
    leftmost of any tied scores always has the smallest id.
    """
    query_ids = queries.ids[:, None]
    ids = np.empty((len(query_ids), 0), np.int64)
    scores = np.empty((len(query_ids), 0), np.int32)
    for chunk in candidate_chunks:
        chunk_scores = _accumulate_scores(queries, chunk)
        chunk_scores[(query_ids == chunk.ids) & skip_own_id] = np.iinfo(
            chunk_scores.dtype
        ).min
        ids = np.hstack([ids, np.broadcast_to(chunk.ids, chunk_scores.shape)])
        scores = np.hstack([scores, chunk_scores])
        mask = _top_k_mask(scores, k)
        ids = ids[mask].reshape(len(query_ids), -1)
        scores = scores[mask].reshape(len(query_ids), -1)
    rows, cols = np.nonzero((query_ids != ids) | (not skip_own_id))
    return np.stack([queries.ids[rows], ids[rows, cols], scores[rows, cols]])


def _score_type(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest integer dtype that can accumulate the scores without overflow."""
    bound = pc.max(pc.list_value_length(queries["terms"])).as_py() or 1
    for vectors in (queries, candidates):
        extremes = pc.min_max(pc.list_flatten(vectors["weights"])).as_py().values()
        bound *= max(abs(weight or 1) for weight in extremes)
    return np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object


def _accumulate_scores(queries: _Postings, candidates: _Postings) -> np.ndarray:
    """Accumulate inner products term by term into a score matrix with one row per query."""
    n_queries = len(queries.ids)
    dtype = candidates.weights.dtype
    scores = np.zeros((len(candidates.ids), n_queries), dtype)
    _, query_term_idx, candidate_term_idx = np.intersect1d(
        queries.terms, candidates.terms, True, return_indices=True
    )
    for (query_rows, query_weights), (candidate_rows, candidate_weights) in zip(
        map(queries.of, query_term_idx), map(candidates.of, candidate_term_idx)
    ):
        if 8 * len(query_rows) < n_queries:
            scores[np.ix_(candidate_rows, query_rows)] += np.outer(
                candidate_weights, query_weights
            )
        else:
            # When many queries share the term, dense row updates are faster than per-cell indexing.
            dense_weights = np.zeros(n_queries, dtype)
            dense_weights[query_rows] = query_weights
            scores[candidate_rows] += np.outer(candidate_weights, dense_weights)
    if dtype == object:
        scores = scores.clip(_LOWEST_SCORE, _HIGHEST_SCORE).astype(np.int64)
    return np.ascontiguousarray(scores.T)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores in each row, breaking ties by leftmost position."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots)
    )
