"""PageRank using joins and aggregations, with state materialized every few iterations.

Teleportation and dangling-node mass are distributed uniformly, so their magnitude only scales the
scores. Each iteration therefore adds a constant, and the scores are normalized to sum to 1 at the
end. An iteration then needs one join and one aggregation, with no global total to collect.
"""

import math
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import find_hot_keys, skew_join
from wardlake.sources.scratch import materialize, materialize_with_metrics, release

_STEPS_PER_PASS = 6
_HISTORY_SIZE = 6


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Add the PageRank `score` to `nodes_df`, which must be unique on `node`. Scores sum to 1.

    Scores propagate from `source` to `target` in proportion to the positive edge `weight`. Dangling
    nodes distribute their score uniformly. Iteration stops when the relative change of every score
    in a pass is within `tolerance`, so small scores in a large graph are as accurate as the rest.
    """
    indexed_df, metrics = materialize_with_metrics(
        nodes_df.withColumn("id", F.monotonically_increasing_id()), nodes=F.count("*")
    )
    if not metrics["nodes"]:
        return indexed_df.select(*nodes_df.columns, F.lit(0.0).alias("score"))
    transitions_df = materialize(_transitions(indexed_df, edges_df, damping))
    max_passes = math.ceil(math.log(tolerance) / math.log(damping))
    scores_df = _steady_state(
        indexed_df.select("id"), transitions_df, tolerance, max_passes
    )
    release(transitions_df)
    return indexed_df.join(scores_df, "id").select(*nodes_df.columns, "score")


def _transitions(
    indexed_df: DataFrame, edges_df: DataFrame, damping: float
) -> DataFrame:
    """Build the damped transition matrix: the `share` of its score that `id` sends to `next`.

    Each node also gets a zero-weight self-loop so that it has a row after every iteration.
    """
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("total"))
    sources_df = indexed_df.selectExpr("node AS source", "id").join(
        out_weights_df, "source"
    )
    targets_df = indexed_df.selectExpr("node AS target", "id AS next")
    hot_keys = find_hot_keys(edges_df, ["target"])
    return (
        skew_join(
            skew_join(edges_df, sources_df, ["source"]),
            targets_df,
            ["target"],
            hot=hot_keys,
        )
        .select(
            "id", "next", (damping * F.col("weight") / F.col("total")).alias("share")
        )
        .unionByName(indexed_df.selectExpr("id", "id AS next", "0D AS share"))
    )


def _steady_state(
    ids_df: DataFrame, transitions_df: DataFrame, tolerance: float, max_passes: int
) -> DataFrame:
    """Compute the steady-state `score` of each `id`, normalized to sum to 1.

    Plain power iteration converges slowly when a few nodes link only to each other, so this uses
    Anderson acceleration. The state keeps the `results` and residuals (`changes`) of recent passes,
    newest first. Each pass starts from the combination of results that minimizes the residual.
    """
    hot_keys = find_hot_keys(transitions_df, ["id"])
    updated_score = F.expr("1 + sum(score * share) AS score")
    state_df = ids_df.selectExpr(
        "id", "1D AS start", "array() AS results", "array() AS changes"
    )
    previous_states = []
    for pass_number in range(1, max_passes + 1):
        scores_df = state_df.selectExpr("id", "start AS score")
        for _ in range(_STEPS_PER_PASS):
            contributions_df = skew_join(
                transitions_df, scores_df.hint("shuffle_hash"), ["id"], hot=hot_keys
            )
            scores_df = contributions_df.groupBy(F.expr("next AS id")).agg(
                updated_score
            )

        history_size = min(pass_number, _HISTORY_SIZE)
        state_df, metrics = materialize_with_metrics(
            state_df.join(scores_df.hint("shuffle_hash"), "id").selectExpr(
                "id",
                f"slice(concat(array(score), results), 1, {history_size}) AS results",
                f"slice(concat(array(score - start), changes), 1, {history_size}) AS changes",
            ),
            moved=F.expr("max(abs(changes[0]) / greatest(results[0], 1))"),
            total=F.expr("sum(results[0])"),
            dot_products=_dot_products("changes", history_size),
        )
        release(*previous_states)
        previous_states = [state_df]
        if metrics["moved"] < tolerance:
            return state_df.select(
                "id", (F.col("results")[0] / metrics["total"]).alias("score")
            )
        weights = _extrapolation_weights(
            np.reshape(metrics["dot_products"], (history_size, history_size))
        )
        weighted_sum = " + ".join(
            f"results[{i}] * {weight}D" for i, weight in enumerate(weights)
        )
        state_df = state_df.withColumn("start", F.expr(weighted_sum))
    raise ArithmeticError(f"PageRank has not converged after {max_passes} passes")


def _dot_products(array_col: str, num_vectors: int) -> Column:
    """Build an aggregate for the pairwise dot products of the vectors stored in `array_col`."""
    sums = (
        f"sum({array_col}[{i}] * {array_col}[{j}])"
        for i, j in product(range(num_vectors), repeat=2)
    )
    return F.expr(f"array({', '.join(sums)})")


def _extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Solve for weights that sum to 1 and minimize the norm of the vectors' weighted sum."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
