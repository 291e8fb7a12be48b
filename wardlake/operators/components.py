"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import HotKeys, can_broadcast, find_hot_keys, skew_join
from wardlake.sources.scratch import materialize, materialize_counted, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` that appears as an edge's `source` or `target`.

    Each component is identified by one of its nodes. Each iteration maps every node to the one with
    the smallest hash among itself and its neighbours. This contracts any graph, even a long chain,
    by a constant factor on average, so it takes a logarithmic number of progressively cheaper
    iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each
    iteration's edges are released once the next set is materialized.
    """
    bidirectional_expr = "stack(2, source, target, target, source) AS (source, target)"
    edges, num_edges = materialize_counted(edges.selectExpr(bidirectional_expr))
    mappings: list[tuple[DataFrame, int]] = []
    while num_edges or not mappings:
        mapping = materialize(_merge_into_neighbours(edges, seed=len(mappings)))
        mappings.append((mapping, num_edges))
        contracted, num_edges = materialize_counted(
            _contract(edges, mapping, num_edges)
        )
        release(edges)
        edges = contracted

    components, max_nodes = mappings[-1]
    for mapping, num_edges in reversed(mappings[:-1]):
        components = _relabel(mapping, "component", components, max_nodes)
        max_nodes = num_edges
    components = materialize(components)
    release(edges, *(mapping for mapping, _ in mappings))
    return components


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the one with the smallest hash among itself and its neighbours."""
    source, target = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    )
    representative = F.min(F.least(source, target))["node"]
    return edges.groupBy(F.col("source").alias("node")).agg(
        representative.alias("component")
    )


def _contract(edges: DataFrame, mapping: DataFrame, num_edges: int) -> DataFrame:
    """Relabel edges using `mapping`, dropping self-loops and duplicates.

    Edges are stored in both directions, so `source` and `target` have the same hot keys.
    """
    hot_keys = (
        None if can_broadcast(mapping, num_edges) else find_hot_keys(edges, ["source"])
    )
    for endpoint in ("source", "target"):
        edges = _relabel(edges, endpoint, mapping, num_edges, hot_keys)
    return edges.where("source <> target").distinct()


def _relabel(
    df: DataFrame,
    column: str,
    components: DataFrame,
    max_nodes: int,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmatched nodes unchanged."""
    labels = components.selectExpr(f"node AS {column}", "component AS label")
    labelled = skew_join(df, labels, [column], "left", hot_keys, max_nodes)
    return labelled.withColumn(column, F.coalesce("label", column)).select(*df.columns)
