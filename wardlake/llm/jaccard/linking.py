"""Verify candidate pairs from posting lists in time linear, not quadratic, in group size.

Thousands of near-duplicates can share the same posting lists, but connecting them takes only one
link each. Each set is therefore first verified against one anchor, the most central set in its
lists, and inherits the anchor's label if they match. Candidate pairs with the same label are
skipped. All others are verified block against block, which finds every remaining link.

When every link is needed, `find_all_links` verifies the same blocks without skipping any pairs.
"""

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.jaccard.shingles import Similarity, find, deserialize_sets
from wardlake.operators.joins import find_hot_keys, skew_join
from wardlake.sources.scratch import materialize, release

SHINGLES_PER_BLOCK = 250_000
_PROBE_BLOCKS_PER_TASK = 2

_LINK_SCHEMA = "source bigint, target bigint"
_SCORED_LINK_SCHEMA = f"{_LINK_SCHEMA}, n_shared bigint, n_union bigint"


def build_posting_lists(entries: DataFrame) -> DataFrame:
    """Return the probing and posted sets of each `list` with a candidate pair, plus its `pivot`.

    A set is pruned from a list if the smallest member exceeds its maximum match size (`reach`).
    """
    unpivot_expr = "stack(2, true, probes, false, postings) AS (probe, lists)"
    members = entries.selectExpr("set_id", "size", "reach", "centrality", unpivot_expr)
    members = members.withColumn("list", F.explode("lists")).drop("lists")
    list_stats = members.groupBy("list").agg(
        F.max_by("set_id", _with_tie_break("centrality", "set_id")).alias("pivot"),
        F.min("size").alias("smallest"),
        (F.bool_or("probe") & (F.min("set_id") < F.max("set_id"))).alias("is_used"),
    )
    candidates = skew_join(
        members.drop("size", "centrality"), list_stats.where("is_used"), ["list"]
    )
    return candidates.where("reach >= smallest").select(
        "list", "probe", "set_id", "pivot"
    )


def assign_blocks(
    members: DataFrame, sets: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Materialize a `label` and a `block` for each member. Sets with the same label are connected.

    A block holds about `block_size` shingles, and `load` is its estimated shingle count. Its sets
    are either all `linked` to their anchor, or all only partially overlap it and keep their own
    labels.
    """
    anchors = materialize(
        members.groupBy("set_id", "pivot")
        .agg(F.count_if(F.col("set_id") != F.col("pivot")).alias("lists"))
        .groupBy("set_id")
        .agg(F.max_by("pivot", _with_tie_break("lists", "pivot")).alias("anchor"))
    )
    hot_keys = find_hot_keys(anchors, ["anchor"])
    anchor_sets = sets.selectExpr(
        "set_id AS anchor", "size AS other_size", "shingles AS others"
    )
    n_shared = F.arrow_udf(_intersection_sizes, "bigint")("shingles", "others")
    is_near_anchor = 3 * n_shared >= F.greatest("size", "other_size")
    is_linked = similarity.holds(n_shared, F.col("size"), F.col("other_size"))
    anchor_assignments = materialize(
        skew_join(
            sets.join(anchors, "set_id"), anchor_sets, ["anchor"], hot=hot_keys
        ).select(
            "set_id",
            "size",
            "reach",
            F.coalesce(
                F.when(is_linked | is_near_anchor, F.col("anchor")), "set_id"
            ).alias("anchor"),
            (is_linked | ~is_near_anchor).alias("linked"),
        )
    )

    anchor_stats = (
        anchor_assignments.groupBy("anchor")
        .agg(
            F.expr("sum(if(linked, size, 0)) AS inner"),
            F.expr("sum(if(linked, 0, size)) AS outer"),
        )
        .join(
            anchor_assignments.selectExpr(
                "set_id AS anchor", "if(linked, anchor, set_id) AS root"
            ),
            "anchor",
            "left",
        )
    )
    block_assignments = materialize(
        skew_join(anchor_assignments, anchor_stats, ["anchor"], hot=hot_keys)
        .withColumn("following", F.expr("if(linked, inner, outer)"))
        .withColumn("blocks", F.ceil(F.col("following") / block_size))
        .selectExpr(
            "set_id",
            "size",
            "reach",
            "linked",
            "if(linked, coalesce(root, anchor), set_id) AS label",
            "xxhash64(anchor, linked, pmod(xxhash64(set_id), blocks)) AS block",
            "following div blocks AS load",
        )
    )
    release(anchors, anchor_assignments, hot_keys.spreads)
    return block_assignments


def find_cross_label_links(
    members: DataFrame,
    placed: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    block_size: int,
) -> DataFrame:
    """Materialize (`source`, `target`) label pairs connecting similar sets with different labels."""

    def verify(rows: pa.Table) -> pa.Table:
        return _link_probe_sets(rows, similarity)

    return _verify_blocks(members, placed, sets, block_size, verify, _LINK_SCHEMA)


def find_all_links(
    members: DataFrame,
    placed: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    block_size: int,
) -> DataFrame:
    """Materialize each pair of linked sets once, as `source`, `target`, `n_shared` and `n_union`."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _emit_probe_pairs(pa.Table.from_batches(batches), similarity)

    self_labelled = placed.withColumns(
        {"linked": F.lit(False), "label": F.col("set_id")}
    )
    return _verify_blocks(
        members, self_labelled, sets, block_size, verify, _SCORED_LINK_SCHEMA
    )


def _verify_blocks(
    members: DataFrame,
    placed: DataFrame,
    sets: DataFrame,
    block_size: int,
    verify: Callable,
    schema: str,
) -> DataFrame:
    """Apply `verify` to the sets of each block and its candidate blocks, and materialize the result.

    The larger block of each pair is the build side (`host`). It is replicated once per batch of
    probe-side (`guest`) blocks.
    """
    block_pairs = _meetings(members, placed)
    batch_counts = block_pairs.groupBy("host").agg(
        F.ceil(F.sum("load") / (_PROBE_BLOCKS_PER_TASK * block_size)).alias("batches")
    )
    batch_blocks = block_pairs.join(batch_counts, "host").selectExpr(
        "host",
        "pmod(xxhash64(guest), batches) AS batch",
        "stack(2, host, true, guest, false) AS (block, is_host)",
    )
    batch_members = batch_blocks.distinct().join(
        placed.select("block", "set_id", "label"), "block"
    )
    grouped_sets = batch_members.join(sets, "set_id").groupBy("host", "batch")
    links = materialize(grouped_sets.applyInArrow(verify, schema))
    release(block_pairs)
    return links


def _meetings(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Materialize the (`host`, `guest`) block pairs that contain a cross-label candidate pair.

    At least one side of such a pair is an outlier, which lacks the list's dominant label (`usual`).
    Only outliers are joined to the rest of a list, so blocks of one large group are never paired.
    """
    list_blocks = materialize(
        members.join(placed, "set_id")
        .groupBy(
            "list", "probe", "block", "load", F.expr("if(linked, label, NULL) AS label")
        )
        .agg(F.min("size").alias("smallest"), F.max("reach").alias("reach"))
    )
    label_stats = list_blocks.groupBy("list").agg(
        F.expr("max_by(label, struct(label IS NOT NULL, load, label)) AS usual"),
        F.expr("count(label) < count(*) OR min(label) < max(label) AS is_unsettled"),
    )
    candidate_blocks = skew_join(
        list_blocks, label_stats.where("is_unsettled"), ["list"]
    )
    block_struct = "struct(load, block, label, smallest, reach)"
    outlier_blocks = candidate_blocks.where("(label = usual) IS NOT TRUE")
    block_pairs = materialize(
        outlier_blocks.selectExpr("list", "NOT probe AS probe", f"{block_struct} AS a")
        .join(
            candidate_blocks.selectExpr("list", "probe", f"{block_struct} AS b"),
            ["list", "probe"],
        )
        .where("(a.label = b.label) IS NOT TRUE")
        .where("a.reach >= b.smallest AND b.reach >= a.smallest")
        .selectExpr(
            "greatest(a, b).block AS host",
            "least(a, b).block AS guest",
            "least(a, b).load AS load",
        )
        .distinct()
    )
    release(list_blocks)
    return block_pairs


def _with_tie_break(value: str, key: str) -> Column:
    """Offset `value` by a hash of `key` to break ties. Unlike a struct, a double allows hash aggregation."""
    return F.col(value) + F.pmod(F.xxhash64(key), F.lit(2**20)) / 2**30


def _intersection_sizes(sets: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(deserialize_sets(sets), deserialize_sets(others))
    return pa.array([len(find(left, right)[1]) for left, right in pairs], pa.int64())


class _BlockVerifier:
    """Dictionary-encodes build sets (`hosts`) once and verifies probe sets (`guests`) against them."""

    def __init__(self, rows: pa.Table, similarity: Similarity):
        is_build = rows["is_host"].to_numpy()
        self.hosts = np.flatnonzero(is_build)
        self.guests = np.flatnonzero(~is_build)
        self.sizes = rows["size"].to_numpy()
        self._reaches = rows["reach"].to_numpy()
        self._host_sizes, self._host_reaches = (
            self.sizes[is_build],
            self._reaches[is_build],
        )
        self._sets = deserialize_sets(rows["shingles"])
        self._similarity = similarity
        build_shingles = np.concatenate(list(compress(self._sets, is_build)))
        self._known, self._codes = np.unique(build_shingles, return_inverse=True)
        self._starts = np.cumsum(self._host_sizes) - self._host_sizes

    def overlaps(self, probe_index: int, build_mask: np.ndarray) -> np.ndarray:
        """Return each build set's overlap with the probe set, or 0 if masked out or below threshold."""
        probe_size = self.sizes[probe_index]
        build_sizes = self._host_sizes
        meets_threshold = self._similarity.holds
        _, matched_codes = find(self._known, self._sets[probe_index])
        passes_size_filter = (self._host_reaches >= probe_size) & (
            build_sizes <= self._reaches[probe_index]
        )
        is_candidate = (
            build_mask
            & passes_size_filter
            & meets_threshold(
                np.minimum(len(matched_codes), build_sizes), probe_size, build_sizes
            )
        )
        if not is_candidate.any():
            return np.zeros(len(build_sizes), np.int64)
        in_probe_set = np.zeros(len(self._known), bool)
        in_probe_set[matched_codes] = True
        n_shared = np.add.reduceat(
            in_probe_set[self._codes], self._starts, dtype=np.int64
        )
        return n_shared * (
            is_candidate & meets_threshold(n_shared, probe_size, build_sizes)
        )


def _link_probe_sets(rows: pa.Table, similarity: Similarity) -> pa.Table:
    """Verify each probe set against the build block. Matching build sets inherit the probe's label,
    so the number of links never exceeds the total number of build and probe sets."""
    verifier = _BlockVerifier(rows, similarity)
    labels = rows["label"].to_numpy()
    build_labels, links = labels[verifier.hosts], []
    for probe_index, label in zip(verifier.guests, labels[verifier.guests]):
        matched_labels = np.unique(
            build_labels[verifier.overlaps(probe_index, build_labels != label) > 0]
        )
        build_labels[np.isin(build_labels, matched_labels)] = label
        links += [(label, matched_label) for matched_label in matched_labels]

    source, target = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"source": source, "target": target})


def _emit_probe_pairs(
    rows: pa.Table, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield the links of each probe set. A pair within one block is emitted only for the smaller ID."""
    verifier = _BlockVerifier(rows, similarity)
    ids = rows["set_id"].to_numpy()
    blocks = rows["block"].to_numpy()
    build_ids = ids[verifier.hosts]
    build_sizes = verifier.sizes[verifier.hosts]
    build_block = rows["host"][0].as_py()
    for probe_index in verifier.guests:
        n_shared = verifier.overlaps(
            probe_index,
            (build_ids > ids[probe_index]) | (blocks[probe_index] != build_block),
        )
        if (match_indices := np.flatnonzero(n_shared)).size:
            yield pa.record_batch(
                {
                    "source": np.full(len(match_indices), ids[probe_index]),
                    "target": build_ids[match_indices],
                    "n_shared": n_shared[match_indices],
                    "n_union": verifier.sizes[probe_index]
                    + build_sizes[match_indices]
                    - n_shared[match_indices],
                }
            )
