"""The pigeonhole index (Deng, Li, Wen and Feng, "An efficient partition based method for exact set
similarity joins", 2015).

Sets are grouped into size bands, each twice as wide as the previous one. A band partitions the hash
space into one more segment than the maximum symmetric difference of two matching sets in that band.
For each segment, a set is indexed under its exact subset and, in separate posting lists, under each
1-deletion of that subset. It is indexed in every band that could contain a larger match.

The larger set of a pair probes the index. Allocating one unit of probe budget to a segment
retrieves the sets with an identical subset, and a second unit retrieves those that differ by one
shingle. Any set not retrieved differs by at least the total budget. A budget one greater than the
maximum difference therefore finds every match however it is allocated, so it is allocated to the
shortest posting lists.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import run_start_mask
from wardlake.llm.jaccard import parcels
from wardlake.llm.jaccard.shingles import (
    Similarity,
    find,
    deserialize_sets,
    hash_range_index,
)
from wardlake.llm.words import mix64

_SHINGLES_PER_CHUNK = 500_000

# Per key, the number of sets that have it as an exact subset (`whole`) or a 1-deletion (`deleted`).
_LIST_LENGTHS_DTYPE = np.dtype([("key", "<u8"), ("whole", "<f4"), ("deleted", "<f4")])

_MESSAGE_SCHEMA = "bucket bigint, chunk bigint, parcel binary"
_INDEX_ENTRY_SCHEMA = (
    "set_id bigint, size bigint, reach bigint, "
    "centrality double, probes array<bigint>, postings array<bigint>"
)


class SegmentSignatures(NamedTuple):
    """The signatures of a set partitioned into the segments of one band.

    `whole` holds the key of each segment's subset. For each shingle, `segment` holds its segment
    index and `deleted` holds the key of that segment's subset with the shingle removed.
    """

    whole: np.ndarray
    deleted: np.ndarray
    segment: np.ndarray


def build_index_entries(
    sets_df: DataFrame, similarity: Similarity, total_shingles: int
) -> DataFrame:
    """Return the posting lists that each set looks up (`probes`) and is indexed in (`postings`).

    `sets_df` has the columns `set_id`, `size`, `reach` and `shingles`, and contains `total_shingles`
    shingles. A set's `centrality` is the mean length of its posting lists, so an original with many
    near-duplicates scores high.
    """
    num_groups = parcels.group_count(
        sets_df.sparkSession, total_shingles, _SHINGLES_PER_CHUNK
    )

    def group_by_chunk():
        chunk_id = F.pmod(F.xxhash64("set_id"), F.lit(num_groups))
        return (
            sets_df.toDF(*sets_df.columns)
            .withColumn("chunk", chunk_id)
            .groupBy("chunk")
        )

    lengths_df = (
        group_by_chunk()
        .applyInArrow(
            lambda chunk: _count_postings(chunk, similarity, num_groups),
            _MESSAGE_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_aggregate_list_lengths, _MESSAGE_SCHEMA)
    )
    return (
        group_by_chunk()
        .cogroup(lengths_df.groupBy("chunk"))
        .applyInArrow(
            lambda chunk, replies: _choose_entries(chunk, replies, similarity),
            _INDEX_ENTRY_SCHEMA,
        )
    )


def partition_set(
    shingles: np.ndarray, band: int, similarity: Similarity
) -> SegmentSignatures:
    """Partition a set into segments for the band of sizes below `2**band`.

    Each key is a sum of hashes, so deleting a shingle takes one subtraction.
    """
    num_segments = similarity.most_differences(2**band - 1, 2**band - 1) + 1
    segment_ids = hash_range_index(shingles, num_segments)
    whole_keys = mix64(np.arange(num_segments, dtype=np.uint64) + np.uint64(band << 48))
    np.add.at(whole_keys, segment_ids, shingles)
    return SegmentSignatures(
        whole_keys, whole_keys[segment_ids] - shingles, segment_ids
    )


def allocate_probe_budget(
    first_costs: np.ndarray, second_costs: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate `budget` greedily by lowest cost and return 0, 1 or 2 units for each segment.

    A segment's second unit can only be allocated after its first.
    """
    costs = np.column_stack(
        [first_costs, np.maximum(first_costs, second_costs)]
    ).ravel()
    selected = np.argsort(costs, kind="stable")[:budget]
    return np.bincount(selected // 2, minlength=len(first_costs))


def _partition_for_bands(
    shingles: np.ndarray, max_match_size: int, similarity: Similarity
) -> list[SegmentSignatures]:
    """Partition a set for its own band and each higher band up to its largest possible match."""
    bands = range(
        len(shingles).bit_length(), max(len(shingles), max_match_size).bit_length() + 1
    )
    return [partition_set(shingles, band, similarity) for band in bands]


def _count_postings(
    chunk: pa.Table, similarity: Similarity, num_buckets: int
) -> pa.Table:
    sets = zip(deserialize_sets(chunk["shingles"]), chunk["reach"].to_pylist())
    signatures = [
        sig
        for shingles, max_match_size in sets
        for sig in _partition_for_bands(shingles, max_match_size, similarity)
    ]
    whole_keys = np.concatenate([sig.whole for sig in signatures])
    keys = np.concatenate([whole_keys, *(sig.deleted for sig in signatures)])
    is_whole = np.arange(len(keys)) < len(whole_keys)
    lengths, _ = _sum_by_key(keys, is_whole, ~is_whole)
    bucket_ids, payloads = parcels.pack_by_bucket(lengths, lengths["key"], num_buckets)
    chunk_ids = pa.repeat(chunk["chunk"][0], len(payloads))
    return pa.table({"bucket": bucket_ids, "chunk": chunk_ids, "parcel": payloads})


def _aggregate_list_lengths(messages: pa.Table) -> pa.Table:
    """Return each chunk's global posting list lengths, for lists that can yield a candidate pair."""
    partial_counts, end_offsets = parcels.unpack(
        messages["parcel"], _LIST_LENGTHS_DTYPE
    )
    totals, inverse = _sum_by_key(
        partial_counts["key"], partial_counts["whole"], partial_counts["deleted"]
    )
    has_candidates = (totals["whole"] > 0) & (totals["whole"] + totals["deleted"] > 1)
    payloads = parcels.pack_replies(
        totals[inverse], has_candidates[inverse], end_offsets
    )
    replies = messages.drop_columns("parcel").append_column("parcel", payloads)
    return replies.filter(parcels.is_non_empty(payloads))


def _sum_by_key(
    keys: np.ndarray, whole: np.ndarray, deleted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed lengths per distinct key, sorted by key, and each input key's index in them."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    lengths = np.empty(is_first.sum(), _LIST_LENGTHS_DTYPE)
    lengths["key"] = keys[order[is_first]]
    lengths["whole"], lengths["deleted"] = np.bincount(inverse, whole), np.bincount(
        inverse, deleted
    )
    return lengths, inverse


class _PostingListLengths:
    """Posting list length lookup for one chunk. Missing lists cannot yield a candidate pair."""

    def __init__(self, replies: pa.Table):
        lengths, _ = parcels.unpack(replies["parcel"], _LIST_LENGTHS_DTYPE)
        self._lengths = lengths[np.argsort(lengths["key"])]
        self._keys = np.ascontiguousarray(self._lengths["key"])

    def lengths(self, keys: np.ndarray) -> np.ndarray:
        found, indices = find(self._keys, keys)
        lengths = np.zeros(len(keys), _LIST_LENGTHS_DTYPE)
        lengths[found] = self._lengths[indices]
        return lengths


def _choose_entries(
    chunk: pa.Table, replies: pa.Table, similarity: Similarity
) -> pa.Table:
    lookup = _PostingListLengths(replies)
    centralities = []
    probes = []
    postings = []
    for shingles, max_match_size in zip(
        deserialize_sets(chunk["shingles"]), chunk["reach"].to_pylist()
    ):
        signatures = _partition_for_bands(shingles, max_match_size, similarity)
        size = len(shingles)
        probe_sig = signatures[0]
        budget = similarity.most_differences(size, min(size, max_match_size)) + 1
        centralities.append(
            float(lookup.lengths(probe_sig.whole)["whole"][probe_sig.segment].mean())
        )
        probes.append(_select_probe_lists(probe_sig, lookup, budget))
        postings.append(
            _select_posting_lists(signatures if max_match_size >= size else [], lookup)
        )
    return (
        chunk.select(["set_id", "size", "reach"])
        .append_column("centrality", pa.array(centralities, pa.float64()))
        .append_column("probes", pa.array(probes, pa.list_(pa.int64())))
        .append_column("postings", pa.array(postings, pa.list_(pa.int64())))
    )


def _select_probe_lists(
    sig: SegmentSignatures, lookup: _PostingListLengths, budget: int
) -> np.ndarray:
    """Select the cheapest posting lists to probe with `budget`, omitting those with no other set.

    Lists for empty subsets rank last regardless of length, because the sets in them are unrelated.
    """
    lengths = lookup.lengths(sig.whole)
    subset_counts = lookup.lengths(sig.deleted)["whole"]
    exact_counts = np.maximum(lengths["whole"] - 1, 0)
    superset_counts = lengths["deleted"]
    one_diff_counts = superset_counts + np.bincount(
        sig.segment, subset_counts, len(sig.whole)
    )
    sizes = np.bincount(sig.segment, minlength=len(sig.whole))
    penalty = 1 + float(exact_counts.max() + one_diff_counts.max())
    allocation = allocate_probe_budget(
        exact_counts + penalty * (sizes < 1),
        one_diff_counts + penalty * (sizes < 2),
        budget,
    )
    return _list_ids(
        whole=[
            sig.whole[(allocation >= 1) & (exact_counts > 0)],
            sig.deleted[(allocation[sig.segment] == 2) & (subset_counts > 0)],
        ],
        deleted=[sig.whole[(allocation == 2) & (superset_counts > 0)]],
    )


def _select_posting_lists(
    signatures: list[SegmentSignatures], lookup: _PostingListLengths
) -> np.ndarray:
    def filter_candidate_keys(keys: np.ndarray) -> np.ndarray:
        return keys[lookup.lengths(keys)["whole"] > 0]

    return _list_ids(
        whole=[filter_candidate_keys(sig.whole) for sig in signatures],
        deleted=[filter_candidate_keys(sig.deleted) for sig in signatures],
    )


def _list_ids(whole: list[np.ndarray], deleted: list[np.ndarray]) -> np.ndarray:
    """Return posting list IDs: the key for exact subsets, its bitwise complement for 1-deletions."""
    ids = [np.empty(0, np.uint64), *whole, *(~keys for keys in deleted)]
    return np.concatenate(ids).view(np.int64)
