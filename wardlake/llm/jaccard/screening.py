"""Count how many of each document's shingles also occur in another document.

The count is an upper bound on the overlap with any other document. It prunes most documents before
indexing and bounds the size of a possible match for the rest. It is never an underestimate, so
pruning causes no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    limit_arrow_batch_size,
    run_start_mask,
    split_batches,
    iter_text_slices,
)
from wardlake.llm.jaccard import parcels
from wardlake.llm.jaccard.shingles import fingerprint_sets, shingle_sets
from wardlake.sources.scratch import compute_metrics

_TEXT_BYTES_PER_CHUNK = 4 * 2**20
_TEXT_BYTES_PER_BUCKET = 16 * 2**20

# A posting stores the 32 hash bits not implied by the bucket and the document's row index in its chunk.
_POSTING_DTYPE = np.dtype([("key", "<u4"), ("holder", "<u2")])
_MULTIPLE_DOCS_SENTINEL = 2**16 - 1

_PROFILE_SCHEMA = (
    "doc_id bigint, fingerprint binary, n_shingles bigint, n_shared bigint"
)
_MESSAGE_SCHEMA = f"bucket bigint, chunk bigint, parcel binary, profiles array<struct<{_PROFILE_SCHEMA}>>"


def profile_documents(docs_df: DataFrame, width: int) -> DataFrame:
    """Return `fingerprint`, `n_shingles` and `n_shared` for each row of `doc_id` and `text`.

    Each chunk of documents shuffles its shingles to buckets, which report the duplicates back.
    Rows are sorted first so that a retried task produces the same chunks.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    text_bytes = (
        compute_metrics(docs_df, size=F.sum(F.octet_length("text")))["size"] or 0
    )
    num_buckets = parcels.group_count(
        docs_df.sparkSession, text_bytes, _TEXT_BYTES_PER_BUCKET
    )

    def scatter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _TEXT_BYTES_PER_CHUNK):
            yield _scatter_shingles(chunk, width, num_buckets)

    return (
        docs_df.sortWithinPartitions("doc_id", "text")
        .withColumn("position", F.monotonically_increasing_id())
        .mapInArrow(scatter_batches, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_shared_shingles, _MESSAGE_SCHEMA)
        .groupBy("chunk")
        .applyInArrow(_sum_shared_counts, _PROFILE_SCHEMA)
    )


def _scatter_shingles(
    chunk: pa.RecordBatch, width: int, num_buckets: int
) -> pa.RecordBatch:
    """Build a chunk's per-bucket messages, plus one with its profiles for `_sum_shared_counts`."""
    texts = chunk["text"]
    sets = [
        shingle_set
        for rows in iter_text_slices(texts)
        for shingle_set in shingle_sets(texts[rows], width)
    ]
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_indices = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order]
    is_first = run_start_mask(shingles)
    is_duplicate = _duplicate_mask(shingles)

    postings = np.empty(is_first.sum(), _POSTING_DTYPE)
    postings["key"] = shingles[is_first].astype(np.uint32)
    postings["holder"] = np.where(is_duplicate, _MULTIPLE_DOCS_SENTINEL, doc_indices)[
        is_first
    ]
    bucket_ids, payloads = parcels.pack_by_bucket(
        postings, shingles[is_first], num_buckets
    )

    shared_counts = np.bincount(doc_indices[is_duplicate], minlength=len(sets))
    profiles = pa.StructArray.from_arrays(
        [chunk["doc_id"], fingerprint_sets(sets), sizes, shared_counts],
        ["doc_id", "fingerprint", "n_shingles", "n_shared"],
    )
    chunk_id = chunk["position"][0].as_py()
    num_messages = len(payloads) + 1
    profile_offsets = np.append(np.zeros(num_messages), len(sets)).astype(np.int32)
    return pa.record_batch(
        {
            "bucket": np.append(bucket_ids, chunk_id % num_buckets),
            "chunk": np.full(num_messages, chunk_id),
            "parcel": pa.concat_arrays([payloads, pa.array([b""])]),
            "profiles": pa.ListArray.from_arrays(profile_offsets, profiles),
        }
    )


def _find_shared_shingles(messages: pa.Table) -> pa.Table:
    """Reduce each payload in a bucket to the document indices of shingles seen more than once."""
    postings, end_offsets = parcels.unpack(messages["parcel"], _POSTING_DTYPE)
    keys = np.ascontiguousarray(postings["key"])
    doc_indices = postings["holder"]
    order = np.argsort(keys)
    is_shared = np.empty(len(keys), bool)
    is_shared[order] = _duplicate_mask(keys[order])
    payloads = parcels.pack_replies(
        doc_indices, is_shared & (doc_indices != _MULTIPLE_DOCS_SENTINEL), end_offsets
    )
    replies = messages.set_column(
        messages.column_names.index("parcel"), "parcel", payloads
    )
    has_profiles = pc.greater(pc.list_value_length(messages["profiles"]), 0)
    return replies.filter(pc.or_(parcels.is_non_empty(payloads), has_profiles))


def _sum_shared_counts(messages: pa.Table) -> pa.Table:
    """Add the counts of shingles shared across chunks to the counts shared within the chunk."""
    profiles = pa.Table.from_struct_array(
        messages["profiles"].combine_chunks().flatten()
    )
    doc_indices, _ = parcels.unpack(messages["parcel"], _POSTING_DTYPE["holder"])
    shared_counts = profiles["n_shared"].to_numpy() + np.bincount(
        doc_indices, minlength=len(profiles)
    )
    return profiles.drop_columns("n_shared").append_column(
        "n_shared", pa.array(shared_counts)
    )


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = ~run_start_mask(sorted_values)
    return equals_previous | np.roll(equals_previous, -1)
