"""Pack many small records into one binary payload (a parcel) per bucket for shuffling.

One Spark row per shingle would cost three times the bytes and thirty times the CPU. Each task
pre-aggregates its records by key, so even a hot key found in a third of the corpus contributes only
one record per payload and does not skew the buckets.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wardlake.llm.batches import run_start_mask
from wardlake.llm.jaccard.shingles import hash_range_index


def group_count(spark: SparkSession, total: int, per_group: int) -> int:
    """Return a group count that limits groups to `per_group` of `total` and keeps all cores busy."""
    return max(math.ceil(total / per_group), 2 * spark.sparkContext.defaultParallelism)


def pack_by_bucket(
    records: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, pa.Array]:
    """Range-partition `records` by their sorted `hashes` and return bucket IDs and payloads."""
    bucket_ids = hash_range_index(hashes, num_buckets)
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    return bucket_ids[starts], _serialize_slices(
        records, np.append(starts, len(records))
    )


def unpack(payloads: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all payloads and each payload's end offset in records."""
    end_offsets = (
        np.cumsum(pc.binary_length(payloads).to_numpy(), dtype=np.int64)
        // dtype.itemsize
    )
    return np.frombuffer(b"".join(payloads.to_numpy()), dtype), end_offsets


def pack_replies(
    records: np.ndarray, mask: np.ndarray, end_offsets: np.ndarray
) -> pa.Array:
    """Pack the `records` selected by `mask` into one reply per original payload."""
    indices = np.flatnonzero(mask)
    return _serialize_slices(
        records[indices], np.searchsorted(indices, np.append(0, end_offsets))
    )


def is_non_empty(payloads: pa.Array) -> pa.Array:
    """Return a mask of non-empty payloads. Empty replies become more common with more buckets."""
    return pc.greater(pc.binary_length(payloads), 0)


def _serialize_slices(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each slice of `records` between consecutive `bounds` as one binary value."""
    offsets = pa.array(bounds * records.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
