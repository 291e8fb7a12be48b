"""Utilities that bound the memory usage of a Python task regardless of input batch size."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Hashing the n-grams of a slice takes about 50 times its size in memory.
MAX_SLICE_BYTES = 512 * 2**10
MAX_SLICE_ROWS = 20_000

# A batch includes the row that exceeds the limit, and its buffers grow by doubling. A limit
# slightly below 4 MB keeps the buffers at 4 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_600 * 2**10


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch of texts can reach 64 MB, and each task holds several copies in off-heap
    memory.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of `texts`, ending each once it reaches `max_bytes` or `MAX_SLICE_ROWS`.

    Workers are reused across tasks, so freed memory is returned to the OS after the last slice.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        limit_index = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes
        )
        stop = min(int(limit_index) + 1, start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Trim Arrow's memory pool and, on glibc, the malloc heap used by NumPy and the tokenizer."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into smaller batches by applying `iter_text_slices` to `text_col`."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[text_col], max_bytes):
            yield batch[row_slice]


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values, several times faster than `numpy.unique` on random integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
