"""Text shingling and the Jaccard similarity threshold for matching shingle sets."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from wardlake.llm.batches import sorted_distinct
from wardlake.llm.words import hash_ngrams, hash_strings, split_words


@dataclass(frozen=True)
class Similarity:
    """The minimum Jaccard similarity, in `percent`, for sets of `width`-word shingles to match.

    All bounds use integer arithmetic, so a pair exactly at the threshold matches.
    """

    percent: int = 75
    width: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")

    def holds(self, overlap, size, other_size):
        """Return whether two sets meet the threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def most_differences(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def reach(self, size, max_overlap):
        """Return the maximum match size for a set that shares at most `max_overlap` shingles."""
        return (100 + self.percent) * max_overlap // self.percent - size


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle. A null text or one with no words yields
    none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    shingles = hash_ngrams(hashes, width)
    return [
        (
            sorted_distinct(shingles[start : end - width + 1])
            if end - start >= width
            else hash_ngrams(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(
            np.searchsorted(words.rows, np.arange(len(texts) + 1))
        )
    ]


def fingerprint_sets(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
    return pa.array(
        [xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )


def serialize_sets(sets: list[np.ndarray]) -> pa.Array:
    """Serialize shingle sets to a binary column."""
    return pa.array([shingles.tobytes() for shingles in sets], pa.binary())


def deserialize_sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize a binary column produced by `serialize_sets`."""
    return [np.frombuffer(blob, np.uint64) for blob in column.to_pylist()]


def hash_range_index(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each hash to one of `num_ranges` equal ranges of the hash space."""
    return ((hashes >> 32) * np.uint64(num_ranges) >> 32).astype(np.int64)


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `targets` present in `sorted_values` and the indices of the matches."""
    indices = np.searchsorted(sorted_values, targets)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == targets[found]
    return found, indices[found]
