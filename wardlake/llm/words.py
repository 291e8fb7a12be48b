"""ASCII whitespace tokenization for Spark columns and Arrow batches, plus hashing helpers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The multipliers of the SplitMix64 finalizer.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def split_words_column(text: Column | str) -> Column:
    """Split a text column into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


class WordBatch(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    For each word, `codes` holds its index in `vocabulary` and `rows` holds its source row index.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize a batch of texts using the same rules as `split_words_column`."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` consecutive hashes, ordered by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = mix64(hashes[:num_ngrams])
    for offset in range(1, ngram_size):
        ngram_hashes = mix64(ngram_hashes + hashes[offset : offset + num_ngrams])
    return ngram_hashes
