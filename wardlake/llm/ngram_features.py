"""Extract hashed word and word-shape n-gram features from text.

Words capture topic. Shapes capture writing style in any language: `Hello,` has the shape `Aa,`,
and `BUY!!` has `A!!`. A word that repeats the previous word gets a distinct shape.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.batches import sorted_distinct
from wardlake.llm.nbsvm import Indicators
from wardlake.llm.words import hash_ngrams, hash_strings, split_words

# Words and shapes are hashed into separate feature ranges.
FAMILIES, FAMILY_BITS = 2, 18
NUM_FEATURES = FAMILIES << FAMILY_BITS

_WORD_WIDTHS, _SHAPE_WIDTHS = (1, 2), (1, 2, 3, 4)
_WORD_SHAPE_PATTERNS = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{N}+": "0"}


def extract_ngram_indicators(texts: pa.Array) -> Indicators:
    """Return the distinct features of each full text. Null texts or ones without words get none."""
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = hash_strings(shapes)[words.codes]
    shapes[1:] += (word_hashes[1:] == word_hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )

    flat_indices = []
    for family, (hashes, widths) in enumerate(
        [(word_hashes, _WORD_WIDTHS), (shapes, _SHAPE_WIDTHS)]
    ):
        for width in widths:
            features = (hash_ngrams(hashes, width) >> (64 - FAMILY_BITS)).astype(
                np.int64
            )
            start_rows = words.rows[: len(features)]
            end_rows = words.rows[width - 1 :]
            flat_indices.append(
                (start_rows * NUM_FEATURES + (family << FAMILY_BITS) + features)[
                    start_rows == end_rows
                ]
            )
    rows, features = np.divmod(
        sorted_distinct(np.concatenate(flat_indices)), NUM_FEATURES
    )
    return Indicators(
        np.bincount(rows, minlength=len(texts)), features.astype(np.int32)
    )
