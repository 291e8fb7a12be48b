"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardlake.llm.batches import limit_arrow_batch_size, split_batches
from wardlake.llm.words import split_words

BYTES_PER_ID = 4

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(
    x for x in map(chr, (*range(0x41, 0x7B), *range(0xC0, 0x100))) if x.isalpha()
)
_PUNCTUATION = '!"#$%&)*,.:;?'

# Each worker caches the token ids of about a million words. Every batch slice scans the whole
# cache, so slices are larger here than elsewhere.
_REMEMBERED_BYTES = 40 * 2**20
_SLICE_BYTES = 2**20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})


@dataclass(frozen=True)
class Vocabulary:
    """The path to a `tokenizers` file and its end-of-document token id.

    Set `uncased_words` if the tokenizer lowercases, drops whitespace, and encodes letters
    separately from trailing punctuation. A text's ids are then the concatenation of its words' ids,
    so each distinct word is encoded only once. This produces the same ids several times faster.
    """

    path: str
    end_id: int
    uncased_words: bool = False

    @classmethod
    def word_bpe(cls, directory: str | None = None) -> "Vocabulary":
        """Return the 49,408-token word-level BPE in `directory` (default: `$TOKENIZER_DIR`)."""
        path = os.path.join(
            directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
        )
        return cls(path, end_id=1, uncased_words=True)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize each `text`, append the end id, and split into pieces of at most `max_length` ids.

    Each output row has the `doc_id`, the zero-based `piece` index, its `start` token offset in the
    document, its `length`, and the `ids` packed as little-endian uint32. No shuffle is needed. The
    vocabulary file is read on the driver, so executors do not need a copy.

    Null or empty text yields one piece containing only the end id. Long text is never truncated.
    Every row is tokenized, including duplicates and rows with a null `doc_id`. Other columns are
    ignored. Empty input produces an empty result.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Each worker deserializes a broadcast only once, so its word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, []))
    end_token = _pack_ids([vocabulary.end_id])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = broadcast_state.value
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            if vocabulary.uncased_words:
                encoded = _encode_by_word(tokenizer, cache, batch["text"])
            else:
                encoded = [
                    _encode(tokenizer, text) for text in batch["text"].to_pylist()
                ]
            pieces = [
                (doc_id, index, index * max_length, len(piece) // BYTES_PER_ID, piece)
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded)
                for index, piece in enumerate(
                    _chunks(ids + end_token, max_length * BYTES_PER_ID)
                )
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_ARROW_TYPE))

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text")
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_by_word(tokenizer: Tokenizer, cache: list, texts: pa.Array) -> list[bytes]:
    """Encode each text word by word. `Word`, `word` and `word,` all reuse the ids of `word`."""
    vocabulary, word_indices, row_indices = split_words(texts)
    suffixes = pc.utf8_ltrim(vocabulary, _LETTERS)
    is_plain = pc.equal(pc.ascii_trim(suffixes, _PUNCTUATION), "")
    normalized = pc.utf8_lower(pc.ascii_rtrim(vocabulary, _PUNCTUATION))
    parts = pc.if_else(is_plain, normalized, vocabulary), pc.if_else(
        is_plain, suffixes, ""
    )
    ids = _encode_words_cached(
        tokenizer, cache, pa.concat_arrays(parts).cast(pa.string())
    )
    encoded = pc.binary_join_element_wise(
        ids[: len(vocabulary)], ids[len(vocabulary) :], b""
    )
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, encoded.take(word_indices)), b""
    ).to_pylist()


def _encode_words_cached(
    tokenizer: Tokenizer, cache: list[pa.RecordBatch], words: pa.Array
) -> pa.Array:
    """Return each word's token ids, encoding cache misses and caching them if they fit."""
    unique_words = words.unique()
    cache_table = pa.Table.from_batches(cache, _WORD_CACHE_SCHEMA)
    hits = cache_table.filter(pc.is_in(cache_table["word"], unique_words))
    misses = unique_words.filter(pc.invert(pc.is_in(unique_words, hits["word"])))
    encoded = [
        _encode_word(tokenizer, word) for word in misses.to_numpy(zero_copy_only=False)
    ]
    new_entries = pa.record_batch([misses, encoded], schema=_WORD_CACHE_SCHEMA)
    if (
        len(new_entries)
        and cache_table.nbytes + new_entries.nbytes <= _REMEMBERED_BYTES
    ):
        cache.append(new_entries)
    lookup = pa.Table.from_batches([*hits.to_batches(), new_entries])
    return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))


def _encode_word(tokenizer: Tokenizer, word: str) -> bytes:
    """Encode one word. Lowercase ASCII words need no normalization and go directly to the model."""
    if word.isascii() and word.isalpha() and word.islower():
        return _pack_ids([token.id for token in tokenizer.model.tokenize(word)])
    return _encode(tokenizer, word)


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _chunks(data: bytes, size: int) -> Iterator[bytes]:
    return (data[start : start + size] for start in range(0, len(data), size))
