"""Test tokenization against the underlying tokenizer, and packing against brute-force best fit."""

import os
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.records import columns, tuples
from wardlake.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from wardlake.llm.tokenizing import Vocabulary, tokenize_into_pieces


def reference_best_fit(lengths: list[int], capacity: int, open_limit: int) -> list[int]:
    """Return each item's offset within its best-fit bin, using a linear scan of the open bins."""
    bin_loads, offsets = [], []
    for length in lengths:
        offset = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if offset:
            bin_loads.remove(offset)
        elif len(bin_loads) == open_limit and length < capacity:
            bin_loads.remove(max(bin_loads))
        bin_loads += [offset + length] if offset + length < capacity else []
        offsets.append(offset)
    return offsets


@pytest.mark.parametrize("open_limit", [1, 2, 5, 1_000])
def test_bitset_packer_matches_reference_best_fit(open_limit):
    lengths = Random(1).choices(range(1, 51), k=2_000)
    packer = BestFitPacker(50, open_limit)
    bin_loads = defaultdict(int)
    for length, expected in zip(lengths, reference_best_fit(lengths, 50, open_limit)):
        bin_id, offset = packer.place(length)
        assert offset == expected == bin_loads[bin_id]
        assert packer.open_bins <= open_limit
        bin_loads[bin_id] += length


def test_sequences_are_contiguous_nearly_full_and_independent_of_partitioning(
    spread_spark,
):
    rng = Random(2)
    lengths = [min(1 + int(rng.expovariate(1 / 120)), 512) for _ in range(6_000)]
    table = pa.table({"doc_id": range(6_000), "piece": [0] * 6_000, "length": lengths})
    pieces = with_conflicting_columns(spread_spark, table)
    packed_rows, repartitioned_rows = (
        collect_sorted_rows(
            pack_pieces(
                pieces.repartition(n), 512, open_sequences=128, pieces_per_shard=1_500
            )
        )
        for n in (1, 5)
    )
    assert packed_rows == repartitioned_rows
    assert [
        {name: row[name] for name in pieces.columns} for row in packed_rows
    ] == collect_sorted_rows(pieces)

    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in sequences.values():
        offsets, sizes = zip(*sorted(spans))
        assert (*offsets, sum(sizes)) == tuple(accumulate(sizes, initial=0))
        assert sum(sizes) <= 512
    assert len(sequences) <= 1.005 * sum(lengths) / 512


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_hot_key_is_distributed_across_shards(spread_spark, hot_id):
    pieces = spread_spark.range(1_800, numPartitions=6).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id + 10) AS doc_id", "0 AS piece", "5 AS length"
    )
    placements = tuples(
        pack_pieces(pieces, 10, pieces_per_shard=100), "sequence_id", "offset"
    )
    assert len(set(placements)) == len(placements) == 1_800
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, _ in placements).values()) < 400
    )


@pytest.mark.parametrize("shards, per_task", [(7, 1), (16, 2)])
def test_single_shuffle_distributes_shards_evenly_across_tasks(
    spark, capsys, shards, per_task
):
    pieces = spark.range(100 * shards).selectExpr(
        "id AS doc_id", "0 AS piece", "3 AS length"
    )
    packed_df = pack_pieces(pieces, 10, pieces_per_shard=100)
    shard_assignments = set(
        tuples(packed_df, F.spark_partition_id(), F.shiftright("sequence_id", 32))
    )
    assert len(shard_assignments) == shards
    assert set(
        Counter(partition_id for partition_id, _ in shard_assignments).values()
    ) == {per_task}
    packed_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack_pieces(
            columns(spark, doc_id=[1, 2], piece=[0, 0], length=[5, length]), 10
        ).collect()


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_encoding(spark, file):
    vocabulary, rng = Vocabulary.word_bpe(), Random(3)
    if not vocabulary.path.endswith(file):
        path = os.path.join(os.path.dirname(vocabulary.path), file)
        vocabulary = replace(vocabulary, path=path, uncased_words=False)
    # Build synthetic strings from characters that could break word splitting.
    edge_case_fragments = [
        *" \t\n\v\x1c\x85  ́Σİ😀'.7\0",
        "e",
        "'s",
        "<|endoftext|>",
        "x" * 60,
    ]
    edge_case_fragments += [" ", " ", "Äß", "ÿ×", ",", '!"', "<|ENDOFTEXT|>", "Word"]
    texts = [None, "", " ", "a " * 15, "a " * 16, generate_prose(rng, 30_000)]
    texts += ["".join(rng.choices(edge_case_fragments, k=30)) for _ in range(200)]

    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 16)):
            piece_tokens = token_ids[start : start + 16]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert (
        tuples(tokenize_into_pieces(make_documents_df(spark, texts), vocabulary, 16))
        == expected
    )


def test_assembled_sequences_preserve_all_pieces_including_duplicates(spark):
    texts = [generate_prose(Random(4), 90), "twice", "twice", None, "no id"]
    docs = make_documents_df(spark, texts, ids=[0, 1, 1, 2, None])
    pieces = tokenize_into_pieces(docs, Vocabulary.word_bpe(), 64)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(pack_pieces(pieces, 64)).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert sorted(unpacked, key=repr) == sorted(
        tuples(pieces, "doc_id", "ids"), key=repr
    )
