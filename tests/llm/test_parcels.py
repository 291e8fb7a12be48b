"""Parcel packing, from large parcels down to the single-record ones of a very high bucket count."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df
from tests.llm.test_jaccard import (
    brute_force_groups,
    collect_similarity_groups,
    generate_edge_case_corpus,
)
from wardlake.llm.jaccard import Similarity, parcels


@pytest.mark.parametrize("count", [0, 1, 500])
@pytest.mark.parametrize("buckets", [1, 7, 10**7])
def test_replies_contain_selected_records_of_matching_parcel(count, buckets):
    records = np.sort(np.random.default_rng(count).integers(0, 2**64, count, np.uint64))
    bucket_ids, packed = parcels.pack_by_bucket(records, records, buckets)
    sent = [np.frombuffer(parcel, np.uint64) for parcel in packed.to_pylist()]
    assert len(set(bucket_ids)) == len(sent) <= buckets

    received, end_offsets = parcels.unpack(
        pa.chunked_array([packed[:2], packed[2:]]), records.dtype
    )
    assert received.tolist() == records.tolist()
    replies = parcels.pack_replies(received, received % 3 == 0, end_offsets)
    assert replies.to_pylist() == [parcel[parcel % 3 == 0].tobytes() for parcel in sent]


def test_groups_match_brute_force_when_most_replies_are_empty(spark, monkeypatch):
    monkeypatch.setattr(parcels, "group_count", lambda *_: 3_000)
    texts = generate_edge_case_corpus(Random(7))
    assert collect_similarity_groups(
        make_documents_df(spark, texts).repartition(6)
    ) == brute_force_groups(texts, Similarity())
