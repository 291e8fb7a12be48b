"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_prose,
    collect_sorted_rows,
)
from tests.records import tuples
from wardlake.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    linking,
    similar_pairs,
    similarity_groups,
)
from wardlake.llm.jaccard.screening import profile_documents
from wardlake.llm.jaccard.segments import allocate_probe_budget, partition_set


def reference_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(
    texts: list[str | None], similarity: Similarity
) -> list[tuple[int, int, int]]:
    shingle_sets = [reference_shingles(text, similarity.width) for text in texts]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if component_ids[a] != component_ids[b] and (
            intersection_size := len(shingle_sets[a] & shingle_sets[b])
        ):
            if 100 * intersection_size >= similarity.percent * len(
                shingle_sets[a] | shingle_sets[b]
            ):
                min_label, max_label = sorted((component_ids[a], component_ids[b]))
                component_ids = [
                    min_label if label == max_label else label
                    for label in component_ids
                ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def generate_edge_case_corpus(rng: Random) -> list[str | None]:
    """Generate a corpus of near-duplicate edge cases.

    Includes groups near the similarity threshold with and without their original document, a chain
    of successive edits, and documents that share a passage.
    """
    texts = [
        None,
        "",
        " \n",
        " \n",
        "a",
        "A",
        "a b",
        "É",
        "é",
        "a b",
        "a\tb\v",
        "a a a a a a",
    ]
    for num_words in (12, 20, 36, 68, 130, 260):
        original = generate_prose(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + num_words // 20))
            for _ in range(25)
        ]
        texts += [
            " ".join(original.split()[: num_words * tenths // 10])
            for tenths in range(5, 10)
        ]
    omitted_original, chain_text = generate_prose(rng, 200), generate_prose(rng, 100)
    texts += [apply_random_edits(rng, omitted_original, 6) for _ in range(60)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(30)]
    shared_passage = generate_prose(rng, 60)
    texts += [
        f"{shared_passage} {generate_prose(rng, rng.randint(8, 25))}" for _ in range(40)
    ]
    texts += [generate_prose(rng, 40) for _ in range(20)]
    rng.shuffle(texts)
    return texts


def collect_similarity_groups(docs, *args) -> list[tuple]:
    return tuples(
        similarity_groups(docs, *args), "doc_id", "n_shingles", "component_id"
    )


def test_groups_match_brute_force_when_every_group_is_split(spread_spark):
    texts = generate_edge_case_corpus(Random(1))
    actual = collect_similarity_groups(
        make_documents_df(spread_spark, texts).repartition(4), Similarity(), 600
    )
    assert actual == brute_force_groups(texts, Similarity())


def test_groups_match_brute_force_on_dense_sets_with_task_retries(spark):
    rng = Random(2)
    similarity = Similarity(percent=60, width=1)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 1 + i % 12))
        for i in range(400)
    ]
    expected = brute_force_groups(texts, similarity)
    assert 100 < len({component_id for *_, component_id in expected}) < 350

    @F.udf("bigint")
    def fail_on_first_attempt(doc_id):
        if doc_id % 100 == 99 and not TaskContext.get().attemptNumber():
            raise OSError("made-up loss of a task")
        return doc_id

    docs = (
        make_documents_df(spark, texts)
        .repartition(3)
        .withColumn("doc_id", fail_on_first_attempt("doc_id"))
    )
    assert collect_similarity_groups(docs, similarity) == expected


def test_pairs_match_brute_force_when_every_group_is_split(spread_spark):
    long_text = generate_prose(Random(6), 30_000)
    texts = [
        *generate_edge_case_corpus(Random(6)),
        long_text,
        f"{long_text} more",
        "1 2 3 4 5 6 7",
    ]
    texts += ["1 2 3 4 5 6 7 8"] * 2
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected = []
    for a, b in combinations(sorted(set(canonical_ids)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= 75 * union_size:
            expected.append(
                (a, b, intersection_size, union_size, intersection_size / union_size)
            )
    assert len(expected) > 250 and expected[-1][-1] == 0.75

    last_id = len(texts) - 1
    docs = make_documents_df(
        spread_spark, [*texts, *texts[-2:]], ids=[*range(len(texts)), last_id, None]
    )
    pairs_df, members_df = similar_pairs(docs.repartition(4), Similarity(), 600)
    assert tuples(pairs_df) == expected
    assert tuples(members_df) == [
        *enumerate(canonical_ids),
        (last_id, canonical_ids[last_id]),
    ]


def test_empty_input_returns_no_pairs_or_members(spark):
    assert [tuples(df) for df in similar_pairs(make_documents_df(spark, []))] == [
        [],
        [],
    ]


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark):
    long_text = generate_prose(Random(3), 150_000)
    at_threshold = "a b c d e f g"
    below_threshold = "k l m n o p"
    texts = [long_text, f"{long_text} more", at_threshold, f"{at_threshold} h"]
    texts += [
        below_threshold,
        f"{below_threshold} q",
        None,
        "",
        "",
        "no id",
        "no id",
        "twice",
        "twice",
    ]
    docs = make_documents_df(
        spark, texts, ids=[9, -8, 2, 3, 4, 5, 6, 7, 8, None, 10, 11, 11]
    )
    rows_by_id = {row["doc_id"]: row for row in collect_sorted_rows(docs)}
    expected = [row for doc_id, row in rows_by_id.items() if doc_id not in (9, 3)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == expected


def test_large_near_duplicate_group_skips_block_pair_comparisons(spark, monkeypatch):
    rng, block_pair_counts = Random(4), []
    original = generate_prose(rng, 150)
    texts = [apply_random_edits(rng, original, 1) for _ in range(3_000)]

    def block_pairs_spy(*args, original_fn=linking._meetings):
        block_pair_counts.append(original_fn(*args).count())
        return original_fn(*args)

    monkeypatch.setattr(linking, "_meetings", block_pairs_spy)
    actual = collect_similarity_groups(
        make_documents_df(spark, texts), Similarity(), 3_000
    )
    assert {component_id for *_, component_id in actual} == {0}
    assert block_pair_counts == [0]


def test_duplicate_rows_do_not_affect_null_id_rows(spark):
    duplicate_text, unique_text, null_id_text = (
        generate_prose(Random(seed), 30) for seed in range(3)
    )
    texts = [
        duplicate_text,
        duplicate_text,
        duplicate_text,
        duplicate_text,
        unique_text,
        null_id_text,
        null_id_text,
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, texts, ids=[1, 1, 2, 2, 3, None, None])
    )
    actual = [
        (row["doc_id"], row["text"]) for row in collect_sorted_rows(deduplicated_df)
    ]
    assert actual == [
        (1, duplicate_text),
        (3, unique_text),
        (None, null_id_text),
        (None, null_id_text),
    ]


def test_shared_shingles_are_counted_across_partitions(spark):
    texts = generate_edge_case_corpus(Random(5))
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    expected = [
        (i, len(shingles & set().union(*shingle_sets[:i], *shingle_sets[i + 1 :])))
        for i, shingles in enumerate(shingle_sets)
    ]
    docs = make_documents_df(spark, texts).select("doc_id", "text").repartition(5)
    assert tuples(profile_documents(docs, 5), "doc_id", "n_shared") == expected


@pytest.mark.parametrize("size", [1, 3, 4, 7, 8, 29, 200])
def test_any_probe_allocation_finds_similar_set(size):
    rng = np.random.default_rng(size)
    similarity = Similarity()
    for _ in range(200):
        hashes = rng.integers(0, 2**64, 2 * size, np.uint64)
        num_dropped, num_added = sorted(rng.integers(0, size // 4 + 1, 2), reverse=True)
        if not similarity.holds(
            size - num_dropped, size, size - num_dropped + num_added
        ):
            continue
        shingle_sets = hashes[:size], hashes[num_dropped : size + num_added]
        probe, candidate = (
            partition_set(shingles, size.bit_length(), similarity)
            for shingles in shingle_sets
        )
        allocation = allocate_probe_budget(
            *rng.random((2, len(probe.whole))),
            similarity.most_differences(size, size) + 1,
        )
        assert (
            np.isin(probe.whole[allocation >= 1], candidate.whole).any()
            or np.isin(probe.whole[allocation == 2], candidate.deleted).any()
            or np.isin(
                probe.deleted[allocation[probe.segment] == 2], candidate.whole
            ).any()
        )


def test_allocation_minimizes_cost_with_increasing_marginal_costs():
    first_unit_costs = np.array([0, 5, 1, 9])
    second_unit_costs = np.array([7, 6, 2, 9])

    def compute_cost(allocation) -> int:
        return (
            first_unit_costs[np.array(allocation) >= 1].sum()
            + second_unit_costs[np.array(allocation) == 2].sum()
        )

    for budget in range(9):
        min_cost = min(
            compute_cost(allocation)
            for allocation in product(range(3), repeat=4)
            if sum(allocation) == budget
        )
        assert (
            compute_cost(
                allocate_probe_budget(first_unit_costs, second_unit_costs, budget)
            )
            == min_cost
        )
