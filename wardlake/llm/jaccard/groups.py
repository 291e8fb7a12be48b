"""Find near-duplicate documents as pairs or connected components, and deduplicate them."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import split_batches
from wardlake.llm.jaccard import linking
from wardlake.llm.jaccard.screening import profile_documents
from wardlake.llm.jaccard.segments import build_index_entries
from wardlake.llm.jaccard.shingles import (
    Similarity,
    fingerprint_sets,
    shingle_sets,
    serialize_sets,
)
from wardlake.llm.selection import semi_join_documents, anti_join_documents
from wardlake.operators.components import connected_components
from wardlake.operators.joins import skew_join
from wardlake.sources.scratch import materialize, materialize_with_metrics, release

_SETS_SCHEMA = "set_id bigint, size bigint, reach bigint, shingles binary"


class SimilarPairs(NamedTuple):
    """The `links` between distinct shingle sets, and the documents (`members`) with each set."""

    links: DataFrame
    members: DataFrame


class _SimilarityIndex(NamedTuple):
    """Materialized inputs to both join variants. `count` is the number of distinct candidate sets."""

    profiles: DataFrame
    originals: DataFrame
    count: int
    sets: DataFrame
    members: DataFrame
    placed: DataFrame


def similarity_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_size: int = linking.SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Group similar documents, returning one row per input row of `doc_id` and `text`, with:

    - `n_shingles`: the size of its shingle set;
    - `original_id`: the smallest `doc_id` with an identical set;
    - `component_id`: the smallest `doc_id` in its connected component, which may be its own.

    No link is missed and every link is verified on the full sets. Shingles are compared by 64-bit
    hashes, so collisions miscount one in 10**11 pairs of 10,000-word texts. `block_size` is the
    number of shingles that are verified together; it does not affect the result.

    Texts that are null or have no words never match, not even each other. Long texts are not
    truncated. Duplicate rows get identical results. Rows with a null `doc_id` are dropped, other
    columns are ignored, and empty input produces an empty result.
    """
    profiles, originals, num_sets, sets, postings, block_assignments = _build_index(
        docs, similarity, block_size
    )
    links = linking.find_cross_label_links(
        postings, block_assignments, sets, similarity, block_size
    )
    label_components = connected_components(links)
    release(sets, postings, links)

    component_ids = _assign_component_ids(
        originals, num_sets, block_assignments, label_components
    )
    release(originals, block_assignments, label_components)
    return skew_join(
        profiles, component_ids, ["fingerprint"], "left", at_most=num_sets
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(original_id, doc_id) AS original_id",
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_size: int = linking.SHINGLES_PER_BLOCK,
) -> SimilarPairs:
    """Return all similar pairs with exact overlaps, without expanding identical sets into pairs.

    `members` maps each row's `doc_id` to its `original_id`, the smallest ID with an identical set.
    `links` has one row per pair of linked sets: their original IDs as `doc_id` and `other_id`
    (`doc_id <= other_id`), along with `n_shared`, `n_union` and their ratio, `jaccard`.

    Distinct near-duplicates produce a quadratic number of links. Tasks stream them out with bounded
    memory, but `similarity_groups` is far cheaper if only the groups are needed. Nulls, empty and
    long texts, duplicate rows, other columns and empty input are handled as in
    `similarity_groups`.
    """
    profiles, originals, num_sets, sets, postings, block_assignments = _build_index(
        docs, similarity, block_size
    )
    links = linking.find_all_links(
        postings, block_assignments, sets, similarity, block_size
    )
    release(sets, postings, block_assignments)

    for endpoint in ("source", "target"):
        ids = originals.selectExpr(f"set_id AS {endpoint}", f"doc_id AS {endpoint}_id")
        links = skew_join(links, ids, [endpoint], at_most=num_sets)
    original_ids = originals.selectExpr("fingerprint", "doc_id AS original_id")
    return SimilarPairs(
        links.selectExpr(
            "least(source_id, target_id) AS doc_id",
            "greatest(source_id, target_id) AS other_id",
            "n_shared",
            "n_union",
            "n_shared / n_union AS jaccard",
        ),
        skew_join(
            profiles, original_ids, ["fingerprint"], "left", at_most=num_sets
        ).selectExpr("doc_id", "coalesce(original_id, doc_id) AS original_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group from `similarity_groups`.

    All columns are returned unchanged. Documents with no words and rows with a null `doc_id` are
    retained. Rows with the same `doc_id` and `text` are deduplicated, which shuffles only the texts
    of duplicate IDs.
    """
    duplicate_flags, metrics = materialize_with_metrics(
        similarity_groups(docs, similarity)
        .groupBy("doc_id")
        .agg(
            F.expr("bool_and(component_id < doc_id) AS goes"),
            F.expr("count(*) > 1 AS repeats"),
        )
        .where("goes OR repeats"),
        repeats_stay=F.bool_or(~F.col("goes")),
    )
    deduplicated = anti_join_documents(docs, duplicate_flags)
    if metrics["repeats_stay"]:
        duplicate_id_docs = semi_join_documents(docs, duplicate_flags.where("NOT goes"))
        deduplicated = deduplicated.union(
            duplicate_id_docs.dropDuplicates(["doc_id", "text"])
        )
    release(duplicate_flags)
    return deduplicated


def _build_index(
    docs: DataFrame, similarity: Similarity, block_size: int
) -> _SimilarityIndex:
    """Profile all documents, index the distinct candidate sets, and assign them to blocks."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    texts = texts.where("doc_id IS NOT NULL")
    profiles = materialize(profile_documents(texts, similarity.width))
    size = F.col("n_shingles")
    n_shared = F.col("n_shared")
    is_candidate = (size > 0) & similarity.holds(n_shared, size, n_shared)
    originals, metrics = materialize_with_metrics(
        profiles.where(is_candidate)
        .groupBy("fingerprint", size.alias("size"))
        .agg(F.min("doc_id").alias("doc_id"), F.max(n_shared).alias("shared"))
        .withColumn("set_id", F.monotonically_increasing_id()),
        count=F.count("*"),
        shingles=F.sum("size"),
    )
    sets = materialize(
        _recompute_shingle_sets(originals, metrics["count"], texts, similarity)
    )
    entries = materialize(
        build_index_entries(sets, similarity, metrics["shingles"] or 0)
    )
    postings = materialize(linking.build_posting_lists(entries))
    release(entries)
    block_assignments = linking.assign_blocks(postings, sets, similarity, block_size)
    return _SimilarityIndex(
        profiles, originals, metrics["count"], sets, postings, block_assignments
    )


def _recompute_shingle_sets(
    originals: DataFrame, num_sets: int, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Recompute shingles for the few `originals`, which is cheaper than storing every text's set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], similarity.width)
            max_match_sizes = similarity.reach(
                batch["size"].to_numpy(), batch["shared"].to_numpy()
            )
            yield (
                batch.select(["set_id", "size"])
                .append_column("reach", pa.array(max_match_sizes))
                .append_column("shingles", serialize_sets(sets))
                .filter(pc.equal(batch["fingerprint"], fingerprint_sets(sets)))
            )

    candidate_texts = skew_join(texts, originals, ["doc_id"], at_most=num_sets)
    return candidate_texts.mapInArrow(shingle_batches, _SETS_SCHEMA).dropDuplicates(
        ["set_id"]
    )


def _assign_component_ids(
    originals: DataFrame,
    num_sets: int,
    block_assignments: DataFrame,
    label_components: DataFrame,
) -> DataFrame:
    """Map each `fingerprint` in `originals` to its `original_id` and `component_id`."""
    labels = block_assignments.select("set_id", "label")
    components = label_components.toDF("label", "component")
    labelled = skew_join(originals, labels, ["set_id"], "left", at_most=num_sets)
    labelled = labelled.withColumn("label", F.coalesce("label", "set_id"))
    set_components = materialize(
        skew_join(labelled, components, ["label"], "left", at_most=num_sets).selectExpr(
            "fingerprint",
            "doc_id AS original_id",
            "coalesce(component, label) AS component",
        )
    )
    component_ids = set_components.groupBy("component").agg(
        F.min("original_id").alias("component_id")
    )
    return skew_join(
        set_components, component_ids, ["component"], at_most=num_sets
    ).drop("component")
