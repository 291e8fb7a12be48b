"""Run each corpus operator with production settings on a full table from a data directory.

| table        | row contents                                                    |
|--------------|-----------------------------------------------------------------|
| `documents`  | a `text` with its `doc_id`, `lang`, `source` and `n_chars`      |
| `labels`     | the `quality` label, 0 or 1, for a `doc_id`                     |
| `pages`      | the `html` of a web page, with its `page_id` and `url`          |
| `embeddings` | an `embedding`, an array of floats, with its `vec_id`           |
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import nbsvm
from wardlake.llm.jaccard import similarity_groups
from wardlake.llm.licenses import scan_licenses
from wardlake.llm.main_text import extract_main_text
from wardlake.llm.mixing import MixConfig, plan_mix, round_robin_weights
from wardlake.llm.packing import pack_pieces
from wardlake.llm.quality_classifier import (
    THRESHOLD,
    is_held_out,
    score_documents,
    train_classifier,
)
from wardlake.llm.quality_rules import evaluate_documents
from wardlake.llm.secret_scan import PATTERN_KINDS, scan_secrets
from wardlake.llm.tokenizing import Vocabulary, tokenize_into_pieces
from wardlake.llm.top_k import quantize, top_k
from wardlake.llm.warc import page_id_of, read_archives, write_archives
from wardlake.sources.inputs import read_input
from wardlake.sources.scratch import create_scratch_folder

SEQUENCE_LENGTH = 4_096
NEIGHBOURS, QUERY_EVERY = 20, 20
MIX_CONFIG = MixConfig(round_robin_weights(3, 1, 2), budget=1.5, most_copies=2)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(read_input(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret `spans`, with counts and a digest of the pattern matches."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_secrets(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_input(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return similarity_groups(read_input(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by inner product, excluding itself."""
    vectors = quantize(read_input(spark, data_dir, "embeddings"), "vec_id", "embedding")
    neighbours = top_k(
        vectors.where(F.col("id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and the CRC-32 of its token IDs."""
    docs = read_input(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(docs, Vocabulary.word_bpe(), SEQUENCE_LENGTH)
    checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksums, SEQUENCE_LENGTH, docs)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = str(create_scratch_folder(spark, "warc") / "archives")
    write_archives(read_input(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        page_id_of("refers_to").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and quality rule results for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_documents(read_input(spark, data_dir, "documents"))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_input(spark, data_dir, "documents")
    return score_documents(docs, quality_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix."""
    return plan_mix(read_input(spark, data_dir, "documents"), MIX_CONFIG)


def quality_model(docs: DataFrame, data_dir: str) -> nbsvm.Model:
    """Train a classifier on `docs` with the labels in `data_dir`, excluding the holdout set."""
    labels = read_input(docs.sparkSession, data_dir, "labels")
    return train_classifier(docs, labels.where(~is_held_out()))
