"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of column names. Every stage processes
the full text of each document and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.jaccard import drop_near_duplicates
from wardlake.llm.mixing import mix_documents
from wardlake.llm.packing import pack_pieces
from wardlake.llm.quality_classifier import filter_by_quality_score
from wardlake.llm.queries import MIX_CONFIG, SEQUENCE_LENGTH, quality_model
from wardlake.llm.secret_scan import redact_secrets
from wardlake.llm.tokenizing import Vocabulary, tokenize_into_pieces
from wardlake.session import start_session
from wardlake.sources.inputs import read_input
from wardlake.sources.scratch import materialize_step, release


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the `labels` table and filter out low-quality documents.

    Rows are scored on text only, with null treated as empty. If there are no labels, all rows pass.
    """
    return filter_by_quality_score(docs, quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest `doc_id` per group.

    Documents with no words or a null ID never match other documents and are retained.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`.

    All rows are retained, including duplicates. Rows with null text are unchanged.
    """
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero, one or two times.

    Upsampled rows keep their `doc_id`. A null source is treated as a separate source, null text
    counts as zero words, and duplicate rows get the same sampling decision.
    """
    return mix_documents(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including duplicates, and pack the pieces into 4,096-token sequences.

    Each piece has its token `ids`, a `sequence_id` and an `offset` within that sequence. A sequence
    never spans multiple files. Null text is treated as empty.
    """
    pieces = tokenize_into_pieces(docs, Vocabulary.word_bpe(), SEQUENCE_LENGTH)
    return pack_pieces(pieces, SEQUENCE_LENGTH, docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir` and return the packed pieces.

    Each stage's output is materialized in shared scratch storage and released once the next output
    is materialized. A stage's intermediate tables are released as soon as it finishes.
    """
    docs = read_input(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_session(), arguments.data).write.parquet(arguments.output)
