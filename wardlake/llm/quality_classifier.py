"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import nbsvm
from wardlake.llm.batches import limit_arrow_batch_size, split_batches, iter_text_slices
from wardlake.llm.ngram_features import FAMILIES, NUM_FEATURES, extract_ngram_indicators
from wardlake.llm.selection import all_columns, unique_column_name
from wardlake.sources.scratch import materialize, release

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
MAX_INDICATORS = 12_000_000

_EXAMPLE_SCHEMA = "draw bigint, is_good boolean, features binary"
_MODEL_SCHEMA = (
    "families bigint, ratios array<float>, weights array<float>, "
    "bias double, slope double, intercept double"
)


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy.

    Documents with a null ID are never held out.
    """
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = MAX_EXAMPLES,
    most_indicators: int = MAX_INDICATORS,
    cost: float = 1.0,
) -> nbsvm.Model:
    """Train a model on the `text` of the `docs` whose `doc_id` has a `quality` in `labels`.

    Training runs in a single task on a bounded sample: the first `most_examples` labelled documents
    in hash order, or fewer if their total n-gram count reaches `most_indicators`. The result is
    independent of partitioning. Sampled texts are never truncated.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 0. Rows with the same
    `doc_id` are deterministically deduplicated to one example. With only one class or no labels,
    the model predicts the smoothed positive rate for every text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sampled_labels = materialize(
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(most_examples)
    )
    train_docs = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _serialize_model(_fit(batches, most_indicators, cost)).to_batches()

    model_table = (
        train_docs.mapInArrow(_featurize, _EXAMPLE_SCHEMA)
        .groupBy("draw", "is_good")
        .agg(F.max("features").alias("features"))
        .repartition(1)
        .sortWithinPartitions("draw", "is_good")
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .toArrow()
    )
    release(sampled_labels)
    return (
        _deserialize_model(model_table)
        if len(model_table)
        else _fit([], most_indicators, cost)
    )


def save_classifier(spark: SparkSession, model: nbsvm.Model, path: str) -> None:
    """Write a model to a new directory as a single Parquet row."""
    spark.createDataFrame(_serialize_model(model)).write.parquet(path)


def load_classifier(spark: SparkSession, path: str) -> nbsvm.Model:
    """Load a model written by `save_classifier`."""
    return _deserialize_model(spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow())


def score_documents(
    docs: DataFrame, model: nbsvm.Model, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each row's `text` is high quality, without a shuffle.

    The score depends only on the full text, so identical texts get identical scores. A null or
    empty text is scored as having no n-grams. All rows and columns pass through, but an existing
    `output_col` is overwritten. Empty input gives an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_params = docs.sparkSession.sparkContext.broadcast(asdict(model))

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        model = nbsvm.Model(**broadcast_params.value)
        scores = [
            model.probabilities(extract_ngram_indicators(texts[rows]))
            for rows in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return docs.withColumn(output_col, score_texts(F.col("text").cast("string")))


def filter_by_quality_score(
    docs: DataFrame, model: nbsvm.Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    scored = score_documents(docs, model, score_col)
    return scored.where(F.col(score_col) >= threshold).select(*all_columns(docs))


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sizes, features = extract_ngram_indicators(batch["text"])
        feature_bytes = [
            row.tobytes() for row in np.split(features, np.cumsum(sizes)[:-1])
        ]
        yield batch.select(["draw", "is_good"]).append_column(
            "features", pa.array(feature_bytes)
        )


def _fit(
    batches: Iterable[pa.RecordBatch], most_indicators: int, cost: float
) -> nbsvm.Model:
    features, sizes, labels = array("i"), [], []
    for batch in batches:
        for feature_bytes, label in zip(batch["features"], batch["is_good"]):
            if (offset := len(features)) < most_indicators:
                features.frombytes(feature_bytes.as_py())
                sizes.append(len(features) - offset)
                labels.append(label.as_py())
    examples = nbsvm.Indicators(np.array(sizes, np.int64), np.asarray(features))
    return nbsvm.fit(examples, np.array(labels, bool), NUM_FEATURES, FAMILIES, cost)


def _serialize_model(model: nbsvm.Model) -> pa.Table:
    return pa.table({name: [value] for name, value in asdict(model).items()})


def _deserialize_model(table: pa.Table) -> nbsvm.Model:
    def from_arrow(scalar: pa.Scalar) -> object:
        return (
            scalar.values.to_numpy()
            if pa.types.is_list(scalar.type)
            else scalar.as_py()
        )

    return nbsvm.Model(
        **{name: from_arrow(table[name][0]) for name in table.column_names}
    )
