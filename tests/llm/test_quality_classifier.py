"""Test the SVM solver against a grid search, and the classifier on held-out documents."""

import zlib
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    collect_sorted_rows,
)
from tests.records import columns, tuples
from wardlake.llm import nbsvm
from wardlake.llm import quality_classifier as classifier
from wardlake.llm.ngram_features import extract_ngram_indicators
from wardlake.llm.queries import quality_scores

QUALITY_LABELS = [int(doc_id % 5 > 0) for doc_id in range(200)]
TEXTS = [
    (
        generate_prose(Random(i), 20 + i)
        if is_good
        else generate_low_quality_text(Random(i), 20 + i, i)
    )
    for i, is_good in enumerate(QUALITY_LABELS)
]


@pytest.fixture(scope="module")
def labels(spark):
    return columns(spark, doc_id=range(len(QUALITY_LABELS)), quality=QUALITY_LABELS)


@pytest.fixture(scope="module")
def model(spark, labels) -> nbsvm.Model:
    return classifier.train_classifier(make_documents_df(spark, TEXTS), labels)


def test_log_count_ratios_compare_feature_frequencies_between_classes():
    examples = nbsvm.Indicators(np.array([2, 1, 1]), np.array([0, 1, 0, 1]))
    ratios = nbsvm.log_count_ratios(examples, np.array([True, True, False]), 3)
    assert ratios == pytest.approx(np.log([(3 / 5) / (1 / 3), (2 / 5) / (2 / 3), 1]))


def test_solver_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 2)).astype(np.float32)
    labels = points @ [1, -2] + rng.normal(size=40) > 0.5
    examples = nbsvm.Indicators(np.full(40, 2), np.tile([0, 1], 40))
    weights, bias = nbsvm.dual_coordinate_descent(
        examples, points.ravel(), labels, 2, cost=0.3
    )

    def objective(hyperplanes: np.ndarray) -> np.ndarray:
        margins = np.where(labels, 1, -1) * (
            hyperplanes[:, :2] @ points.T + hyperplanes[:, 2:]
        )
        return (hyperplanes**2).sum(axis=1) / 2 + 0.3 * np.maximum(
            1 - margins, 0
        ).sum(axis=1)

    grid = np.array(list(product(np.linspace(-2, 2, 61), repeat=3)))
    assert objective(np.array([[*weights, bias]]))[0] <= 1.01 * objective(grid).min()


def test_fit_sigmoid_recovers_true_parameters():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * margins))
    assert nbsvm.fit_sigmoid(margins, labels) == pytest.approx((3, -1), abs=0.15)


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = ["a b", None, "b", "", "b b c d e", "e"]
    batched = extract_ngram_indicators(pa.array(texts))
    per_text_features = [
        extract_ngram_indicators(pa.array([text], pa.string())).features
        for text in texts
    ]
    assert batched.sizes.tolist() == [len(features) for features in per_text_features]
    assert batched.features.tolist() == np.concatenate(per_text_features).tolist()


def test_held_out_recall_exceeds_ninety_percent_per_class(spark, sample_dir):
    scores_pdf = quality_scores(spark, sample_dir).toPandas()
    assert (
        len(scores_pdf) == pq.read_metadata(f"{sample_dir}/documents.parquet").num_rows
    )
    assert scores_pdf.score.between(0, 1).all()
    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9


def test_texts_sharing_an_id_count_as_one_training_example(spark):
    docs_df = make_documents_df(spark, TEXTS[:30], ids=[1] * 30)
    model = classifier.train_classifier(
        docs_df, columns(spark, doc_id=[1], quality=[1])
    )
    assert model.probabilities(
        extract_ngram_indicators(pa.array(["any"]))
    ) == pytest.approx([2 / 3])


def test_document_with_null_id_is_not_held_out(spark):
    assert tuples(
        make_documents_df(spark, ["no id"], ids=[None]), classifier.is_held_out()
    ) == [(False,)]


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(len(TEXTS))
    ]
    results = []
    for name, quality in {
        "true": QUALITY_LABELS,
        "flipped": np.array(QUALITY_LABELS) ^ held_out_mask,
    }.items():
        (data_dir := tmp_path / name).mkdir()
        pq.write_table(make_document_table(TEXTS), data_dir / "documents.parquet")
        labels = pa.table({"doc_id": range(len(TEXTS)), "quality": quality})
        pq.write_table(labels, data_dir / "labels.parquet")
        results.append(tuples(quality_scores(spark, str(data_dir))))
    assert results[0] == results[1]
    assert [row[1] for row in results[0]] == held_out_mask


def test_duplicates_invalid_labels_and_partitioning_do_not_change_model(
    spark, labels, model, tmp_path
):
    docs_df = make_documents_df(spark, TEXTS)
    invalid_labels_df = columns(
        spark, doc_id=[0, 1, 2, None, 999], quality=[1, None, 7, 0, 0]
    )
    retrained_model = classifier.train_classifier(
        docs_df.union(docs_df).repartition(5), labels.union(invalid_labels_df)
    )
    classifier.save_classifier(spark, retrained_model, str(tmp_path / "model"))
    loaded_model = classifier.load_classifier(spark, str(tmp_path / "model"))
    np.testing.assert_equal(vars(loaded_model), vars(model))


def test_training_sample_respects_size_limits(spark, labels):
    for limit_kwargs in ({"most_examples": 1}, {"most_indicators": 1}):
        model = classifier.train_classifier(
            make_documents_df(spark, TEXTS), labels, **limit_kwargs
        )
        assert (model.slope, abs(model.intercept)) == (0, pytest.approx(np.log(2)))


def test_handles_long_texts_blank_texts_and_null_ids(spark, model):
    rng = Random(5)
    texts = [
        generate_prose(rng, 200_000),
        generate_low_quality_text(rng, 200_000, 1),
        *[generate_prose(rng, 30)] * 2,
    ]
    docs_df = make_documents_df(spark, texts, ids=[0, 1, None, None])
    filtered_df = classifier.filter_by_quality_score(docs_df, model)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.where("doc_id IS DISTINCT FROM 1")
    )
    blank_scores_df = classifier.score_documents(
        make_documents_df(spark, [None, "", " "]), model
    )
    ((score,),) = set(tuples(blank_scores_df, "score"))
    assert 0 <= score <= 1
