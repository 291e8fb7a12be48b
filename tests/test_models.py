"""Check that models outperform their baselines on holdout data without target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql_definition
from tests.records import columns, make_df, record, tuples
from wardlake.models import jobs, queries
from wardlake.models.forecast import forecast_year
from wardlake.models.metrics import area_under_roc
from wardlake.models.queries import CUTOFF
from wardlake.models.segments import patient_segments
from wardlake.models.tasks import BillingAmount, LabResult, ReadmissionRisk
from wardlake.silver.inputs import clean_admissions


@pytest.fixture(scope="module")
def admissions(sample_dir) -> pd.DataFrame:
    return run_sql_definition("named_admissions", sample_dir).to_pandas()


@pytest.fixture(scope="module")
def training(admissions) -> pd.DataFrame:
    return admissions[admissions.admission_date < CUTOFF]


def test_billing_model_beats_median_baseline(spark, sample_dir, admissions, training):
    scored = queries.predict_billing_amount(spark, sample_dir).toPandas()
    assert len(scored) == len(admissions) - len(training)
    mae = (scored.predicted_billing - scored.billing_amount).abs().mean(skipna=False)
    assert (
        mae
        < 0.5 * (training.billing_amount.median() - scored.billing_amount).abs().mean()
    )


def test_lab_result_model_beats_majority_class_baseline(spark, sample_dir, training):
    scored = queries.predict_test_result(spark, sample_dir).toPandas()
    assert set(scored.predicted_result) <= set(training.test_results)
    baseline_accuracy = (scored.test_results == training.test_results.mode()[0]).mean()
    assert (
        scored.test_results == scored.predicted_result
    ).mean() > baseline_accuracy + 0.15


def test_readmission_risk_meets_auc_threshold_and_is_calibrated(
    spark, sample_dir, admissions
):
    stays = admissions[
        (admissions.discharge_date >= admissions.admission_date)
        & ~admissions.normalized_name.isin(["", "unknown patient"])
    ]
    admission_dates = stays.groupby("normalized_name").admission_date.agg(list)
    scored = queries.predict_readmission_risk(spark, sample_dir).toPandas()
    assert len(scored) == (stays.discharge_date >= CUTOFF).sum()
    assert list(scored.readmitted) == [
        any(
            1 <= (day - discharged).days <= 30
            for day in admission_dates[name.strip(" ").lower()]
        )
        for name, discharged in zip(scored.name, scored.discharge_date)
    ]
    positives = scored.readmitted.sum()
    u_statistic = (
        scored.risk.rank()[scored.readmitted].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * (len(scored) - positives)) > 0.7
    assert scored.risk.mean() == pytest.approx(scored.readmitted.mean(), abs=0.03)


@pytest.mark.parametrize(
    ("task", "column", "other"),
    [
        (BillingAmount(), "billing_amount", 7.0),
        (LabResult(), "test_results", "Never seen"),
    ],
)
def test_holdout_labels_do_not_affect_predictions(
    spark, lake, awkward_dir, task, column, other
):
    def train_and_predict(records):
        store = jobs.ModelStore(lake, task)
        jobs.train_and_score(store, task.examples(records), CUTOFF)
        return store.predictions.read().drop(column, "outcome")

    records = clean_admissions(spark, awkward_dir)
    altered = F.when(F.col("admission_date") >= CUTOFF, other).otherwise(F.col(column))
    assert_same_rows(
        train_and_predict(records.withColumn(column, altered)),
        train_and_predict(records),
        1e-9,
    )


def test_readmission_features_ignore_future_and_ongoing_stays(spark):
    def get_first_example(*records):
        examples = ReadmissionRisk().examples(make_df(spark, "records", *records))
        return examples.orderBy("admission_date").first()

    single_stay = get_first_example(record("Ann", 1))
    readmitted = get_first_example(
        *[record("Ann", admitted) for admitted in (1, 2, 4, 9, 50)]
    )
    assert (single_stay.outcome, readmitted.outcome) == (False, True)
    assert single_stay.tokens == readmitted.tokens


def test_candidate_is_promoted_only_if_better_than_deployed_model(spark, lake):
    amounts_by_month = {1: 100.0, 2: 400.0, 3: 400.0, 4: 200.0}
    records = [
        record(
            admission_date=date(2024, month, 5),
            discharge_date=date(2024, month, 6),
            billing_amount=amount,
        )
        for month, amount in amounts_by_month.items()
    ]
    task = BillingAmount()
    examples = task.examples(make_df(spark, "records", *records))
    store = jobs.ModelStore(lake, task)
    for month in (3, 4, 4, 5):
        jobs.retrain_and_promote(store, examples, date(2024, month, 2))
    log = tuples(store.version_log.read(), "version", "promoted", "deployed_version")
    assert log == [(1, True, 1), (2, True, 2), (3, False, 2)]
    assert task.score(store.deployed(), examples).first().prediction == pytest.approx(
        200, rel=0.01
    )


def test_promotion_requires_training_and_holdout_records(spark, lake):
    task = BillingAmount()
    examples = task.examples(make_df(spark, "records", record()))
    store = jobs.ModelStore(lake, task)
    for month in (2, 3):
        jobs.retrain_and_promote(store, examples, date(2024, month, 1))
    log = tuples(
        store.version_log.read(), "training_records", "holdout_records", "promoted"
    )
    assert log == [(0, 1, False), (1, 0, False)]
    with pytest.raises(FileNotFoundError, match="no model"):
        store.deployed()


def test_lab_result_model_fits_many_classes_including_rare_class(spark, lake):
    cases = [
        (f"condition {i}", "usual", f"result {i}")
        for i in range(30)
        for _ in range(600)
    ]
    cases += [("condition 0", "special", "rare")] * 5
    records = [
        record(medical_condition=c, medication=m, test_results=r) for c, m, r in cases
    ]
    task = LabResult()
    examples = task.examples(make_df(spark, "records", *records))
    scored = task.score(jobs.train(jobs.ModelStore(lake, task), examples), examples)
    assert scored.where("prediction <> outcome").isEmpty()


def test_billing_model_fits_high_cardinality_conditions(spark, lake):
    amounts = np.random.default_rng(1).lognormal(8, 2, 2_500)
    records = [
        record(medical_condition=f"c{i}", billing_amount=x)
        for i, x in enumerate(amounts)
    ]
    task = BillingAmount()
    examples = task.examples(make_df(spark, "records", *records))
    scored = task.score(jobs.train(jobs.ModelStore(lake, task), examples), examples)
    assert scored.where("abs(prediction / outcome - 1) > 0.05").isEmpty()


def test_version_log_covers_every_model_and_month(spark, sample_dir):
    log = queries.model_retrain_and_promote(
        spark, sample_dir, date(2025, 12, 1)
    ).toPandas()
    months = [date(2025, 11, 1), date(2025, 12, 1)]
    assert log.groupby("model").holdout_month.agg(sorted).tolist() == [months] * 3
    assert log.groupby("model").version.agg(sorted).tolist() == [[1, 2]] * 3
    assert (log.promoted == ~(log.candidate_loss >= log.deployed_loss)).all()
    assert (log.holdout_records > 100).all()


def test_area_under_roc_gives_ties_half_credit(spark):
    scored = columns(
        spark, risk=[0.1, 0.4, 0.4, 0.9], outcome=[False, False, True, True]
    )
    assert area_under_roc(scored, "risk", "outcome") == 3.5 / 4
    assert area_under_roc(scored.where("outcome"), "risk", "outcome") is None


def test_forecast_beats_mean_baseline_without_leakage(
    spark, sample_dir, admissions, training
):
    forecast_df = queries.forecast_monthly_admissions(spark, sample_dir)
    scored = forecast_df.toPandas()
    assert len(scored) == 12 * training.medical_condition.nunique()
    holdout = admissions.drop(training.index)
    is_forecastable = holdout.medical_condition.isin(scored.medical_condition)
    assert scored.actual_admissions.sum() == is_forecastable.sum()
    monthly_mean = (
        scored.medical_condition.map(training.medical_condition.value_counts()) / 48
    )
    total_error = (
        (scored.forecast_admissions - scored.actual_admissions).abs().sum(skipna=False)
    )
    assert total_error < 0.7 * (monthly_mean - scored.actual_admissions).abs().sum()

    training_df = clean_admissions(spark, sample_dir).where(
        F.col("admission_date") < CUTOFF
    )
    control_df = forecast_year(training_df, CUTOFF.year)
    assert_same_rows(
        control_df.drop("actual_admissions"),
        forecast_df.drop("actual_admissions"),
        1e-9,
    )


def test_segments_are_compact_and_converged(spark, sample_dir, admissions):
    patients = queries.patient_segments(spark, sample_dir).toPandas()
    assert len(patients) == admissions.normalized_name.nunique()
    points = np.column_stack(
        [
            patients.average_age,
            np.log(patients.admissions),
            np.log1p(patients.average_billing),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[patients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == patients.segment).mean() > 0.98
    assert (
        sq_distances[np.arange(len(points)), patients.segment].sum()
        < 0.4 * (points**2).sum()
    )


@pytest.mark.parametrize(
    ("amounts", "segments"),
    [([5.0] * 3, 1), ([5.0, 5.001, 5.002, 5.003, *[9e6] * 50], 5)],
)
def test_segment_count_matches_distinct_point_count(spark, amounts, segments):
    records = [
        record(f"patient {i}", billing_amount=amount)
        for i, amount in enumerate(amounts)
    ]
    segmented_df = patient_segments(make_df(spark, "records", *records))
    assert len(set(tuples(segmented_df, "segment"))) == segments
