"""Named prediction and monitoring queries over a data directory."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wardlake.lake import Lake
from wardlake.models import drift, forecast, jobs, segments
from wardlake.models.tasks import TASKS, BillingAmount, LabResult, ReadmissionRisk, Task
from wardlake.schema import CATEGORY_COLUMNS, RECORD_COLUMNS
from wardlake.session import run_concurrently
from wardlake.silver.inputs import clean_admissions
from wardlake.sources.scratch import materialize

# Exclusive end date of the training period.
CUTOFF = date(2025, 1, 1)


def predict_billing_amount(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict billing amounts for admissions from `cutoff` on, training on earlier ones."""
    predictions = _predictions(spark, data_dir, BillingAmount(), cutoff)
    return predictions.selectExpr(*RECORD_COLUMNS, "prediction AS predicted_billing")


def predict_test_result(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict test results for admissions from `cutoff` on, training on earlier ones."""
    predictions = _predictions(spark, data_dir, LabResult(), cutoff)
    return predictions.selectExpr(*RECORD_COLUMNS, "prediction AS predicted_result")


def predict_readmission_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the 30-day readmission risk and actual outcome for discharges from `cutoff` on."""
    predictions = _predictions(spark, data_dir, ReadmissionRisk(), cutoff)
    return predictions.selectExpr(
        *RECORD_COLUMNS, "outcome AS readmitted", "prediction AS risk"
    )


def model_retrain_and_promote(
    spark: SparkSession, data_dir: str, since: date = CUTOFF
) -> DataFrame:
    """Backtest monthly retraining of all tasks on point-in-time data and return the version log."""
    lake = Lake.temporary(spark)
    admissions = materialize(clean_admissions(spark, data_dir))
    review_dates = jobs.get_review_dates(admissions, since) or [since]

    def backtest_task(task: Task) -> DataFrame:
        store = jobs.ModelStore(lake, task)
        examples = materialize(task.examples(admissions).drop(*RECORD_COLUMNS))
        jobs.retrain_and_promote(store, examples, *review_dates)
        return store.version_log.read()

    version_logs = run_concurrently(
        spark, *[partial(backtest_task, task) for task in TASKS]
    )
    return reduce(DataFrame.unionByName, version_logs).drop(
        "model_id", "deployed_model_id"
    )


def model_input_drift(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Measure feature drift against the training data for each month from `cutoff` on."""
    admissions = clean_admissions(spark, data_dir, "admission_date", *CATEGORY_COLUMNS)
    return drift.input_drift(admissions, cutoff, CATEGORY_COLUMNS)


def forecast_monthly_admissions(
    spark: SparkSession, data_dir: str, year: int = CUTOFF.year
) -> DataFrame:
    """Forecast monthly admissions per condition for `year` from earlier years, with actuals."""
    admissions = clean_admissions(
        spark, data_dir, "medical_condition", "admission_date"
    )
    return forecast.forecast_year(admissions, year)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by age, admission frequency and billing."""
    admissions = clean_admissions(spark, data_dir, "name", "age", "billing_amount")
    return segments.patient_segments(admissions)


def _predictions(
    spark: SparkSession, data_dir: str, task: Task, cutoff: date
) -> DataFrame:
    store = jobs.ModelStore(Lake.temporary(spark), task)
    examples = task.examples(materialize(clean_admissions(spark, data_dir)))
    jobs.train_and_score(store, examples, cutoff)
    return store.predictions.read()
