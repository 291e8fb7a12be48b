"""Model training, persistence, scoring and promotion."""

import logging
from datetime import date, timedelta
from functools import partial
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardlake.lake import Lake
from wardlake.models.tasks import Task
from wardlake.session import run_concurrently
from wardlake.sources.scratch import compute_metrics

log = logging.getLogger(__name__)


class ModelStore:
    """Storage for one task's models, latest predictions and version log."""

    def __init__(self, lake: Lake, task: Task):
        self.task = task
        self._folder = lake.root / "models" / task.name
        self._loaded: dict[str, PipelineModel] = {}
        self.predictions = lake.mart(f"{task.name}_predictions")
        self.version_log = lake.mart(f"{task.name}_version_log")

    def save(self, model: PipelineModel) -> str:
        """Save a model and return its new ID. Deploying it requires a version log entry."""
        model_id = uuid4().hex
        model.save(str(self._folder / model_id))
        return model_id

    def load(self, model_id: str) -> PipelineModel:
        """Load and cache the model with the given ID.

        Always score with a loaded model. A freshly fitted one references the session through its
        training summary, so Spark cannot serialize it for executors once observations are used.
        """
        if model_id not in self._loaded:
            self._loaded[model_id] = PipelineModel.load(str(self._folder / model_id))
        return self._loaded[model_id]

    def last_review(self) -> Row | None:
        """Return the latest version log entry, or None if there is none."""
        if not self.version_log.exists():
            return None
        return self.version_log.read().orderBy(F.desc("version")).first()

    def deployed(self) -> PipelineModel:
        """Load the currently deployed model."""
        latest = self.last_review()
        if latest is None or latest.deployed_model_id is None:
            raise FileNotFoundError(f"no model has been promoted under {self._folder}")
        return self.load(latest.deployed_model_id)


def score(
    store: ModelStore,
    model: PipelineModel,
    examples: DataFrame,
    baseline: object = None,
) -> dict:
    """Score `examples` and overwrite the task's `predictions` table.

    Returns the row count, mean loss and task-specific diagnostics, plus the mean loss of a
    constant `baseline` prediction if one is given.
    """
    task = store.task
    losses = {"loss": F.avg(task.loss(F.col("prediction")))}
    if baseline is not None:
        losses["baseline_loss"] = F.avg(task.loss(F.lit(baseline)))
    predictions = store.predictions.overwrite(
        task.score(model, examples).drop("tokens")
    )
    metrics = compute_metrics(
        predictions, scored=F.count("*"), **losses
    ) | task.diagnostics(predictions)
    log.info("%s, by %s: %s", task.name, task.loss_name, metrics)
    return metrics


def train(store: ModelStore, examples: DataFrame) -> PipelineModel:
    """Fit a model on all `examples`, save it, and return the reloaded copy."""
    return store.load(store.save(store.task.fit(examples)))


def train_and_score(store: ModelStore, examples: DataFrame, cutoff: date) -> dict:
    """Train on outcomes known before `cutoff`, then score the examples due on or after it.

    The model is saved and reloaded before scoring.
    """
    task = store.task
    training = examples.where(F.col("known_on") < cutoff)
    model, baseline = run_concurrently(
        examples.sparkSession,
        lambda: train(store, training),
        lambda: task.baseline(training),
    )
    return score(store, model, examples.where(F.col("scored_on") >= cutoff), baseline)


def get_review_dates(admissions: DataFrame, since: date) -> list[date]:
    """Return the first day after each month with admissions, keeping dates on or after `since`."""
    review_date = F.add_months(F.trunc("admission_date", "month"), 1)
    review_dates = (
        admissions.where(review_date.between(since, date.max))
        .select(review_date)
        .distinct()
    )
    return sorted(row[0] for row in review_dates.collect())


def retrain_and_promote(
    store: ModelStore, examples: DataFrame, *review_dates: date
) -> None:
    """Train a candidate for each review date and promote it if it beats the deployed model.

    Both are evaluated on a holdout set of outcomes that became known in the last full month before
    the review date; the candidate is trained only on earlier outcomes. Promotion requires non-empty
    training and holdout sets, even if no model is deployed yet. Deployment is a single append to
    the version log, so each review is atomic. Months up to the latest logged holdout month are
    skipped. Candidates are independent and are trained concurrently.
    """
    task, latest = store.task, store.last_review()
    months = {
        (day.replace(day=1) - timedelta(days=1)).replace(day=1) for day in review_dates
    }
    months = sorted(
        month for month in months if latest is None or month > latest.holdout_month
    )

    def train_candidate(month: date) -> tuple[str, int]:
        training = examples.where(F.col("known_on") < month)
        model_id = store.save(task.fit(training))
        store.load(model_id)
        return model_id, training.count()

    candidates = run_concurrently(
        examples.sparkSession, *[partial(train_candidate, month) for month in months]
    )
    for month, (model_id, training_count) in zip(months, candidates):
        _evaluate_candidate(store, examples, month, model_id, training_count)


def _evaluate_candidate(
    store: ModelStore,
    examples: DataFrame,
    month: date,
    model_id: str,
    training_count: int,
) -> None:
    """Evaluate a candidate on the holdout `month` and append the decision to the version log."""
    spark = examples.sparkSession
    task = store.task
    latest = store.last_review()
    deployment = (
        (latest.deployed_version, latest.deployed_model_id) if latest else (None, None)
    )
    deployed = store.load(deployment[1]) if deployment[1] else None
    holdout = examples.where(F.col("known_on").between(month, F.last_day(F.lit(month))))
    holdout_count, loss, deployed_loss = _compute_holdout_losses(
        task, holdout, store.load(model_id), deployed
    )
    version = latest.version + 1 if latest else 1
    promoted = (
        training_count > 0
        and loss is not None
        and (deployed is None or loss < deployed_loss)
    )
    deployed_version, deployed_model_id = (
        (version, model_id) if promoted else deployment
    )
    entry = {
        "model": F.lit(task.name),
        "version": F.lit(version),
        "holdout_month": F.lit(month),
        "training_records": F.lit(training_count).cast("bigint"),
        "holdout_records": F.lit(holdout_count).cast("bigint"),
        "metric": F.lit(task.loss_name),
        "candidate_loss": F.lit(loss).cast("double"),
        "deployed_loss": F.lit(deployed_loss).cast("double"),
        "promoted": F.lit(promoted),
        "deployed_version": F.lit(deployed_version).cast("int"),
        "model_id": F.lit(model_id),
        "deployed_model_id": F.lit(deployed_model_id).cast("string"),
    }
    store.version_log.append(
        spark.range(1, numPartitions=1).withColumns(entry).drop("id")
    )
    log.info(
        "%s version %d: loss %s against %s", task.name, version, loss, deployed_loss
    )


def _compute_holdout_losses(
    task: Task, holdout: DataFrame, *models: PipelineModel | None
) -> Row:
    """Compute the holdout row count and each model's mean loss in a single scan."""
    mean_losses = []
    for i, model in enumerate(models):
        if model is None:
            mean_losses.append(F.lit(None))
        else:
            loss = task.loss(F.col("prediction")).alias(f"loss_{i}")
            holdout = task.score(model, holdout).select(*holdout.columns, loss)
            mean_losses.append(F.avg(f"loss_{i}"))
    return holdout.agg(F.count("*"), *mean_losses).first()
