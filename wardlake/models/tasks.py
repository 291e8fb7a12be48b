"""Features, training and evaluation for the three prediction tasks.

Each record is encoded as feature tokens such as `age=6` and `condition=sepsis`. Records with
identical tokens are aggregated into one weighted row before fitting, so the solver's input scales
with the number of feature combinations rather than admissions. Every token and outcome in the
training data is kept, regardless of frequency. Tokens not seen in training are ignored when
scoring.
"""

from abc import ABC, abstractmethod

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.analytics.stays import (
    DISCHARGE_KEY,
    READMISSION_DAYS,
    summarize_discharges,
    stays_with_normalized_name,
)
from wardlake.models.metrics import area_under_roc
from wardlake.operators.joins import skew_join
from wardlake.schema import NORMALIZED_NAME, PLACEHOLDER_NAMES, RECORD_COLUMNS
from wardlake.sources.scratch import materialize, materialize_counted, release

_MAX_VOCAB_SIZE = 2**31 - 1
_AGE_BAND = "least(greatest(age, 0), 99) div 10"
_NIGHTS = "datediff(discharge_date, admission_date)"
_STAY_BAND = f"least(greatest({_NIGHTS}, 0) div 4, 4)"
_NIGHTS_BAND = f"if({_NIGHTS} < 0, -1, floor(4 * ln(1 + least({_NIGHTS}, 60))))"


def _tokens_sql(**features: str) -> str:
    """Build SQL for an array of `name=value` tokens, lowercased and with spaces removed."""
    token_exprs = (
        f"concat('{name}=', concat_ws('/', {parts}))"
        for name, parts in features.items()
    )
    return (
        "array("
        + ", ".join(f"lower(replace({expr}, ' '))" for expr in token_exprs)
        + ")"
    )


class Task(ABC):
    """Base class for admission-level prediction tasks.

    `examples` returns the record columns plus `tokens` (the features), `outcome` (the target),
    `scored_on` (the date the prediction is due) and `known_on` (the date the outcome is final).
    """

    name: str
    loss_name: str
    tokens: str

    @abstractmethod
    def examples(self, admissions: DataFrame) -> DataFrame:
        """Build labelled examples from a materialized table of cleaned admissions."""

    @abstractmethod
    def fit(self, examples: DataFrame) -> PipelineModel:
        """Fit a model on all of the given examples."""

    @abstractmethod
    def prediction(self) -> Column:
        """Return an expression that derives the prediction from the model's output columns."""

    @abstractmethod
    def loss(self, prediction: Column) -> Column:
        """Return the per-example loss; lower is better."""

    @abstractmethod
    def baseline(self, examples: DataFrame) -> object:
        """Compute a constant baseline prediction from the training examples."""

    def score(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Add the model's `prediction` to each example."""
        predictions = model.transform(examples)
        return predictions.select(
            *examples.columns, self.prediction().alias("prediction")
        )

    def diagnostics(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return additional metrics to report alongside the loss."""
        return {}


class BillingAmount(Task):
    """Predict the bill for a completed stay with a log-linear model, which targets the median."""

    name = "billing_amount"
    loss_name = "mean_absolute_error"
    tokens = _tokens_sql(
        condition="medical_condition",
        case="medical_condition, admission_type",
        nights=_NIGHTS_BAND,
        course=f"medical_condition, {_NIGHTS_BAND}",
        insurer="insurance_provider",
        age=_AGE_BAND,
    )

    def examples(self, admissions: DataFrame) -> DataFrame:
        return _build_examples(
            admissions, self.tokens, "billing_amount", "admission_date"
        )

    def fit(self, examples: DataFrame) -> PipelineModel:
        weighted_examples = (
            examples.where("outcome < double('inf')")
            .groupBy("tokens")
            .agg(F.avg(F.log1p("outcome")).alias("label"), F.count("*").alias("weight"))
        )
        return _fit(
            weighted_examples, 1, LinearRegression(weightCol="weight", regParam=1e-3)
        )

    def prediction(self) -> Column:
        return F.expr("expm1(least(greatest(prediction, 0), 700))")

    def loss(self, prediction: Column) -> Column:
        return F.when(
            F.expr("outcome < double('inf')"), F.abs(F.col("outcome") - prediction)
        )

    def baseline(self, examples: DataFrame) -> float:
        return examples.agg(F.percentile_approx("outcome", 0.5)).first()[0] or 0.0


class LabResult(Task):
    """Predict an admission's test result with multinomial logistic regression."""

    name = "test_result"
    loss_name = "error_rate"
    tokens = _tokens_sql(
        condition="medical_condition",
        type="admission_type",
        medication="medication",
        treatment="medical_condition, medication",
        age=_AGE_BAND,
    )

    def examples(self, admissions: DataFrame) -> DataFrame:
        return _build_examples(
            admissions, self.tokens, "test_results", "admission_date"
        )

    def fit(self, examples: DataFrame) -> PipelineModel:
        weight = F.count("*").alias("weight")
        counts, num_rows = materialize_counted(
            examples.groupBy("tokens", "outcome").agg(weight)
        )
        indexer = StringIndexer(inputCol="outcome", outputCol="label")
        indexer_model = indexer.fit(
            counts if num_rows else counts.sparkSession.sql("SELECT '' AS outcome")
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="result", labels=indexer_model.labels
        )
        weighted_examples = indexer_model.transform(counts).drop("outcome")
        model = _fit(
            weighted_examples,
            len(indexer_model.labels),
            _logistic_regression(),
            label_decoder,
        )
        release(counts)
        return model

    def prediction(self) -> Column:
        return F.col("result")

    def loss(self, prediction: Column) -> Column:
        return (F.col("outcome") != prediction).cast("double")

    def baseline(self, examples: DataFrame) -> str:
        mode_row = (
            examples.groupBy("outcome")
            .count()
            .orderBy(F.desc("count"), "outcome")
            .first()
        )
        return mode_row.outcome if mode_row else ""


class ReadmissionRisk(Task):
    """Predict the probability of 30-day readmission at discharge with logistic regression.

    Placeholder names are excluded because their apparent readmissions belong to other patients.
    """

    name = "readmission_risk"
    loss_name = "log_loss"
    tokens = _tokens_sql(
        condition="medical_condition",
        type="admission_type",
        result="test_results",
        age=_AGE_BAND,
        stay=_STAY_BAND,
        visits="least(floor(log2(discharges_so_far)), 5)",
    )

    def examples(self, admissions: DataFrame) -> DataFrame:
        stays = stays_with_normalized_name(admissions).where(
            ~F.col(NORMALIZED_NAME).isin(*PLACEHOLDER_NAMES)
        )
        labelled_stays = skew_join(
            stays, materialize(summarize_discharges(stays)), DISCHARGE_KEY
        )
        return _build_examples(
            labelled_stays,
            self.tokens,
            "readmitted",
            "discharge_date",
            READMISSION_DAYS,
        )

    def fit(self, examples: DataFrame) -> PipelineModel:
        grouped = examples.groupBy("tokens", F.expr("int(outcome) AS label"))
        return _fit(
            grouped.agg(F.count("*").alias("weight")), 2, _logistic_regression()
        )

    def prediction(self) -> Column:
        return vector_to_array(F.col("probability"))[1]

    def loss(self, prediction: Column) -> Column:
        likelihood = F.when(F.col("outcome"), prediction).otherwise(1 - prediction)
        return -F.ln(F.greatest(likelihood, F.lit(1e-12)))

    def baseline(self, examples: DataFrame) -> float:
        return examples.agg(F.expr("avg(int(outcome))")).first()[0] or 0.0

    def diagnostics(self, predictions: DataFrame) -> dict[str, float | None]:
        means = predictions.selectExpr(
            "avg(prediction) AS mean_risk", "avg(int(outcome)) AS readmitted"
        )
        return {
            "auc": area_under_roc(predictions, "prediction", "outcome"),
            **means.first().asDict(),
        }


TASKS = (BillingAmount(), LabResult(), ReadmissionRisk())


def _build_examples(
    df: DataFrame,
    tokens_expr: str,
    outcome_col: str,
    scored_on_col: str,
    label_delay_days: int = 0,
) -> DataFrame:
    return df.selectExpr(
        *RECORD_COLUMNS,
        f"{tokens_expr} AS tokens",
        f"{outcome_col} AS outcome",
        f"{scored_on_col} AS scored_on",
        f"date_add({scored_on_col}, {label_delay_days}) AS known_on",
    )


def _logistic_regression() -> LogisticRegression:
    return LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)


def _fit(
    weighted_examples: DataFrame, num_labels: int, *stages: object
) -> PipelineModel:
    """Fit a pipeline on rows of `tokens`, `label` and `weight`.

    A row with near-zero weight is added per label so the model is defined even if a label is
    missing or the input is empty. The solver runs one job per iteration, so the training data is
    rebalanced to avoid unnecessary partitions.
    """
    prior = weighted_examples.sparkSession.range(
        num_labels, numPartitions=1
    ).selectExpr("array('prior') AS tokens", "double(id) AS label", "1e-6D AS weight")
    training = materialize(prior.unionByName(weighted_examples).hint("rebalance"))
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    model = Pipeline(stages=[vectorizer, *stages]).fit(training)
    release(training)
    return model
