"""Model evaluation metrics that cannot be computed as a simple mean."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame


def area_under_roc(
    predictions: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC, or None unless both classes are present.

    This is the probability that a positive example outranks a negative one, with ties counted as
    one half.
    """
    scores_and_labels = predictions.selectExpr(
        f"{probability_col} AS rawPrediction", f"double({label_col}) AS label"
    )
    if scores_and_labels.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(numBins=0).evaluate(scores_and_labels)
