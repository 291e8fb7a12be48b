"""Patient segmentation by age, admission frequency and billing."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.schema import NORMALIZED_NAME
from wardlake.session import run_concurrently
from wardlake.silver.cleaning import with_normalized_name
from wardlake.sources.scratch import (
    materialize_counted,
    materialize_with_metrics,
    release,
)

_FEATURE_EXPRESSIONS = {
    "age": "average_age",
    "frequency": "ln(admissions)",
    "billing": "log1p(least(average_billing, 1e300))",
}
_INIT_MODES = ("k-means||", "random", "random")


def patient_segments(admissions: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return one row per patient with a k-means `segment` based on standardized features."""
    moments = {
        f"{name}_{moment}": F.expr(f"{moment}({expression})")
        for name, expression in _FEATURE_EXPRESSIONS.items()
        for moment in ("avg", "stddev_pop")
    }
    patients, metrics = materialize_with_metrics(
        with_normalized_name(admissions)
        .groupBy(NORMALIZED_NAME)
        .agg(
            F.count("*").alias("admissions"),
            F.avg("age").alias("average_age"),
            F.avg("billing_amount").alias("average_billing"),
        ),
        patients=F.count("*"),
        **moments,
    )
    if not metrics["patients"]:
        return patients.withColumn("segment", F.lit(0))

    def standardize(name: str) -> Column:
        mean = metrics[f"{name}_avg"]
        stddev = metrics[f"{name}_stddev_pop"]
        is_constant = stddev <= 1e-12 * abs(mean)
        return (
            F.lit(0.0)
            if is_constant
            else (F.expr(_FEATURE_EXPRESSIONS[name]) - mean) / stddev
        )

    points = patients.withColumns(
        {name: standardize(name) for name in _FEATURE_EXPRESSIONS}
    )
    centers = _fit_best_centers(points, num_segments)
    distances = [
        " + ".join(
            f"pow({name} - {coord}D, 2)"
            for name, coord in zip(_FEATURE_EXPRESSIONS, center)
        )
        for center in centers
    ]
    distance_structs = ", ".join(
        f"struct({distance}, {i})" for i, distance in enumerate(distances)
    )
    return points.selectExpr(
        *patients.columns, f"array_min(array({distance_structs})).col2 AS segment"
    )


def _fit_best_centers(points: DataFrame, num_segments: int) -> list:
    """Run k-means with several initializations and return the best model's cluster centers.

    Models are ranked by most non-empty clusters, then by lowest training cost. Duplicate points
    are aggregated into one weighted point so that initialization cannot sample them twice. If
    there are at most `num_segments` distinct points, they are returned without clustering.
    """
    weighted_points, num_points = materialize_counted(
        points.groupBy(*_FEATURE_EXPRESSIONS)
        .agg(F.count("*").alias("weight"))
        .orderBy(*_FEATURE_EXPRESSIONS)
        .select(
            array_to_vector(F.array(*_FEATURE_EXPRESSIONS)).alias("features"), "weight"
        )
    )
    if num_points <= num_segments:
        return [point.features for point in weighted_points.take(num_segments)]
    estimators = [
        KMeans(
            k=num_segments,
            initMode=mode,
            seed=seed,
            weightCol="weight",
            maxIter=100,
            tol=0.02,
        )
        for seed, mode in enumerate(_INIT_MODES)
    ]
    models = run_concurrently(
        points.sparkSession,
        *[partial(kmeans.fit, weighted_points) for kmeans in estimators],
    )
    release(weighted_points)

    def ranking_key(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    return max(models, key=ranking_key).clusterCenters()
