"""Segmentation using k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, lit, stddev_pop

from tallyframe.operators.sampling import DEFAULT_SEED
from tallyframe.session import run_concurrently
from tallyframe.workspace import checkpoint

# A standard deviation this small relative to the mean is rounding error in a constant feature.
_NOISE = 1e-12
_MAX_ITERATIONS = 40
_CONVERGENCE_TOLERANCE = 0.01


def assign_segments(
    df: DataFrame,
    features: Sequence[Column],
    num_segments: int,
    output_col: str = "segment",
    *,
    num_runs: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based segment ID by running k-means on the features, which must be finite.

    Features are standardized to zero mean and unit variance so they have equal weight. K-means can
    converge to a poor local optimum, so the best of ``num_runs`` independent runs is used.
    """
    df = checkpoint(df)
    stats = df.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    if stats[0][0] is None:
        return df.withColumn(output_col, lit(None).cast("int"))
    scaled = [
        (feature - mean) / stddev if stddev > _NOISE * max(abs(mean), 1) else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    points = df.withColumn("_point", array_to_vector(array(*scaled)))

    def fit(run_index: int) -> KMeansModel:
        params = {
            "k": num_segments,
            "maxIter": _MAX_ITERATIONS,
            "tol": _CONVERGENCE_TOLERANCE,
        }
        kmeans = KMeans(
            featuresCol="_point",
            predictionCol=output_col,
            seed=seed + run_index,
            **params,
        )
        # With heavily duplicated points, each initialization step may find only one new center.
        return kmeans.setInitSteps(num_segments).fit(points)

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_segments - num_nonempty, model.summary.trainingCost

    best_model = min(
        run_concurrently(df.sparkSession, fit, range(num_runs)), key=evaluate_model
    )
    return best_model.transform(points).drop("_point")
