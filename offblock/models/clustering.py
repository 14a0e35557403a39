"""Cluster airports by their delay rate at different times of day."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, sqrt, when

from offblock.concurrency import run_concurrently
from offblock.functions.delay import is_delayed
from offblock.models.features import DEFAULT_SEED
from offblock.workspace import checkpoint

SHARE_COLUMNS = ("morning_share", "afternoon_share", "evening_share")
NOON, EVENING = 1200, 1800


def daily_profiles(flights: DataFrame) -> DataFrame:
    """Compute the delay rate per origin and period. Empty periods use the origin's overall rate."""
    dep_time = col("crs_dep_time")
    delayed = is_delayed().cast("int")
    periods = (
        dep_time < NOON,
        (dep_time >= NOON) & (dep_time < EVENING),
        dep_time >= EVENING,
    )
    return flights.groupBy("origin").agg(
        *(
            coalesce(avg(when(period, delayed)), avg(delayed)).alias(name)
            for name, period in zip(SHARE_COLUMNS, periods, strict=True)
        )
    )


def cluster_profiles(
    profiles: DataFrame,
    n_clusters: int = 4,
    restarts: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a k-means ``cluster_id`` and the ``center_distance`` to that cluster's centroid.

    Returns fewer than ``n_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = checkpoint(profiles)
    points = profiles.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    n_clusters = len(profiles.select(*SHARE_COLUMNS).distinct().take(n_clusters))
    if n_clusters > 1:
        assigned = _fit_best_kmeans(points, n_clusters, restarts, seed).transform(
            points
        )
    else:
        assigned = profiles.withColumn("cluster_id", lit(0))
    centroids = assigned.groupBy("cluster_id").agg(
        *(avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS)
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in SHARE_COLUMNS)
    )
    return assigned.join(centroids, "cluster_id").select(
        *profiles.columns, "cluster_id", distance.alias("center_distance")
    )


def _fit_best_kmeans(
    points: DataFrame, n_clusters: int, restarts: int, seed: int
) -> KMeansModel:
    """Run k-means to convergence with several seeds and return the best model.

    Models are ranked by fewest empty clusters, then lowest training cost. Each initialization step
    finds at least one more distant profile, so one step is used per cluster.
    """

    def fit(run_seed: int) -> tuple[int, float, KMeansModel]:
        k_means = KMeans(
            k=n_clusters, initSteps=n_clusters, maxIter=300, tol=0.0, seed=run_seed
        )
        model = k_means.setPredictionCol("cluster_id").fit(points)
        n_empty_clusters = n_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return n_empty_clusters, model.summary.trainingCost, model

    results = run_concurrently(points.sparkSession, fit, range(seed, seed + restarts))
    return min(results, key=lambda result: result[:2])[-1]
