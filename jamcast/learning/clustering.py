"""Cluster monitors by their daily congestion profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.scoring import array_sum
from jamcast.operators.profiles import HOURS_PER_DAY
from jamcast.parallel import repartition_for_cpu
from jamcast.sources.folders import checkpoint_dataframe


def _with_cluster_id(points: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    # Spark's k-means fails on fewer than two distinct points.
    if not points.agg(F.min("profile") < F.max("profile")).first()[0]:
        return points.withColumn("cluster_id", F.lit(0))
    vectors = points.withColumn("features", array_to_vector("profile"))
    return (
        KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster_id")
        .fit(vectors)
        .transform(vectors)
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 6, seed: int = 11
) -> DataFrame:
    """Add each monitor's k-means ``cluster_id`` and the squared ``distance`` from its profile to the centroid."""
    # Initial centroids are sampled by row position, so fix the partitioning and order for reproducible results.
    points = checkpoint_dataframe(
        repartition_for_cpu(profiles, "monitor_id").sortWithinPartitions("monitor_id")
    )
    assignments = _with_cluster_id(points, n_clusters, seed)
    centroid = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))}) AS mean"
    )
    centroids = assignments.groupBy("cluster_id").agg(centroid)
    squared_distance = array_sum(
        F.zip_with("profile", "mean", lambda x, mean: (x - mean) * (x - mean))
    )
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "monitor_id", "profile", "cluster_id", squared_distance.alias("distance")
    )
