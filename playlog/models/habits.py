"""Cluster listeners by the distribution of their plays over local hours of the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, lit

from playlog.functions.vectors import subtract_vectors, length, array_per_dimension
from playlog.operators.listening import distinct_plays
from playlog.operators.zones import with_zone
from playlog.sources.tables import read_events, read_listeners
from playlog.workspace import stage

HOURS_PER_DAY = 24
KMEANS_SEEDS = (1, 2, 3)


def _build_hourly_profiles(
    events: DataFrame, listeners: DataFrame, min_plays: int
) -> DataFrame:
    """Compute the fraction of each listener's plays in each of the 24 local hours."""
    local_hour = """hour(convert_timezone('UTC', zone,
        timestampadd(MILLISECOND, timestamp, TIMESTAMP_NTZ '1970-01-01 00:00:00')))"""
    hourly_counts = array_per_dimension("count_if(hour = {axis})", HOURS_PER_DAY)
    return (
        with_zone(distinct_plays(events), listeners, spread_by="timestamp")
        .withColumn("hour", expr(local_hour))
        .groupBy("listener_id")
        .agg(count("*").alias("plays"), hourly_counts.alias("counts"))
        .filter(col("plays") >= min_plays)
        .selectExpr(
            "listener_id",
            "plays",
            "CAST(array_position(counts, array_max(counts)) - 1 AS INT) AS peak_hour",
            "transform(counts, n -> n / plays) AS profile",
        )
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign clusters from the lowest-cost k-means run, capping k at the distinct profile count."""
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    models = (
        KMeans(
            k=num_clusters, predictionCol="cluster", seed=seed, maxIter=200, tol=1e-6
        ).fit(features_df)
        for seed in KMEANS_SEEDS
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def cluster_habits(
    events: DataFrame, listeners: DataFrame, num_clusters: int = 4, min_plays: int = 20
) -> DataFrame:
    """Cluster listeners with at least ``min_plays`` plays by their hourly profile in local time.

    ``distance`` is the distance from a listener's profile to their cluster's centroid.
    """
    profiles = stage(
        _build_hourly_profiles(events, listeners, min_plays), "hour-profiles"
    )
    clustered = _assign_clusters(profiles, num_clusters)
    centroids = clustered.groupBy("cluster").agg(
        array_per_dimension("avg(profile[{axis}])", HOURS_PER_DAY).alias("mean")
    )
    distance = length(subtract_vectors(col("profile"), col("mean")))
    # Safe to broadcast: one row of 24 values per cluster, regardless of the input size.
    return clustered.join(broadcast(centroids), "cluster").select(
        "listener_id", "plays", "peak_hour", "cluster", distance.alias("distance")
    )


def cluster_listening_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listeners into four clusters by the local hours at which they listen."""
    return cluster_habits(read_events(spark, data_dir), read_listeners(spark, data_dir))
