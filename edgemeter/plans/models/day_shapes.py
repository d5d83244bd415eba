"""Cluster channels by daily traffic profile, so those with different peak hours can share nodes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, lit

from edgemeter.functions.clock import DAY, MIN_VALID_EPOCH_SECONDS, HOUR
from edgemeter.functions.measures import argmax_label, sum_columns
from edgemeter.sinks.reports import save_report
from edgemeter.sources.tables import read_table
from edgemeter.sources.traffic_store import get_dated_rows
from edgemeter.workspace import materialize, new_folder

NUM_CLUSTERS = 4
MIN_BUCKETS = 24

_HOURS = range(24)
_MAX_STARTS = 10
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.7


def build_day_profiles(stored_traffic: DataFrame) -> DataFrame:
    """Compute each channel's ``peak_hour`` and ``profile`` (24 traffic shares by hour of day)."""
    shares_sql = "transform(sequence(0, 23), h -> double(coalesce(by_hour[h], 0)) / double(traffic))"
    return (
        get_dated_rows(stored_traffic)
        .filter(f"traffic > 0 AND bucket >= {MIN_VALID_EPOCH_SECONDS}")
        .groupBy("sp_channel", expr(f"int(bucket % {DAY} div {HOUR}) AS hour"))
        .agg(*sum_columns("traffic"), count_distinct("bucket").alias("buckets"))
        .groupBy("sp_channel")
        .agg(
            *sum_columns("traffic", "buckets"),
            argmax_label("hour", "traffic").alias("peak_hour"),
            expr("map_from_entries(collect_list(struct(hour, traffic))) AS by_hour"),
        )
        .filter(col("buckets") >= MIN_BUCKETS)
        .selectExpr("sp_channel", "peak_hour", f"{shares_sql} AS profile")
    )


def assign_clusters(profiles: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add ``cluster_no`` using k-means, retrying with new seeds if unexplained variance is high."""
    variance_sql = " + ".join(f"var_pop(profile[{hour}])" for hour in _HOURS)
    total_sum_of_squares, num_distinct_profiles = profiles.selectExpr(
        f"({variance_sql}) * count(*)", "count(DISTINCT hash(profile))"
    ).first()
    # Spark's k-means fails if initialization finds fewer than k distinct points.
    k = min(num_clusters, num_distinct_profiles)
    if k < 2:
        return profiles.withColumn("cluster_no", lit(0))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    models = []
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(
            k=k, initSteps=k, seed=seed, maxIter=200, predictionCol="cluster_no"
        )
        models.append(kmeans.fit(points))
        if (
            models[-1].summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE_RATIO * total_sum_of_squares
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def cluster_channels(
    stored_traffic: DataFrame, output_dir: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each channel's cluster and centroid distance, saving centroids to ``output_dir``."""
    assignments = assign_clusters(
        materialize(build_day_profiles(stored_traffic)), num_clusters
    )
    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = assignments.groupBy("cluster_no").agg(
        count("*").alias("channels"), expr(f"array({centroid_sql}) AS mean_profile")
    )
    squared_diffs_sql = (
        "zip_with(profile, mean_profile, (share, mean) -> pow(share - mean, 2))"
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of input size.
    return assignments.join(
        broadcast(save_report(centroids, output_dir)), "cluster_no"
    ).selectExpr(
        *("sp_channel", "peak_hour", "cluster_no"),
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )


def channel_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into at most four clusters by their hour-of-day traffic profile."""
    stored_traffic = read_table(spark, data_dir, "traffic_store")
    return cluster_channels(stored_traffic, new_folder(spark, "mean_profiles"))
