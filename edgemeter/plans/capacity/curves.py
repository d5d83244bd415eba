"""Bandwidth time series, traffic spikes and reporting gaps.

Window functions run over one row per bucket (288 per day), regardless of how many input rows a node
or channel has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    when,
)

from edgemeter.functions.clock import (
    BUCKET,
    BUCKETS_PER_DAY,
    DAY,
    MIN_VALID_EPOCH_SECONDS,
    HOUR,
    floor_to,
    format_timestamp,
    to_millis,
)
from edgemeter.functions.measures import (
    bits_per_second,
    valid_duration_or_null,
    argmax_label,
    safe_divide,
    sum_columns,
)
from edgemeter.sources.access_log import get_metered_records
from edgemeter.sources.tables import read_table
from edgemeter.sources.traffic_store import sum_traffic_by

SPIKE_FACTOR = 3
MIN_HISTORY_BUCKETS = 6
MIN_SILENT_BUCKETS = 6


def compute_bandwidth_curves(traffic_df: DataFrame) -> DataFrame:
    """Return all 288 buckets per node and active day, with the previous day's bandwidth.

    Gaps are zero-filled by exploding a sequence from each reported bucket, avoiding a calendar join.
    """
    node_window = Window.partitionBy("node_tag").orderBy("bucket")
    day_start = floor_to("bucket", DAY)
    fill_from = when(
        lag("bucket").over(node_window) >= day_start, col("bucket")
    ).otherwise(day_start)
    fill_until = least(lead("bucket").over(node_window), day_start + DAY)
    filled_df = (
        sum_traffic_by(traffic_df, "node_tag", "bucket")
        .withColumns(
            {"day": day_start, "fill_from": fill_from, "fill_until": fill_until}
        )
        .withColumn(
            "slot", expr(f"explode(sequence(fill_from, fill_until - 1, {BUCKET}))")
        )
        .selectExpr(
            "node_tag",
            "day",
            "slot AS bucket",
            "slot = bucket AS reported",
            "if(slot = bucket, traffic, 0) AS traffic",
        )
    )
    day_window = Window.partitionBy("node_tag", "day").orderBy("bucket")
    has_previous_day = (
        lag("bucket", BUCKETS_PER_DAY).over(node_window) == col("bucket") - DAY
    )
    previous_day_traffic = when(
        has_previous_day, lag("traffic", BUCKETS_PER_DAY).over(node_window)
    )
    return filled_df.select(
        "node_tag",
        format_timestamp("bucket").alias("record_time"),
        "traffic",
        "reported",
        bits_per_second("traffic").alias("bandwidth_bps"),
        F.sum("traffic").over(day_window).alias("day_traffic_so_far"),
        bits_per_second(previous_day_traffic).alias("previous_day_bps"),
    )


def compute_prorated_curves(messages_df: DataFrame) -> DataFrame:
    """Compute traffic per node and bucket, prorating each segment evenly over its duration."""
    bucket_ms = BUCKET * 1000
    segments_df = (
        get_metered_records(messages_df)
        .filter("msec > 0")
        .select(
            "node_tag",
            col("traffic").cast("double"),
            (to_millis("msec") + 1).alias("until_ms"),
            coalesce(to_millis(valid_duration_or_null("duration")), lit(1)).alias(
                "length_ms"
            ),
        )
        .withColumn("from_ms", expr("until_ms - length_ms"))
    )
    bucket_starts = sequence(
        floor_to("from_ms", bucket_ms), col("until_ms") - 1, lit(bucket_ms)
    )
    overlap_ms = (
        f"least(until_ms, start_ms + {bucket_ms}) - greatest(from_ms, start_ms)"
    )
    return (
        segments_df.withColumn("start_ms", explode(bucket_starts))
        .groupBy("node_tag", "start_ms")
        .agg(
            format_timestamp(expr("start_ms div 1000")).alias("record_time"),
            count("*").alias("pieces"),
            expr(f"sum(traffic * (({overlap_ms}) / length_ms)) AS prorated_traffic"),
        )
        .withColumn("bandwidth_bps", bits_per_second("prorated_traffic"))
        .drop("start_ms")
    )


def detect_spikes(traffic_df: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Find buckets where a channel's traffic exceeds ``factor`` times its trailing-hour median."""
    trailing_window = (
        Window.partitionBy("sp_channel").orderBy("bucket").rangeBetween(-HOUR, -BUCKET)
    )
    return (
        sum_traffic_by(traffic_df, "sp_channel", "bucket", "node_tag")
        .groupBy("sp_channel", "bucket")
        .agg(
            *sum_columns("traffic"),
            argmax_label("node_tag", "traffic").alias("top_node"),
        )
        .withColumn("history", collect_list("traffic").over(trailing_window))
        .filter(size("history") >= MIN_HISTORY_BUCKETS)
        .withColumn(
            "baseline", expr("get(sort_array(history), int((size(history) - 1) div 2))")
        )
        .filter(f"baseline > 0 AND traffic > {factor} * baseline")
        .select(
            "sp_channel",
            format_timestamp("bucket").alias("record_time"),
            "traffic",
            size("history").alias("history_buckets"),
            col("baseline").alias("baseline_traffic"),
            safe_divide("traffic", "baseline").alias("spike_ratio"),
            "top_node",
        )
    )


def detect_reporting_gaps(
    traffic_df: DataFrame, min_buckets: int = MIN_SILENT_BUCKETS
) -> DataFrame:
    """Find gaps of at least ``min_buckets`` missing buckets between a node's active buckets."""
    node_window = Window.partitionBy("node_tag").orderBy("bucket")
    return (
        sum_traffic_by(traffic_df, "node_tag", "bucket")
        .filter(col("bucket") >= MIN_VALID_EPOCH_SECONDS)
        .withColumn("resumed", lead("bucket").over(node_window))
        .select(
            "node_tag",
            format_timestamp(col("bucket") + BUCKET).alias("silent_from"),
            format_timestamp("resumed").alias("resumed_at"),
            expr(f"(resumed - bucket) div {BUCKET} - 1 AS missing_buckets"),
            col("traffic").alias("traffic_before"),
        )
        .filter(col("missing_buckets") >= min_buckets)
    )


def node_bandwidth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each node's gap-filled five-minute bandwidth curve alongside the previous day's."""
    return compute_bandwidth_curves(read_table(spark, data_dir, "traffic_store"))


def traffic_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a more accurate node bandwidth curve by prorating each segment over its duration."""
    return compute_prorated_curves(read_table(spark, data_dir, "access_log"))


def channel_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report five-minute buckets where channel traffic spikes above its trailing-hour baseline."""
    return detect_spikes(read_table(spark, data_dir, "traffic_store"))


def node_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each node's traffic records, which may indicate an outage or lost logs."""
    return detect_reporting_gaps(read_table(spark, data_dir, "traffic_store"))
