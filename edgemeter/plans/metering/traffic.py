"""Five-minute traffic per channel and node, aggregated by micro-batch or in local time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from edgemeter.functions.clock import arrival_window_start, format_timestamp
from edgemeter.functions.measures import sum_columns
from edgemeter.functions.submit_ids import submit_id
from edgemeter.sources.access_log import get_metered_records
from edgemeter.sources.tables import read_table

BATCH_SECONDS = 10


def batch_trigger_second(batch_seconds: int = BATCH_SECONDS) -> Column:
    """Return the time of the first batch trigger after a message's arrival, in epoch seconds."""
    return (arrival_window_start(batch_seconds) + batch_seconds).alias("batch_second")


def compute_batch_partial_sums(
    messages: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute the partial sums (not running totals) each batch appends, with its submit ID."""
    return (
        get_metered_records(messages)
        .groupBy(
            batch_trigger_second(batch_seconds), "sp_channel", "node_tag", "bucket"
        )
        .agg(*sum_columns("traffic"))
        .select(
            submit_id(col("batch_second") * 1000).alias("submit_id"),
            "sp_channel",
            "node_tag",
            format_timestamp("bucket").alias("record_time"),
            "traffic",
        )
    )


def compute_traffic_in_time_zone(messages: DataFrame, zone: str) -> DataFrame:
    """Sum traffic per channel, node and local-time bucket in ``zone``.

    An hour repeats when DST ends; ``utc_buckets`` is 2 where both occurrences had traffic.
    """
    return (
        get_metered_records(messages)
        .groupBy("sp_channel", "node_tag", "bucket")
        .agg(*sum_columns("traffic"))
        .groupBy(
            "sp_channel",
            "node_tag",
            format_timestamp("bucket", zone).alias("record_time"),
        )
        .agg(*sum_columns("traffic"), count("*").cast("int").alias("utc_buckets"))
    )


def traffic_partials_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial sums each ten-second batch appends, tagged with its submit ID."""
    return compute_batch_partial_sums(read_table(spark, data_dir, "access_log"))


def traffic_local_time(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Report five-minute traffic in a local time zone, handling DST transitions."""
    return compute_traffic_in_time_zone(read_table(spark, data_dir, "access_log"), zone)
