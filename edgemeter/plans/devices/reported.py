"""Batch aggregation of device-reported bandwidth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from edgemeter.functions.clock import arrival_date
from edgemeter.functions.measures import sum_columns
from edgemeter.sources.bandwidth_feed import TEXT_FIELDS, get_valid_events
from edgemeter.sources.tables import read_table


def compute_daily_bandwidth(feed: DataFrame) -> DataFrame:
    """Compute total and peak reported bandwidth per topic, day, device, provider and location."""
    return (
        get_valid_events(feed)
        .groupBy("topic", arrival_date(), *TEXT_FIELDS)
        .agg(
            *sum_columns("bandwidth"),
            count("*").alias("events"),
            F.max("bandwidth").alias("peak_bandwidth"),
        )
    )


def device_bandwidth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute daily reported bandwidth per device in batch, to validate the streaming totals."""
    return compute_daily_bandwidth(read_table(spark, data_dir, "bandwidth_feed"))
