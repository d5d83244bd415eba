"""Estimate audience sizes from compact persisted sketches, without storing client lists."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    rint,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from edgemeter.functions.measures import sum_columns
from edgemeter.sinks.reports import save_report
from edgemeter.sources.access_log import get_metered_records
from edgemeter.sources.tables import read_table
from edgemeter.workspace import new_folder

SKETCH_BITS = 14
"""A sketch has at most 2**14 slots, for a standard error of about 0.8 percent."""


def _build_daily_sketches(messages: DataFrame, sketch_agg: Column) -> DataFrame:
    return (
        get_metered_records(messages)
        .filter("client IS NOT NULL")
        .groupBy("sp_channel", "record_date")
        .agg(count("*").alias("records"), sketch_agg.alias("clients"))
    )


def build_hll_sketches(messages: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of clients per channel and day. These support union."""
    return _build_daily_sketches(messages, hll_sketch_agg("client", SKETCH_BITS))


def build_theta_sketches(messages: DataFrame) -> DataFrame:
    """Build a Theta sketch of clients per channel and day. These support union and intersection."""
    return _build_daily_sketches(messages, theta_sketch_agg("client", SKETCH_BITS))


def unique_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients over a cube of channel and day; null marks a rolled-up column."""
    return sketches.cube("sp_channel", "record_date").agg(
        *sum_columns("records"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("clients_estimate"),
    )


def returning_clients(sketches: DataFrame) -> DataFrame:
    """Estimate each channel's clients seen on either and on both of two consecutive days."""
    channel_window = Window.partitionBy("sp_channel").orderBy("record_date")
    consecutive_days = (
        sketches.withColumn("earlier", lag("clients").over(channel_window))
        .withColumn("earlier_date", lag("record_date").over(channel_window))
        .filter("datediff(date(record_date), date(earlier_date)) = 1")
    )
    union_estimate = _estimate_distinct(theta_union("clients", "earlier", SKETCH_BITS))
    intersection_estimate = _estimate_distinct(theta_intersection("clients", "earlier"))
    return consecutive_days.select(
        "sp_channel",
        "record_date",
        union_estimate.alias("combined_estimate"),
        least(intersection_estimate, union_estimate).alias("returning_estimate"),
    )


def _estimate_distinct(sketch: Column) -> Column:
    return rint(theta_sketch_estimate(sketch)).cast("bigint")


def approx_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per channel and day, with rollups across days and channels."""
    sketches = build_hll_sketches(read_table(spark, data_dir, "access_log"))
    return unique_clients(
        save_report(sketches, new_folder(spark, "client_count_sketches"))
    )


def approx_returning_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each channel's clients return the next day."""
    sketches = build_theta_sketches(read_table(spark, data_dir, "access_log"))
    return returning_clients(
        save_report(sketches, new_folder(spark, "client_set_sketches"))
    )
