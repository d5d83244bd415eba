"""Batch offset ranges: continuity checks, traffic metering and coverage audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from edgemeter.functions.clock import format_timestamp
from edgemeter.functions.measures import zero_if_null, sum_columns
from edgemeter.operators.offset_segments import (
    aggregate_by_segment,
    explode_range_boundaries,
)
from edgemeter.operators.runs import number_runs
from edgemeter.plans.metering.traffic import BATCH_SECONDS, batch_trigger_second
from edgemeter.schemas import MESSAGE_ID_COLUMNS, TOPIC_PARTITION_KEY
from edgemeter.sources.access_log import parse_lines
from edgemeter.sources.tables import read_table


def compute_batch_ranges(
    messages: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Return the offset range per batch and partition, and its continuity with the previous batch.

    The window sorts only one row per batch, regardless of the partition's message count.
    """
    ranges = messages.groupBy(
        *TOPIC_PARTITION_KEY, batch_trigger_second(batch_seconds)
    ).agg(
        expr("min(msg_offset) AS from_offset"),
        expr("max(msg_offset) + 1 AS until_offset"),
        expr("count(*) AS messages"),
    )
    prev_end = lag("until_offset").over(
        Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy("batch_second")
    )
    return ranges.withColumn("reached", prev_end).select(
        *TOPIC_PARTITION_KEY,
        format_timestamp("batch_second").alias("batch_time"),
        "from_offset",
        "until_offset",
        "messages",
        expr("""CASE WHEN reached IS NULL THEN 'first'
                    WHEN from_offset = reached THEN 'contiguous'
                    WHEN from_offset > reached THEN 'gap'
                    ELSE 'overlap' END AS continuity"""),
    )


def meter_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the message count, metered record count and traffic for each attempted range.

    Each metric is the partition's running total at the range's end minus the total at its start,
    so a message is processed once even if several ranges contain it.
    """
    metrics = ("messages", "metered_records", "traffic")
    lines = parse_lines(messages).selectExpr(
        *MESSAGE_ID_COLUMNS, "if(is_metered, traffic, NULL) AS traffic"
    )
    segments = aggregate_by_segment(
        lines,
        ranges,
        count("msg_offset").alias("messages"),
        count("traffic").alias("metered_records"),
        *sum_columns("traffic"),
    )
    preceding_window = (
        Window.partitionBy(*TOPIC_PARTITION_KEY)
        .orderBy("boundary")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = segments.select(
        *TOPIC_PARTITION_KEY,
        "boundary",
        *(F.sum(name).over(preceding_window).alias(name) for name in metrics),
    )
    sign = expr("if(from_offset < until_offset, -step, 0)")
    return (
        explode_range_boundaries(ranges)
        .join(running_totals, [*TOPIC_PARTITION_KEY, "boundary"], "left")
        .groupBy("attempt_id", *TOPIC_PARTITION_KEY, "from_offset", "until_offset")
        .agg(*(zero_if_null(F.sum(sign * col(name))).alias(name) for name in metrics))
        .selectExpr(
            "attempt_id",
            *TOPIC_PARTITION_KEY,
            *metrics,
            "greatest(until_offset, from_offset) - from_offset - messages AS absent_offsets",
        )
    )


def compute_coverage_runs(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Group each partition's messages into consecutive runs covered by the same number of ranges."""
    segments = aggregate_by_segment(
        messages.select(*MESSAGE_ID_COLUMNS),
        ranges,
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("msg_offset").alias("messages"),
    )
    open_range_count = F.sum("step").over(
        Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy("boundary")
    )
    coverage = segments.withColumn("times_covered", open_range_count).filter(
        "messages > 0"
    )
    return (
        number_runs(coverage, TOPIC_PARTITION_KEY, ["boundary"], "times_covered")
        .groupBy(*TOPIC_PARTITION_KEY, "run_no")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.max("times_covered").alias("times_covered"),
            *sum_columns("messages"),
        )
        .drop("run_no")
    )


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range each batch read from each partition, flagging gaps and overlaps."""
    return compute_batch_ranges(read_table(spark, data_dir, "access_log"))


def traffic_by_offset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic in each attempted range, to assess a replayed or lost commit."""
    return meter_ranges(
        read_table(spark, data_dir, "access_log"),
        read_table(spark, data_dir, "batch_ranges"),
    )


def offset_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the runs of log offsets covered by zero, one or multiple batch attempts."""
    return compute_coverage_runs(
        read_table(spark, data_dir, "access_log"),
        read_table(spark, data_dir, "batch_ranges"),
    )
