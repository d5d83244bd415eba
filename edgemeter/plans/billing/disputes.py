"""Billing dispute reports covering excluded, duplicated and late-arriving traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from edgemeter.functions.clock import (
    DAY,
    HOUR,
    arrival_date,
    floor_to,
    format_timestamp,
)
from edgemeter.functions.measures import sum_where
from edgemeter.functions.submit_ids import batch_ms
from edgemeter.schemas import MESSAGE_ID_COLUMNS, BYTES_TYPE
from edgemeter.sources.access_log import (
    line_fingerprint,
    get_metered_records,
    parse_lines,
)
from edgemeter.sources.tables import read_table
from edgemeter.sources.traffic_store import get_dated_rows

CLOSING_DELAY = HOUR


def get_billing_line_items(messages_df: DataFrame) -> DataFrame:
    """Return each metered log line with its billing bucket and billed bytes."""
    return get_metered_records(messages_df).select(
        *MESSAGE_ID_COLUMNS,
        *("sp_channel", "node_tag", format_timestamp("bucket").alias("record_time")),
        *("request_method", "host", "path"),
        expr("segment_bytes_sent AS segment_bytes"),
        expr("if(is_closing, request_length, 0) AS request_bytes"),
        "traffic",
    )


def reconcile_messages(messages_df: DataFrame) -> DataFrame:
    """Aggregate messages by arrival date, channel and first matching metering rule."""
    outcome = expr("""CASE WHEN NOT is_record THEN 'malformed'
                WHEN request_method = 'HEAD' THEN 'head'
                WHEN request_method = 'PURGE' THEN 'purge'
                WHEN segment_type = 0 THEN 'summary'
                ELSE 'metered' END AS outcome""")
    channel = expr("if(is_record, sp_channel, NULL) AS sp_channel")
    request_length = col("request_length").cast(BYTES_TYPE)
    return (
        parse_lines(messages_df)
        .groupBy(arrival_date(), channel, outcome)
        .agg(
            count("*").alias("messages"),
            sum_where("is_record", "segment_bytes_sent").alias("segment_bytes"),
            sum_where(expr("is_record AND is_closing"), request_length).alias(
                "request_bytes"
            ),
        )
    )


def compute_overbilling(messages_df: DataFrame) -> DataFrame:
    """Compute the traffic overbilled due to duplicate log lines, per channel and day."""
    day_key = ["sp_channel", "record_date"]
    return (
        get_metered_records(messages_df)
        .groupBy(*line_fingerprint(), *day_key, "traffic")
        .agg(count("*").alias("copies"))
        .groupBy(*day_key)
        .agg(
            expr("sum(copies) AS metered_lines"),
            expr("count(*) AS distinct_lines"),
            expr("sum(traffic * copies) AS billed_traffic"),
            expr("sum(traffic * (copies - 1)) AS overbilled_traffic"),
            expr("max(copies) AS most_copies"),
        )
    )


def find_restatements(
    traffic_df: DataFrame, closing_delay: int = CLOSING_DELAY
) -> DataFrame:
    """Find daily channel totals with rows arriving over ``closing_delay`` seconds after day end."""
    cutoff_ms = (floor_to("bucket", DAY) + (DAY + closing_delay)) * 1000
    return (
        get_dated_rows(traffic_df)
        .withColumn("batch_ms", batch_ms("submit_id"))
        .withColumn("is_late", col("batch_ms") > cutoff_ms)
        .groupBy("sp_channel", "record_date")
        .agg(
            sum_where(~col("is_late"), "traffic").alias("traffic_at_close"),
            sum_where("is_late", "traffic").alias("late_traffic"),
            count_if("is_late").alias("late_rows"),
            F.sum("traffic").alias("final_traffic"),
            F.max("batch_ms").alias("settled_ms"),
        )
        .filter("late_rows > 0")
    )


def metered_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every metered line with its bucket and bytes, as an itemised bill for disputes."""
    return get_billing_line_items(read_table(spark, data_dir, "access_log"))


def metering_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-channel totals for billed messages and for those excluded by each rule."""
    return reconcile_messages(read_table(spark, data_dir, "access_log"))


def resent_line_overbilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each channel is overbilled due to duplicate log lines."""
    return compute_overbilling(read_table(spark, data_dir, "access_log"))


def late_traffic_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily channel totals that changed after the billing cutoff."""
    return find_restatements(read_table(spark, data_dir, "traffic_store"))
