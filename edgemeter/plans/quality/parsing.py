"""Parse messages into typed records and report a rejection reason for invalid ones."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    struct,
    when,
)

from edgemeter.functions.clock import MINUTE, arrival_window_start, format_timestamp
from edgemeter.plans.metering.traffic import BATCH_SECONDS
from edgemeter.schemas import MESSAGE_ID_COLUMNS, ARRIVAL_ORDER
from edgemeter.sinks.reports import save_report
from edgemeter.sources import access_log, bandwidth_feed
from edgemeter.sources.tables import read_table
from edgemeter.workspace import new_folder

logger = logging.getLogger(__name__)

RECORDS_VIEW = "log_records"


def register_records_view(
    messages: DataFrame, view_name: str = RECORDS_VIEW
) -> DataFrame:
    """Register the typed records of a batch or stream as a temporary view and return them."""
    typed_records = access_log.get_typed_records(messages)
    typed_records.createOrReplaceTempView(view_name)
    return typed_records


def quarantine(messages: DataFrame, output_dir: str) -> DataFrame:
    """Save rejected messages with their rejection reason, along with the count per reason.

    Writes to the ``messages`` and ``reasons`` subdirectories of ``output_dir``.
    """
    rejected = access_log.get_rejected_messages(
        messages.select(*MESSAGE_ID_COLUMNS, "payload")
    )
    reason_counts = Observation()
    with_reasons = access_log.explain_rejects(rejected.hint("rebalance")).observe(
        reason_counts,
        *(
            expr(f"count_if(reason = '{name}') AS {name}")
            for name in access_log.REJECT_REASONS
        ),
    )
    quarantined = save_report(with_reasons, f"{output_dir}/messages")
    counts_map = create_map(
        *(lit(value) for pair in reason_counts.get.items() for value in pair)
    )
    reasons = explode(counts_map.cast("map<string, bigint>")).alias(
        "reason", "messages"
    )
    save_report(
        messages.sparkSession.range(0, 1, 1, 1).select(reasons), f"{output_dir}/reasons"
    )
    logger.info("Quarantined log messages by reason: %s", reason_counts.get)
    return quarantined


def validate_reports(messages: DataFrame) -> DataFrame:
    """Return each bandwidth report's verdict, with its fields populated only if it is ``ok``."""
    decoded = bandwidth_feed.decode_reports(messages)
    return decoded.withColumn("verdict", bandwidth_feed.verdict()).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "verdict",
        *(
            f"if(verdict = 'ok', {field}, NULL) AS {field}"
            for field in bandwidth_feed.REPORT_FIELDS
        ),
    )


def find_blocked_batches(
    log_messages: DataFrame, feed_messages: DataFrame
) -> DataFrame:
    """Find batches in either stream that would fail strict parsing, with their first fatal message."""
    lines = access_log.parse_lines(log_messages)
    reports = bandwidth_feed.decode_reports(feed_messages)
    return _blocked(
        lines, access_log.is_fatal(), "access_log", BATCH_SECONDS
    ).unionByName(
        _blocked(reports, bandwidth_feed.verdict() != "ok", "bandwidth_feed", MINUTE)
    )


def _blocked(
    parsed: DataFrame, is_fatal: Column, source_table: str, batch_seconds: int
) -> DataFrame:
    return (
        parsed.withColumn("fatal", when(is_fatal, struct(*ARRIVAL_ORDER)))
        .groupBy("topic", arrival_window_start(batch_seconds).alias("batch_start"))
        .agg(
            count("*").alias("messages"),
            count("fatal").alias("fatal_messages"),
            F.min("fatal").alias("first"),
        )
        .filter("fatal_messages > 0")
        .select(
            lit(source_table).alias("source_table"),
            "topic",
            format_timestamp("batch_start").alias("batch_start"),
            "messages",
            "fatal_messages",
            col("first.partition_num").alias("first_partition"),
            col("first.msg_offset").alias("first_offset"),
        )
    )


def log_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the access log's 39 fields into typed columns and register the ``log_records`` view."""
    return register_records_view(read_table(spark, data_dir, "access_log"))


def log_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid access-log messages with a reason so they can be repaired and resent."""
    return quarantine(
        read_table(spark, data_dir, "access_log"), new_folder(spark, "quarantine")
    )


def bandwidth_events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON bandwidth reports into typed columns and flag invalid reports."""
    return validate_reports(read_table(spark, data_dir, "bandwidth_feed"))


def strict_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the batches that would fail strict parsing and the message that blocks each one."""
    return find_blocked_batches(
        read_table(spark, data_dir, "access_log"),
        read_table(spark, data_dir, "bandwidth_feed"),
    )
