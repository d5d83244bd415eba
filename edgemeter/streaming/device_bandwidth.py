"""Publish device bandwidth reports as JSON and aggregate the stream into JSON Lines output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, to_json, when

from edgemeter.errors import MalformedBatchError
from edgemeter.functions.clock import (
    MINUTE,
    arrival_window_start,
    format_date,
    format_timestamp,
)
from edgemeter.functions.measures import sum_columns
from edgemeter.operators.ledger import describe_rows
from edgemeter.schemas import MESSAGE_ID_COLUMNS
from edgemeter.sinks.live_table import LiveTable
from edgemeter.sinks.table_store import TableStore, Transaction
from edgemeter.sources.bandwidth_feed import (
    REPORT_FIELDS,
    TEXT_FIELDS,
    decode_reports,
    encode_readings,
    verdict,
)
from edgemeter.sources.brokers import Broker, FolderBroker
from edgemeter.sources.tables import read_table
from edgemeter.streaming.runner import StreamJob, make_idempotent_handler, replay_tables
from edgemeter.workspace import cached, new_folder

BANDWIDTH_TOPIC = "device_bandwidth"
SUMS_TABLE = "bandwidth_sums"
QUARANTINE_TABLE = "quarantine"

_SUMS = LiveTable(SUMS_TABLE, partition_by="arrival_date", file_format="json")
_QUARANTINE = LiveTable(QUARANTINE_TABLE, partition_by="arrival_date")
_OUTPUT_FIELDS = ("batch_minute", *REPORT_FIELDS, "events")


def publish_readings(
    readings: DataFrame, broker: Broker, topic: str = BANDWIDTH_TOPIC
) -> None:
    """Publish each device reading to ``topic`` as a JSON message with no key."""
    broker.publish(encode_readings(readings, topic))


def _aggregate_reports(messages: DataFrame) -> DataFrame:
    """Aggregate a batch in one pass: a row per group of valid events, and a row per ``reject``."""
    reject = when(
        col("verdict") != "ok", struct(*MESSAGE_ID_COLUMNS, "verdict", "payload")
    )
    return (
        decode_reports(messages)
        .withColumn("verdict", verdict())
        .groupBy(
            arrival_window_start(MINUTE).alias("minute"),
            *TEXT_FIELDS,
            reject.alias("reject"),
        )
        .agg(*sum_columns("bandwidth"), count("*").alias("events"))
        .withColumns(
            {
                "batch_minute": format_timestamp("minute"),
                "arrival_date": format_date("minute"),
            }
        )
    )


def start_bandwidth_sums(
    broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    topic: str = BANDWIDTH_TOPIC,
    batch_interval: str | None = "60 seconds",
    strict: bool = False,
    echo_lines: int = 0,
) -> StreamJob:
    """Start a stream that appends per-batch sums to ``store`` as JSON Lines, omitting null fields.

    Invalid messages are quarantined in the same commit; with ``strict`` they fail the batch
    instead. Up to ``echo_lines`` output lines per batch are also printed for monitoring.
    """

    def process_batch(txn: Transaction, messages: DataFrame) -> None:
        with cached(_aggregate_reports(messages)) as aggregated:
            rejects = aggregated.filter("reject IS NOT NULL").select(
                "arrival_date", "reject.*"
            )
            if strict and (examples := describe_rows(rejects.drop("payload"))):
                raise MalformedBatchError(f"Unusable bandwidth reports at {examples}")
            batch_sums = aggregated.filter("reject IS NULL").select(
                *_OUTPUT_FIELDS, "arrival_date"
            )
            _SUMS.merge(txn, batch_sums)
            _QUARANTINE.merge(txn, rejects)
            if echo_lines:
                lines = batch_sums.select(to_json(struct(*_OUTPUT_FIELDS)))
                for (line,) in lines.take(echo_lines):
                    print(line, flush=True)

    return StreamJob(
        broker.subscribe(topic),
        make_idempotent_handler(store, process_batch),
        checkpoint,
        batch_interval,
    )


def read_device_totals(store: TableStore) -> DataFrame:
    """Return total bandwidth and event counts per device, provider and location."""
    return (
        store.read(SUMS_TABLE)
        .groupBy(*TEXT_FIELDS)
        .agg(*sum_columns("bandwidth", "events"))
    )


def device_bandwidth_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bandwidth feed and sum bandwidth per minute, device, provider and location."""
    store = replay_tables(spark, data_dir, start_bandwidth_sums, "bandwidth_feed")
    minute_totals = (
        store.read(SUMS_TABLE)
        .groupBy("batch_minute", *TEXT_FIELDS)
        .agg(*sum_columns("bandwidth"))
    )
    return minute_totals.select("batch_minute", *REPORT_FIELDS)


def bandwidth_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the device readings as JSON messages, then read them back and decode them."""
    broker = FolderBroker(spark, new_folder(spark, "published"))
    publish_readings(read_table(spark, data_dir, "device_readings"), broker)
    return decode_reports(broker.retained()).select("topic", "payload", *REPORT_FIELDS)
