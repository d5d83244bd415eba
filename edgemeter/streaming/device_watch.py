"""Streaming device monitoring tables: latest reports, and reported versus metered usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from edgemeter.functions.clock import (
    HOUR,
    arrival_window_start,
    format_date,
    floor_to,
    format_timestamp,
)
from edgemeter.functions.measures import zero_if_null, sum_columns
from edgemeter.schemas import ARRIVAL_ORDER, BLANK_VALUES
from edgemeter.sinks.live_table import LiveTable
from edgemeter.sinks.table_store import TableStore
from edgemeter.sources.access_log import get_metered_records
from edgemeter.sources.bandwidth_feed import get_valid_events
from edgemeter.sources.brokers import Broker
from edgemeter.streaming.runner import StreamJob, make_idempotent_handler, replay_tables

INACTIVITY_TIMEOUT_MS = HOUR * 1000


def _get_latest_device_states(devices: DataFrame) -> DataFrame:
    """Return the latest row per device, identified by its monotonically increasing event count."""
    latest_state = max_by(struct(*devices.columns), "events").alias("device")
    return devices.groupBy("uuid").agg(latest_state).select("device.*")


LATEST_REPORTS = LiveTable("device_latest", _get_latest_device_states)


def start_device_latest(
    broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    batch_interval: str | None = "1 minute",
) -> StreamJob:
    """Start a stream that tracks each device's latest report by arrival, not processing, order.

    The streaming state holds one row per device, and each batch upserts the devices that changed.
    """
    report = struct(*ARRIVAL_ORDER, "sp", "location", "bandwidth")
    devices = (
        get_valid_events(broker.subscribe())
        .filter("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(F.max(report).alias("latest"), count("*").alias("events"))
        .selectExpr(
            *("uuid", "latest.sp", "latest.location", "latest.bandwidth"),
            "unix_millis(latest.arrived_at) AS last_seen_ms",
            "events",
        )
    )
    return StreamJob(
        devices,
        make_idempotent_handler(store, LATEST_REPORTS.merge),
        checkpoint,
        batch_interval,
    )


def read_device_latest(store: TableStore) -> DataFrame:
    """Return each device's latest report, flagged ``silent`` if over an hour behind the newest."""
    snapshot = store.snapshot()
    max_last_seen_ms = (
        snapshot.read(LATEST_REPORTS.name).select(F.max("last_seen_ms")).scalar()
    )
    return LATEST_REPORTS.read(snapshot).withColumn(
        "silent", max_last_seen_ms - col("last_seen_ms") > INACTIVITY_TIMEOUT_MS
    )


def _aggregate_hours(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("device_id", "hour")
        .agg(*sum_columns("records", "traffic", "events", "bandwidth"))
        .withColumn("record_date", format_date("hour"))
    )


DEVICE_HOURLY_TOTALS = LiveTable("device_hours", _aggregate_hours, "record_date")


def start_reported_vs_metered(
    log_broker: Broker,
    feed_broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    batch_interval: str | None = "5 minutes",
) -> StreamJob:
    """Start a stream that aggregates metered and reported usage per device and hour.

    Both streams are aggregated into the same row. This acts as a full outer join that buffers no
    messages and is unaffected by lag between the streams.
    """
    metered = get_metered_records(log_broker.subscribe()).select(
        "device_id",
        floor_to("bucket", HOUR).alias("hour"),
        lit(1).alias("records"),
        "traffic",
    )
    reported = get_valid_events(feed_broker.subscribe()).select(
        col("uuid").alias("device_id"),
        arrival_window_start(HOUR).alias("hour"),
        lit(1).alias("events"),
        "bandwidth",
    )
    combined = metered.unionByName(reported, allowMissingColumns=True)
    with_device_id = combined.filter(~col("device_id").isin(*BLANK_VALUES))
    return StreamJob(
        with_device_id,
        make_idempotent_handler(store, DEVICE_HOURLY_TOTALS.merge),
        checkpoint,
        batch_interval,
    )


def read_reported_vs_metered(store: TableStore) -> DataFrame:
    """Return hourly usage per device, with ``seen_in`` indicating which streams it appeared in."""
    return DEVICE_HOURLY_TOTALS.read(store.snapshot()).select(
        "device_id",
        format_timestamp("hour").alias("hour_start"),
        *(zero_if_null(name).alias(name) for name in ("records", "traffic", "events")),
        expr("bandwidth / events AS mean_bandwidth"),
        expr("""CASE WHEN events IS NULL THEN 'log_only'
                    WHEN records IS NULL THEN 'feed_only'
                    ELSE 'both' END AS seen_in"""),
    )


def stream_device_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bandwidth feed and return each device's latest report and inactivity flag."""
    return read_device_latest(
        replay_tables(spark, data_dir, start_device_latest, "bandwidth_feed")
    )


def stream_reported_vs_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and reconcile both streams per device and hour to find devices present in only one."""
    tables = ("access_log", "bandwidth_feed")
    store = replay_tables(spark, data_dir, start_reported_vs_metered, *tables)
    return read_reported_vs_metered(store)
