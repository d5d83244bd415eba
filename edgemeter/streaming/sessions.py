"""Sessionize viewer records, starting a new session after more than 30 minutes of inactivity.

Spark's ``session_window`` needs a watermark, which would drop a late record that merges two
sessions, and it sorts all of a viewer's records in one task. Instead, each batch only updates a
summary per viewer and 30-minute slot. Records in one slot always share a session, so merging these
summaries (at most 48 per viewer per day) yields the exact sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from edgemeter.functions.clock import MINUTE, format_date, floor_div, format_timestamp
from edgemeter.functions.measures import sum_columns
from edgemeter.operators.runs import number_spans
from edgemeter.sinks.live_table import LiveTable
from edgemeter.sinks.table_store import TableStore
from edgemeter.sources.access_log import get_metered_records
from edgemeter.sources.brokers import Broker
from edgemeter.streaming.runner import StreamJob, make_idempotent_handler, replay_tables

VIEWER_KEY = ("sp_channel", "remote_addr", "http_user_agent")
SESSION_GAP_SECONDS = 30 * MINUTE


def _aggregate_span(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *sum_columns("records", "requests", "traffic"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    slot = floor_div("started_at", SESSION_GAP_SECONDS).alias("slot")
    merged = _aggregate_span(spans.groupBy(*VIEWER_KEY, slot)).drop("slot")
    return merged.withColumn("record_date", format_date("started_at"))


VIEWER_SPANS = LiveTable("viewer_spans", _merge_spans, "record_date", max_layers=24)


def start_viewer_sessions(
    broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    batch_interval: str | None = "5 minutes"
) -> StreamJob:
    """Start a stream that aggregates viewer activity per 30-minute slot for :func:`read_sessions`."""
    spans = (
        get_metered_records(broker.subscribe())
        .filter("msec > 0 AND client IS NOT NULL")
        .selectExpr(
            *VIEWER_KEY,
            "floor(msec) AS started_at",
            "floor(msec) AS ended_at",
            "1L AS records",
            "bigint(is_closing) AS requests",
            "traffic",
        )
    )
    return StreamJob(
        spans,
        make_idempotent_handler(store, VIEWER_SPANS.merge),
        checkpoint,
        batch_interval,
    )


def read_sessions(store: TableStore) -> DataFrame:
    """Return all sessions as of the latest batch, including open sessions."""
    spans = store.read(VIEWER_SPANS.name)
    numbered_spans = number_spans(
        spans, VIEWER_KEY, "started_at", "ended_at", SESSION_GAP_SECONDS
    )
    sessions = _aggregate_span(numbered_spans.groupBy(*VIEWER_KEY, "run_no")).drop(
        "run_no"
    )
    return sessions.withColumns(
        {name: format_timestamp(name) for name in ("started_at", "ended_at")}
    )


def stream_viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log and return sessions per channel and viewer, with times and traffic."""
    return read_sessions(
        replay_tables(spark, data_dir, start_viewer_sessions, "access_log")
    )
