"""Detect incidents: consecutive five-minute buckets in which a node has a high error rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.functions.clock import (
    BUCKET,
    format_date,
    format_hour,
    format_month,
    format_timestamp,
)
from edgemeter.functions.measures import sum_columns
from edgemeter.operators.runs import number_spans
from edgemeter.sinks.live_table import LiveTable, replace_rows_by_key
from edgemeter.sinks.table_store import TableStore, Transaction
from edgemeter.sources.access_log import get_requests
from edgemeter.sources.brokers import Broker
from edgemeter.streaming.runner import StreamJob, make_idempotent_handler, replay_tables
from edgemeter.workspace import cached

MIN_REQUESTS = 5
MIN_ERROR_PERCENT = 20
BAD_BUCKETS_TABLE = "bad_buckets"
INCIDENTS_TABLE = "incidents"
_INCIDENT_SCHEMA = (
    "node_tag string, started_at string, ended_at string, requests bigint, errors bigint, "
    "worst_error_rate double, start_month string"
)


def _aggregate_buckets(rows: DataFrame) -> DataFrame:
    counts_df = rows.groupBy("node_tag", "bucket").agg(
        *sum_columns("requests", "errors")
    )
    return counts_df.withColumn("record_hour", format_hour("bucket"))


BUCKET_COUNTS = LiveTable("node_request_counts", _aggregate_buckets, "record_hour")


def _filter_bad_buckets(counts_df: DataFrame) -> DataFrame:
    is_bad = (
        f"requests >= {MIN_REQUESTS} AND errors * 100 >= requests * {MIN_ERROR_PERCENT}"
    )
    return counts_df.filter(is_bad).selectExpr(
        "*",
        "bucket AS started_at",
        f"bucket + {BUCKET} AS ended_at",
        "errors / requests AS worst_error_rate",
    )


def _merge_adjacent_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    return (
        number_spans(spans_df, keys, "started_at", "ended_at", max_gap=0)
        .groupBy(*keys, "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("requests", "errors"),
            F.max("worst_error_rate").alias("worst_error_rate"),
        )
        .drop("run_no")
    )


def _update_incidents(change: Transaction, requests_df: DataFrame) -> None:
    """Re-evaluate the affected buckets and recompute incidents for nodes whose bad buckets changed.

    A node's incidents are fully recomputed, so late data can extend, merge or retract them.
    """
    change.declare(INCIDENTS_TABLE, _INCIDENT_SCHEMA)
    with cached(_aggregate_buckets(requests_df)) as counts_df:
        hours = BUCKET_COUNTS.merge(change, counts_df)
        affected_keys_df = counts_df.select("node_tag", "bucket")
        partial_counts_df = change.read(BUCKET_COUNTS.name, hours).join(
            affected_keys_df, affected_keys_df.columns, "semi"
        )
        bad_buckets_df = _filter_bad_buckets(
            _aggregate_buckets(partial_counts_df)
        ).withColumn("record_date", format_date("bucket"))
        days = {hour[:10] for hour in hours}
        changed_df = replace_rows_by_key(
            change,
            BAD_BUCKETS_TABLE,
            "record_date",
            affected_keys_df,
            bad_buckets_df,
            days,
        )
    if changed_df is not None:
        nodes_df = changed_df.select("node_tag").distinct()
        history_df = change.read(BAD_BUCKETS_TABLE).join(nodes_df, "node_tag", "semi")
        formatted_timestamps = {
            name: format_timestamp(name) for name in ("started_at", "ended_at")
        }
        incidents_df = _merge_adjacent_spans(history_df, "node_tag").withColumns(
            formatted_timestamps | {"start_month": format_month("started_at")}
        )
        replace_rows_by_key(
            change, INCIDENTS_TABLE, "start_month", nodes_df, incidents_df
        )


def start_error_alerts(
    broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    batch_interval: str | None = "1 minute",
) -> StreamJob:
    """Start a stream that updates the incidents table after every batch."""
    requests_df = (
        get_requests(broker.subscribe())
        .filter("msec > 0")
        .selectExpr(
            "node_tag", "bucket", "1L AS requests", "bigint(is_server_error) AS errors"
        )
    )
    return StreamJob(
        requests_df,
        make_idempotent_handler(store, _update_incidents),
        checkpoint,
        batch_interval,
    )


def read_incidents(store: TableStore) -> DataFrame:
    """Read the incidents as of the latest batch."""
    return store.read(INCIDENTS_TABLE).drop("start_month")


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log stream and return one incident per node and run of high-error-rate buckets."""
    return read_incidents(
        replay_tables(spark, data_dir, start_error_alerts, "access_log")
    )
