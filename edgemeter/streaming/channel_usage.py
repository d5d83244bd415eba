"""Streaming channel usage tables: daily totals, sliding-window bandwidth and quota crossings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, min_by

from edgemeter.functions.clock import (
    BUCKET,
    format_date,
    format_month,
    format_timestamp,
)
from edgemeter.functions.measures import bits_per_second, zero_if_null, sum_columns
from edgemeter.sinks.live_table import LiveTable, replace_rows_by_key
from edgemeter.sinks.table_store import TableStore, Transaction
from edgemeter.sources.access_log import get_metered_records
from edgemeter.sources.brokers import Broker
from edgemeter.streaming.runner import StreamJob, make_idempotent_handler, replay_tables
from edgemeter.workspace import cached

SLIDING_WINDOW = 3 * BUCKET
QUOTA_TIERS = (10**8, 10**9, 10**10, 10**11, 10**12)
CROSSINGS_TABLE = "quota_crossings"
_CROSSING_SCHEMA = (
    "sp_channel string, billing_month string, tier_bytes bigint, crossed_at string, "
    "traffic_so_far decimal(38,0)"
)
_CHANNEL_MONTH_KEY = ["sp_channel", "billing_month"]


def _aggregate_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sp_channel", "record_date").agg(
        *sum_columns("traffic", "records", "requests"),
        F.min("first_bucket").alias("first_bucket"),
        F.max("last_bucket").alias("last_bucket"),
    )


def _aggregate_windows(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("sp_channel", "window_start")
        .agg(*sum_columns("records", "traffic"))
        .withColumn("window_date", format_date("window_start"))
    )


def _aggregate_buckets(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("sp_channel", "bucket").agg(*sum_columns("traffic"))
    return totals.withColumn("record_date", format_date("bucket"))


def _aggregate_months(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_CHANNEL_MONTH_KEY).agg(*sum_columns("ceiling"))


DAILY_TOTALS = LiveTable(
    "channel_daily_totals", _aggregate_days, "record_date", max_layers=1
)
SLIDING_TOTALS = LiveTable("channel_windows", _aggregate_windows, "window_date")
BUCKET_TOTALS = LiveTable("channel_buckets", _aggregate_buckets, "record_date")
MONTHLY_UPPER_BOUNDS = LiveTable(
    "channel_month_ceilings", _aggregate_months, "billing_month"
)


def start_daily_totals(
    broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    batch_interval: str | None = "1 minute",
) -> StreamJob:
    """Start a stream that upserts one usage row per channel and day after every batch."""
    usage = get_metered_records(broker.subscribe()).selectExpr(
        "sp_channel",
        "record_date",
        "traffic",
        "1L AS records",
        "bigint(is_closing) AS requests",
        "bucket AS first_bucket",
        "bucket AS last_bucket",
    )
    return StreamJob(
        usage,
        make_idempotent_handler(store, DAILY_TOTALS.merge),
        checkpoint,
        batch_interval,
    )


def read_daily_totals(store: TableStore) -> DataFrame:
    """Return daily usage per channel, with the first and last buckets as timestamp strings."""
    formatted_buckets = {
        name: format_timestamp(name) for name in ("first_bucket", "last_bucket")
    }
    return store.read(DAILY_TOTALS.name).withColumns(formatted_buckets)


def start_sliding_bandwidth(
    broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    batch_interval: str | None = "5 minutes",
) -> StreamJob:
    """Start a stream that sums channel traffic over 15-minute windows sliding every 5 minutes."""

    def process_batch(txn: Transaction, metered: DataFrame) -> None:
        # Pre-aggregate by bucket to avoid exploding every record into three windows.
        bucket_totals = metered.groupBy("sp_channel", "bucket").agg(
            count("*").alias("records"), *sum_columns("traffic")
        )
        window_starts = expr(
            f"sequence(bucket - {SLIDING_WINDOW - BUCKET}, bucket, {BUCKET})"
        )
        SLIDING_TOTALS.merge(
            txn, bucket_totals.withColumn("window_start", explode(window_starts))
        )

    metered = get_metered_records(broker.subscribe()).select(
        "sp_channel", "bucket", "traffic"
    )
    return StreamJob(
        metered,
        make_idempotent_handler(store, process_batch),
        checkpoint,
        batch_interval,
    )


def read_sliding_bandwidth(store: TableStore) -> DataFrame:
    """Return each channel's traffic and mean bandwidth for every non-empty window."""
    return SLIDING_TOTALS.read(store.snapshot()).select(
        "sp_channel",
        format_timestamp("window_start").alias("window_start"),
        "records",
        "traffic",
        bits_per_second("traffic", SLIDING_WINDOW).alias("bandwidth_bps"),
    )


def quota_crossings(bucket_totals: DataFrame, tiers: Sequence[int]) -> DataFrame:
    """Return the first bucket in which each channel's month-to-date traffic reaches each tier.

    The window sorts one row per bucket, so at most 8,928 rows per channel and month.
    """
    running_total = F.sum("traffic").over(
        Window.partitionBy(*_CHANNEL_MONTH_KEY).orderBy("bucket")
    )
    return (
        bucket_totals.withColumn("billing_month", format_month("bucket"))
        .withColumn("traffic_so_far", running_total)
        .withColumn("tier_bytes", explode(lit(list(tiers)).cast("array<bigint>")))
        .filter("traffic_so_far >= tier_bytes")
        .groupBy(*_CHANNEL_MONTH_KEY, "tier_bytes")
        .agg(
            format_timestamp(F.min("bucket")).alias("crossed_at"),
            min_by("traffic_so_far", "bucket").alias("traffic_so_far"),
        )
    )


def _find_months_to_recompute(
    txn: Transaction, batch_summary: DataFrame, months: set[str], tiers: Sequence[int]
) -> DataFrame:
    """Return the batch's (channel, month) keys whose quota crossings may have changed.

    A key qualifies if the batch has a record at or before an existing crossing, or if an uncrossed
    tier is at most ``ceiling``: the month's sum of positive amounts, which bounds any running total.
    """
    existing_crossings = (
        txn.read(CROSSINGS_TABLE, months)
        .groupBy(*_CHANNEL_MONTH_KEY)
        .agg(count("*").alias("crossings"), F.max("crossed_at").alias("last_crossing"))
    )
    reachable_tier_count = sum(
        ((col("ceiling") >= tier).cast("int") for tier in set(tiers)), lit(0)
    )
    return (
        batch_summary.drop("ceiling")
        .join(MONTHLY_UPPER_BOUNDS.read(txn, months), _CHANNEL_MONTH_KEY)
        .join(existing_crossings, _CHANNEL_MONTH_KEY, "left")
        .filter(
            (reachable_tier_count > zero_if_null("crossings"))
            | expr("earliest <= last_crossing")
        )
        .select(*_CHANNEL_MONTH_KEY)
    )


def _recompute_crossings(
    txn: Transaction, stale_keys: DataFrame, months: set[str], tiers: Sequence[int]
) -> None:
    days = [day for day in txn.partitions(BUCKET_TOTALS.name) if day[:7] in months]
    partial_totals = txn.read(BUCKET_TOTALS.name, days).withColumn(
        "billing_month", format_month("bucket")
    )
    crossings = quota_crossings(
        _aggregate_buckets(partial_totals.join(stale_keys, _CHANNEL_MONTH_KEY, "semi")),
        tiers,
    )
    replace_rows_by_key(
        txn, CROSSINGS_TABLE, "billing_month", stale_keys, crossings, months
    )


def start_quota_crossings(
    broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    tiers: Sequence[int] = QUOTA_TIERS,
    batch_interval: str | None = "5 minutes",
) -> StreamJob:
    """Start a stream that tracks tier crossings, recomputing only channels that may be affected."""

    def process_batch(txn: Transaction, metered: DataFrame) -> None:
        txn.declare(CROSSINGS_TABLE, _CROSSING_SCHEMA)
        with cached(_aggregate_buckets(metered)) as bucket_totals:
            BUCKET_TOTALS.merge(txn, bucket_totals)
            totals_with_month = bucket_totals.withColumn(
                "billing_month", format_month("bucket")
            )
            batch_summary = totals_with_month.groupBy(*_CHANNEL_MONTH_KEY).agg(
                expr("sum(greatest(traffic, 0)) AS ceiling"),
                format_timestamp(F.min("bucket")).alias("earliest"),
            )
            months = MONTHLY_UPPER_BOUNDS.merge(txn, batch_summary)
            with cached(
                _find_months_to_recompute(txn, batch_summary, months, tiers)
            ) as stale_keys:
                if stale_keys.count():
                    _recompute_crossings(txn, stale_keys, months, tiers)

    metered = get_metered_records(broker.subscribe()).select(
        "sp_channel", "bucket", "traffic"
    )
    return StreamJob(
        metered,
        make_idempotent_handler(store, process_batch),
        checkpoint,
        batch_interval,
    )


def read_quota_crossings(store: TableStore) -> DataFrame:
    """Return the tiers reached per channel and month, with the time of each crossing."""
    return store.read(CROSSINGS_TABLE)


def stream_channel_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log and return daily usage per channel."""
    return read_daily_totals(
        replay_tables(spark, data_dir, start_daily_totals, "access_log")
    )


def stream_sliding_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log and return channel bandwidth per 15-minute window (5-minute slide)."""
    store = replay_tables(spark, data_dir, start_sliding_bandwidth, "access_log")
    return read_sliding_bandwidth(store)


def stream_quota_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log and return when each channel first reached each monthly usage tier."""
    return read_quota_crossings(
        replay_tables(spark, data_dir, start_quota_crossings, "access_log")
    )
