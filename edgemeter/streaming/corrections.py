"""Metering variants that handle duplicate and late-arriving log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from edgemeter.functions.clock import (
    BUCKET,
    MINUTE,
    format_date,
    format_hour,
    format_timestamp,
)
from edgemeter.functions.measures import zero_if_null, sum_columns
from edgemeter.schemas import MESSAGE_ID_COLUMNS, TRAFFIC_KEY
from edgemeter.sinks.live_table import LiveTable, collect_partition_values
from edgemeter.sinks.table_store import TableStore, Transaction
from edgemeter.sources.access_log import (
    FINGERPRINT_COLUMNS,
    line_fingerprint,
    get_metered_records,
)
from edgemeter.sources.brokers import Broker
from edgemeter.streaming.runner import StreamJob, make_idempotent_handler, replay_tables
from edgemeter.workspace import cached

DEDUPLICATED_TABLE = "deduplicated_traffic"
SEEN_LINES = LiveTable("seen_lines", partition_by="record_hour")
ON_TIME_TABLE = "on_time_traffic"
CORRECTIONS_TABLE = "corrections"
GRACE_SECONDS = 10 * MINUTE


def _append_by_day(txn: Transaction, table: str, df: DataFrame) -> None:
    time_columns = {
        "record_time": format_timestamp("bucket"),
        "record_date": format_date("bucket"),
    }
    partitioned_table = LiveTable(table, partition_by="record_date")
    partitioned_table.merge(txn, df.withColumns(time_columns).drop("bucket"))


def start_deduplicated_metering(
    broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    batch_interval: str | None = "1 minute",
) -> StreamJob:
    """Start a stream that deduplicates log lines across batches and appends their traffic sums.

    Duplicates can arrive arbitrarily late, so fingerprints are retained indefinitely and committed
    atomically with the sums. Identical lines share a timestamp, so a batch is checked only against
    its own hourly partitions. Duplicates within a batch are combined before the shuffle.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as lines:
            fingerprints = lines.select(*FINGERPRINT_COLUMNS, "record_hour")
            txn.declare(SEEN_LINES.name, fingerprints.schema.toDDL())
            seen_fingerprints = SEEN_LINES.read(
                txn, collect_partition_values(lines, "record_hour")
            )
            with cached(
                lines.join(seen_fingerprints, list(FINGERPRINT_COLUMNS), "anti")
            ) as new_lines:
                SEEN_LINES.merge(txn, new_lines.select(*fingerprints.columns))
                batch_sums = new_lines.groupBy("sp_channel", "node_tag", "bucket").agg(
                    count("*").alias("lines"), *sum_columns("traffic")
                )
                _append_by_day(txn, DEDUPLICATED_TABLE, batch_sums)

    metered = get_metered_records(broker.subscribe()).select(
        *line_fingerprint(),
        *("sp_channel", "node_tag", "bucket", "traffic"),
        format_hour("bucket").alias("record_hour"),
    )
    return StreamJob(
        metered,
        make_idempotent_handler(store, process_batch),
        checkpoint,
        batch_interval,
    )


def read_deduplicated_traffic(store: TableStore) -> DataFrame:
    """Return distinct line counts and traffic per channel, node and bucket across all batches."""
    return (
        store.read(DEDUPLICATED_TABLE)
        .groupBy(*TRAFFIC_KEY)
        .agg(*sum_columns("lines", "traffic"))
    )


def start_late_split(
    broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    grace_seconds: int = GRACE_SECONDS,
    batch_interval: str | None = "10 seconds",
) -> StreamJob:
    """Start a stream that atomically appends on-time sums per node and bucket, and each late record.

    A bucket closes ``grace_seconds`` after its end. Lateness is based on each record's arrival
    time rather than a watermark, so the split does not depend on batch boundaries.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        late_key = when(
            col("is_late"), struct(*MESSAGE_ID_COLUMNS, "sp_channel")
        ).alias("late")
        with cached(
            batch_df.groupBy("node_tag", "bucket", late_key).agg(
                *sum_columns("traffic")
            )
        ) as aggregated:
            on_time = aggregated.filter("late IS NULL").drop("late")
            corrections = aggregated.filter("late IS NOT NULL").select(
                "late.*", *on_time.columns
            )
            _append_by_day(txn, ON_TIME_TABLE, on_time)
            _append_by_day(txn, CORRECTIONS_TABLE, corrections)

    metered = get_metered_records(broker.subscribe()).selectExpr(
        *MESSAGE_ID_COLUMNS,
        *("sp_channel", "node_tag", "bucket", "traffic"),
        f"arrived_at > timestamp_seconds(bucket + {BUCKET + grace_seconds}) AS is_late",
    )
    return StreamJob(
        metered,
        make_idempotent_handler(store, process_batch),
        checkpoint,
        batch_interval,
    )


def read_late_split(store: TableStore) -> DataFrame:
    """Return on-time traffic, late traffic and the late record count per node and bucket."""
    snapshot = store.snapshot()
    keys = ["node_tag", "record_time"]
    on_time = snapshot.read(ON_TIME_TABLE).selectExpr(*keys, "traffic AS on_time")
    late = snapshot.read(CORRECTIONS_TABLE).selectExpr(*keys, "traffic AS late")
    return (
        on_time.unionByName(late, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            zero_if_null(F.sum("on_time")).alias("on_time_traffic"),
            zero_if_null(F.sum("late")).alias("late_traffic"),
            count("late").alias("late_records"),
        )
    )


def stream_traffic_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log and return five-minute traffic, billing duplicate lines only once."""
    store = replay_tables(spark, data_dir, start_deduplicated_metering, "access_log")
    return read_deduplicated_traffic(store)


def stream_traffic_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log and return on-time and late traffic per node and bucket."""
    return read_late_split(
        replay_tables(spark, data_dir, start_late_split, "access_log")
    )
