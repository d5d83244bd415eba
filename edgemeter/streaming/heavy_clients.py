"""Heavy-hitter detection: track the clients with the most requests in a fixed-size summary.

Uses a Misra-Gries summary, merged batch by batch as in Agarwal et al., "Mergeable
Summaries" (2012). With k counters and N requests, a counter never exceeds the client's true
count and underestimates it by at most N / (k + 1), regardless of batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc, nth_value

from edgemeter.functions.measures import sum_columns
from edgemeter.sinks.table_store import TableStore, Transaction
from edgemeter.sources.access_log import get_requests
from edgemeter.sources.brokers import Broker
from edgemeter.streaming.runner import StreamJob, make_idempotent_handler, replay_tables

SUMMARY_TABLE = "client_counters"
HEAVY_HITTER_ONE_IN = 1000
MAX_COUNTERS = 2 * HEAVY_HITTER_ONE_IN


def trim_summary(counts: DataFrame, max_counters: int = MAX_COUNTERS) -> DataFrame:
    """Prune the ``requests`` counts per ``remote_addr`` to at most ``max_counters`` clients.

    The largest evicted count is subtracted from every remaining client's count. The row with a
    null address holds the total request count; it sorts first and stays exact.
    """
    sort_order = [desc("requests"), asc_nulls_first("remote_addr")]
    top_counts = counts.orderBy(*sort_order).limit(max_counters + 2)
    unbounded_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        top_counts.withColumn(
            "cut", nth_value("requests", max_counters + 2).over(unbounded_window)
        )
        .selectExpr(
            "remote_addr",
            "requests - if(remote_addr IS NULL, 0, coalesce(cut, 0)) AS requests",
        )
        .filter("requests > 0")
    )


def _merge_batch(change: Transaction, clients: DataFrame) -> None:
    counts = clients.selectExpr(
        "explode(array(client, NULL)) AS remote_addr", "1L AS requests"
    )
    if change.has_table(SUMMARY_TABLE):
        counts = counts.unionByName(change.read(SUMMARY_TABLE))
    merged = counts.groupBy("remote_addr").agg(*sum_columns("requests"))
    change.replace(SUMMARY_TABLE, trim_summary(merged))


def start_heavy_clients(
    broker: Broker,
    store: TableStore,
    checkpoint: str,
    *,
    batch_interval: str | None = "1 minute",
) -> StreamJob:
    """Start a stream that merges each batch's per-client request counts into the stored summary."""
    clients = get_requests(broker.subscribe()).select("client").dropna()
    return StreamJob(
        clients,
        make_idempotent_handler(store, _merge_batch),
        checkpoint,
        batch_interval,
    )


def read_heavy_clients(store: TableStore) -> DataFrame:
    """Return every client with at least 1/500 of all requests, and none with less than 1/1000."""
    snapshot = store.snapshot()
    total_requests = snapshot.read(SUMMARY_TABLE).select(F.max("requests")).scalar()
    return (
        snapshot.read(SUMMARY_TABLE)
        .filter("remote_addr IS NOT NULL")
        .withColumnRenamed("requests", "requests_estimate")
        .withColumn("total_requests", total_requests)
        .filter(f"requests_estimate * {HEAVY_HITTER_ONE_IN} >= total_requests")
    )


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log and return approximate heavy-hitter clients using bounded state."""
    return read_heavy_clients(
        replay_tables(spark, data_dir, start_heavy_clients, "access_log")
    )
