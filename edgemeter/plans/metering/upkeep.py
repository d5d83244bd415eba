"""Traffic table maintenance: compact appended rows and upsert deliveries into the totals."""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from edgemeter.errors import TotalsMismatchError
from edgemeter.functions.measures import sum_columns
from edgemeter.operators.metering import meter
from edgemeter.schemas import TRAFFIC_KEY
from edgemeter.sinks.table_store import TableStore, new_store
from edgemeter.sinks.traffic_target import TRAFFIC_TABLE
from edgemeter.sources.tables import read_table
from edgemeter.sources.traffic_store import with_date_partition

TOTALS_TABLE = "traffic_totals"
DELIVERY_TABLE = "last_delivery"


def compact_rows(stored_traffic: DataFrame) -> DataFrame:
    """Aggregate to one row per channel, node and bucket, keeping the latest ``submit_id``.

    ``merged_rows`` counts the originally appended rows and is preserved across compactions.
    """
    row_count_sql = (
        "coalesce(merged_rows, 1)" if "merged_rows" in stored_traffic.columns else "1"
    )
    return stored_traffic.groupBy(*TRAFFIC_KEY).agg(
        F.max("submit_id").alias("submit_id"),
        *sum_columns("traffic"),
        expr(f"sum({row_count_sql}) AS merged_rows"),
    )


def compact_table(
    store: TableStore, table: str = TRAFFIC_TABLE, days: Collection[str] | None = None
) -> None:
    """Compact the given ``days`` of a traffic table (all by default) into one directory per day.

    Existing rows stay readable during compaction, and the table is unchanged if the run fails or
    the traffic totals do not match. The metering stream can append concurrently.
    """
    with store.transaction() as txn:
        stored_traffic = txn.take_out(table, days)
        new_partitions = txn.append(
            table, with_date_partition(compact_rows(stored_traffic)), "record_date"
        )
        if lost_bytes := _compute_traffic_difference(
            stored_traffic, txn.read(table, new_partitions)
        ):
            raise TotalsMismatchError(
                f"Compacting {table} would lose {lost_bytes} bytes; it stays as it was."
            )


def _compute_traffic_difference(old: DataFrame, new: DataFrame) -> Decimal | None:
    signed_traffic = old.select("traffic").union(new.select(-col("traffic")))
    return signed_traffic.agg(F.sum("traffic")).first()[0]


def create_totals(store: TableStore, stored_traffic: DataFrame) -> None:
    """Initialize the totals table from appended traffic rows."""
    totals = stored_traffic.groupBy(*TRAFFIC_KEY).agg(
        *sum_columns("traffic"),
        F.sum("traffic").alias("previous_traffic"),
        lit(None).cast("string").alias("delivery_id"),
    )
    store.save(TOTALS_TABLE, with_date_partition(totals), "record_date")


def merge_delivery(store: TableStore, delivery: DataFrame, delivery_id: str) -> None:
    """Add a delivery's traffic to the totals with an upsert that is idempotent on ``delivery_id``.

    Only the date partitions present in the delivery are rewritten. Each changed row records the
    delivery ID and its previous total as a billing audit trail.
    """
    idempotency_key = f"delivery:{delivery_id}"
    with store.transaction() as txn:
        if idempotency_key in txn.marks:
            return
        txn.replace(DELIVERY_TABLE, with_date_partition(delivery), "record_date")
        increments = txn.read(DELIVERY_TABLE).withColumnRenamed("traffic", "added")
        is_changed = count("added") > 0
        merged = (
            txn.read(TOTALS_TABLE, txn.partitions(DELIVERY_TABLE))
            .unionByName(increments, allowMissingColumns=True)
            .groupBy(*TRAFFIC_KEY, "record_date")
            .agg(
                F.sum(coalesce("added", "traffic")).alias("traffic"),
                when(is_changed, F.max("traffic"))
                .otherwise(F.max("previous_traffic"))
                .alias("previous_traffic"),
                when(is_changed, delivery_id)
                .otherwise(F.max("delivery_id"))
                .alias("delivery_id"),
            )
        )
        txn.replace_partitions(TOTALS_TABLE, merged, "record_date")
        txn.marks[idempotency_key] = True


def with_merge_outcome(totals: DataFrame, delivery_id: str) -> DataFrame:
    """Label each total with the latest delivery's merge outcome: inserted, updated or kept."""
    is_changed = col("delivery_id") == delivery_id
    change_type = expr("if(previous_traffic IS NULL, 'inserted', 'updated')")
    previous_traffic = when(is_changed, col("previous_traffic")).otherwise(
        col("traffic")
    )
    return totals.select(
        *TRAFFIC_KEY,
        "traffic",
        previous_traffic.alias("previous_traffic"),
        when(is_changed, change_type).otherwise("kept").alias("outcome"),
    )


def traffic_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the stored traffic to one row per channel, node and bucket."""
    store = new_store(spark, "compaction")
    store.save(TRAFFIC_TABLE, read_table(spark, data_dir, "traffic_store"))
    compact_table(store)
    return store.read(TRAFFIC_TABLE).select(
        *TRAFFIC_KEY, "submit_id", "traffic", "merged_rows"
    )


def traffic_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the access log's traffic into the stored totals and return the result."""
    store = new_store(spark, "totals")
    delivery_id = "access_log"
    create_totals(store, read_table(spark, data_dir, "traffic_store"))
    merge_delivery(store, meter(read_table(spark, data_dir, "access_log")), delivery_id)
    return with_merge_outcome(store.read(TOTALS_TABLE), delivery_id)
