"""Batch backfill of the five-minute traffic table from broker messages or raw log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from edgemeter.functions.clock import arrival_date
from edgemeter.functions.measures import zero_if_null, sum_where, sum_columns
from edgemeter.operators.metering import (
    tallied_rejects,
    tallied_traffic,
    tally_lines,
    traffic_totals,
)
from edgemeter.schemas import MESSAGE_ID_COLUMNS
from edgemeter.sinks.table_store import TableStore, new_store
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize

TRAFFIC_TABLE = "daily_node_traffic"
QUARANTINE_TABLE = "quarantined_messages"
FILE_TRAFFIC_TABLE = "folder_node_traffic"
FILE_QUARANTINE_TABLE = "quarantined_file_lines"
FILE_SUMMARY_TABLE = "log_folders"


def backfill(messages: DataFrame, store: TableStore, zone: str = "UTC") -> None:
    """Meter all ``messages`` into ``store``, with ``record_time`` in the time zone ``zone``.

    Only the date partitions present in the input are overwritten, so the input must be complete
    for those dates. The traffic and quarantine tables are updated in one transaction.
    """
    aggregates = materialize(
        tally_lines(messages, [arrival_date(), *MESSAGE_ID_COLUMNS], zone)
    )
    with store.transaction() as txn:
        txn.replace_partitions(
            TRAFFIC_TABLE, _with_record_date(tallied_traffic(aggregates)), "record_date"
        )
        txn.replace_partitions(
            QUARANTINE_TABLE, tallied_rejects(aggregates), "arrival_date"
        )


def backfill_files(lines: DataFrame, store: TableStore, zone: str = "UTC") -> DataFrame:
    """Meter complete directories of log files and return a summary per directory.

    Directories are organized by arrival date and include late-arriving lines from earlier days.
    Traffic is therefore stored and overwritten per directory, in any order, and
    :func:`read_file_traffic` aggregates across directories.

    Invalid lines are quarantined with their file name and per-file occurrence count (``lines``).
    """
    aggregates = materialize(
        tally_lines(lines, ["file_name"], zone, keys=["file_date"])
    )
    traffic = tallied_traffic(aggregates, "file_date")
    rejects = tallied_rejects(aggregates, "file_date", "lines")
    summary = aggregates.groupBy("file_date").agg(
        *sum_columns("lines"),
        sum_where(col("reject").isNotNull(), "lines").alias("rejected_lines"),
        sum_where(col("record_time").isNotNull(), "lines").alias("metered_lines"),
        zero_if_null(F.sum("traffic")).alias("traffic"),
    )
    with store.transaction() as txn:
        file_dates = txn.replace_partitions(FILE_SUMMARY_TABLE, summary, "file_date")
        txn.replace_partitions(
            FILE_TRAFFIC_TABLE, traffic, "file_date", clear=file_dates
        )
        txn.replace_partitions(
            FILE_QUARANTINE_TABLE, rejects, "file_date", clear=file_dates
        )
    return txn.read(FILE_SUMMARY_TABLE, file_dates)


def read_file_traffic(store: TableStore) -> DataFrame:
    """Return traffic per channel, node and bucket, summed across all metered directories."""
    return _with_record_date(traffic_totals(store.read(FILE_TRAFFIC_TABLE)))


def _with_record_date(traffic: DataFrame) -> DataFrame:
    return traffic.selectExpr(
        "sp_channel",
        "node_tag",
        "left(record_time, 10) AS record_date",
        "record_time",
        "traffic",
    )


def node_traffic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five-minute traffic table from all retained messages and return it."""
    store = new_store(spark, "backfill")
    backfill(read_table(spark, data_dir, "access_log"), store)
    return store.read(TRAFFIC_TABLE)
