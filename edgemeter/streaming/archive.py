"""Archive every well-formed log line as a typed record, partitioned by date.

The archive is plain Parquet, written by Spark's file sink::

    <archive>/kind=record/record_date=2021-11-05/part-….parquet
    <archive>/kind=quarantine/record_date=undated/part-….parquet

Both kinds go through the same sink, so the log is read once and the sink's single commit per batch
archives or quarantines each message exactly once. No shuffle is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, length
from pyspark.sql.streaming import StreamingQuery

from edgemeter.schemas import MESSAGE_ID_COLUMNS, LOG_FIELD_NAMES, TYPED_RECORD_SCHEMA
from edgemeter.sources.access_log import parse_lines
from edgemeter.sources.brokers import Broker, open_table_broker
from edgemeter.sources.traffic_store import UNDATED_PARTITION
from edgemeter.streaming.runner import UNTIL_DRAINED, get_trigger_options
from edgemeter.workspace import new_folder

_ARCHIVE_SCHEMA = (
    f"{TYPED_RECORD_SCHEMA}, payload string, kind string, record_date string"
)


def start_archive(
    broker: Broker,
    archive_path: str,
    checkpoint: str,
    *,
    batch_interval: str | None = "5 minutes",
) -> StreamingQuery:
    """Stream all topics to ``archive_path``; late records go to their event-date partition."""
    archive_df = parse_lines(broker.subscribe()).select(
        *MESSAGE_ID_COLUMNS,
        *LOG_FIELD_NAMES,
        expr("if(is_record, NULL, payload) AS payload"),
        expr("if(is_record, 'record', 'quarantine') AS kind"),
        expr(f"if(is_record, record_date, '{UNDATED_PARTITION}') AS record_date"),
    )
    writer = archive_df.writeStream.partitionBy("kind", "record_date")
    return writer.trigger(**get_trigger_options(batch_interval)).start(
        archive_path, "parquet", checkpointLocation=checkpoint
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived records: message ID columns, 39 typed fields and ``record_date``."""
    return _read_kind(spark, archive_path, "record").select(
        *MESSAGE_ID_COLUMNS, *LOG_FIELD_NAMES, "record_date"
    )


def read_archive_quarantine(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the message ID columns and payload of each quarantined message."""
    return _read_kind(spark, archive_path, "quarantine").select(
        *MESSAGE_ID_COLUMNS, "payload"
    )


def _read_kind(spark: SparkSession, archive_path: str, kind: str) -> DataFrame:
    """Read one ``kind`` via the archive root, so the sink's metadata log excludes failed batches."""
    return (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .parquet(archive_path)
        .filter(col("kind") == kind)
    )


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Summarize the archived records by day and node."""
    return archive_df.groupBy("record_date", col("device_node").alias("node_tag")).agg(
        count("*").alias("records"),
        count_distinct("sp_channel").alias("channels"),
        F.sum("segment_bytes_sent").alias("segment_bytes"),
        F.sum("body_bytes_sent").alias("body_bytes"),
        F.max(length("request_uri")).alias("longest_uri"),
    )


def raw_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log stream and return a summary by day and node."""
    archive_path = new_folder(spark, "archive")
    checkpoint = new_folder(spark, "checkpoint")
    broker = open_table_broker(spark, data_dir, "access_log")
    start_archive(
        broker, archive_path, checkpoint, batch_interval=UNTIL_DRAINED
    ).awaitTermination()
    return summarize_archive(read_archive(spark, archive_path))
