"""Message brokers: Kafka, and a substitute backed by a folder of Parquet files.

Both return messages that follow :data:`edgemeter.schemas.MESSAGE_SCHEMA`, so every job runs
unchanged on either.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from edgemeter.errors import OffsetOutOfRangeError, MeteringError, UnreadMessagesError
from edgemeter.operators.ledger import (
    kafka_assignments,
    describe_rows,
    find_out_of_range_offsets,
    find_incomplete_ranges,
)
from edgemeter.schemas import MESSAGE_SCHEMA
from edgemeter.sinks.files import Files
from edgemeter.sources.tables import table_path

logger = logging.getLogger(__name__)

KAFKA_SCHEME = "kafka://"
MESSAGES_PER_BATCH = 100_000_000
"""Default maximum size of a Kafka batch. Any remaining backlog is read in later batches."""

_ROWS_PER_TASK = 1 << 33


class Broker(Protocol):
    """Interface for consuming and publishing messages."""

    def subscribe(self, topic: str | None = None) -> DataFrame:
        """Stream all partitions of ``topic``, or of every topic, from the earliest offsets."""

    def retained(self, topic: str | None = None) -> DataFrame:
        """Read the messages that the broker currently retains as a batch DataFrame."""

    def assign(
        self, topic: str, offsets_df: DataFrame, skip_lost: bool = False
    ) -> DataFrame:
        """Stream at least the messages at or after the ledger offsets in ``offsets_df``.

        Every offset outside the retained range is logged, and is an error unless ``skip_lost`` is set.
        """

    def confirm_read(self, ranges_df: DataFrame) -> None:
        """Raise :class:`UnreadMessagesError` if a batch missed messages within its offset ranges."""

    def publish(self, messages_df: DataFrame) -> None:
        """Send each row's ``msg_key`` and ``payload`` to its ``topic``."""


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files at ``path``; each new file delivers new messages.

    ``max_files_per_batch`` limits the batch size. Metering then requires each partition's offsets to
    increase from older files to newer ones, as in Kafka, and rejects a batch that skips messages.
    """

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = None

    def retained(self, topic: str | None = None) -> DataFrame:
        return _filter_by_topic(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._location()), topic
        )

    def subscribe(self, topic: str | None = None) -> DataFrame:
        # By default Spark would silently skip a file that is a week older than the newest.
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return _filter_by_topic(reader.parquet(self._location()), topic)

    def assign(
        self, topic: str, offsets_df: DataFrame, skip_lost: bool = False
    ) -> DataFrame:
        out_of_range_count = 0
        for row in find_out_of_range_offsets(
            self.retained(topic), offsets_df
        ).toLocalIterator():
            logger.warning("Position outside the retained offsets: %s", row.asDict())
            out_of_range_count += 1
        if out_of_range_count and not skip_lost:
            raise OffsetOutOfRangeError(
                f"{out_of_range_count} positions of {topic!r} lie outside the retained offsets."
            )
        return self.subscribe(topic)

    def confirm_read(self, ranges_df: DataFrame) -> None:
        if incomplete_ranges := describe_rows(
            find_incomplete_ranges(self.retained(), ranges_df)
        ):
            raise UnreadMessagesError(
                f"Files are out of offset order: {incomplete_ranges}. "
                "Start again with a new checkpoint and no batch limit."
            )

    def publish(self, messages_df: DataFrame) -> None:
        """Append the messages after the highest retained offset, one partition per Spark task."""
        Files(self.spark, self.path).make_folder(self.path)
        last_offset = self.retained().agg(F.max("msg_offset")).first()[0]
        first_offset = 0 if last_offset is None else last_offset + 1
        messages_df.select(
            "topic",
            spark_partition_id().cast("bigint").alias("partition_num"),
            (monotonically_increasing_id() % _ROWS_PER_TASK + first_offset).alias(
                "msg_offset"
            ),
            current_timestamp().alias("arrived_at"),
            "msg_key",
            "payload",
        ).write.mode("append").parquet(self.path)

    def _location(self) -> str:
        """Return the path to read. A file stream accepts a folder or a glob, but not a single file."""
        files = Files(self.spark, self.path)
        if files.is_file(self.path):
            folder, separator, name = self.path.rpartition("/")
            return f"{folder}{separator}{{{name}}}"
        return self.path


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster accessed through Spark's ``spark-sql-kafka`` connector.

    The connector never commits offsets to Kafka; the ledger and the checkpoint track progress.
    ``topic_pattern`` is the subscription regex used when a job does not specify a topic.
    ``client_options`` are Kafka client settings, such as ``security.protocol``.
    """

    spark: SparkSession
    servers: str
    topic_pattern: str | None = None
    max_messages_per_batch: int = MESSAGES_PER_BATCH
    max_messages_per_task: int = 1_000_000
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self, topic: str | None = None) -> DataFrame:
        return self._stream(self.subscribe_options(topic))

    def retained(self, topic: str | None = None) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.subscribe_options(topic)
        )
        return from_kafka_rows(reader.load())

    def assign(
        self, topic: str, offsets_df: DataFrame, skip_lost: bool = False
    ) -> DataFrame:
        return self._stream(self.assign_options(topic, offsets_df, skip_lost))

    def confirm_read(self, ranges_df: DataFrame) -> None:
        """Do nothing: Kafka delivers each partition in order, so missing offsets are real gaps."""

    def publish(self, messages_df: DataFrame) -> None:
        options = {"kafka.compression.type": "snappy", **self._connection_options()}
        to_kafka_rows(messages_df).write.format("kafka").options(**options).save()

    def subscribe_options(self, topic: str | None) -> dict[str, str]:
        """Build connector options to subscribe to a topic, including partitions added later."""
        if not (topic or self.topic_pattern):
            raise MeteringError(
                f"Name the topics to read, as in {KAFKA_SCHEME}host:9092/edge_.*"
            )
        subscription = (
            {"subscribe": topic} if topic else {"subscribePattern": self.topic_pattern}
        )
        return {**self._reader_options(), **subscription, "startingOffsets": "earliest"}

    def assign_options(
        self, topic: str, offsets_df: DataFrame, skip_lost: bool = False
    ) -> dict[str, str]:
        """Build connector options to read exactly the ledger's partitions, starting at its offsets."""
        assignment = kafka_assignments(_filter_by_topic(offsets_df, topic)).first()
        if not assignment:
            raise OffsetOutOfRangeError(
                f"The ledger has no position for topic {topic!r}."
            )
        return {
            **self._reader_options(),
            "assign": assignment["assign"],
            "startingOffsets": assignment["starting_offsets"],
            "failOnDataLoss": str(not skip_lost).lower(),
        }

    def _connection_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def _reader_options(self) -> dict[str, str]:
        return {
            **self._connection_options(),
            "maxRecordsPerPartition": str(self.max_messages_per_task),
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
        }

    def _stream(self, options: Mapping[str, str]) -> DataFrame:
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def _filter_by_topic(df: DataFrame, topic: str | None) -> DataFrame:
    return df if topic is None else df.filter(col("topic") == topic)


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message schema."""
    return kafka_df.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_num",
        "`offset` AS msg_offset",
        "`timestamp` AS arrived_at",
        "make_valid_utf8(string(key)) AS msg_key",
        "make_valid_utf8(string(value)) AS payload",
    )


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema that the Kafka sink expects."""
    return messages_df.selectExpr("topic", "msg_key AS key", "payload AS value")


def open_broker(
    spark: SparkSession,
    address: str,
    batch_limit: int | None = None,
    client_options: Mapping[str, str] | None = None,
) -> Broker:
    """Create a broker for ``kafka://host:port[/topic pattern]`` or a folder path.

    ``batch_limit`` is the maximum batch size, in messages for Kafka and in files for a folder.
    """
    if address.startswith(KAFKA_SCHEME):
        servers, _, topic_pattern = address.removeprefix(KAFKA_SCHEME).partition("/")
        limit = batch_limit or MESSAGES_PER_BATCH
        return KafkaBroker(
            spark, servers, topic_pattern, limit, client_options=client_options or {}
        )
    return FolderBroker(spark, address, batch_limit)


def open_table_broker(spark: SparkSession, data_dir: str, table: str) -> FolderBroker:
    """Create a broker that replays one message table from a data folder."""
    return FolderBroker(spark, table_path(data_dir, table))
