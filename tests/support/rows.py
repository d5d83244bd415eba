"""Test data builders for log lines, reports and messages. All names and addresses are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from edgemeter.schemas import LOG_FIELD_NAMES, MESSAGE_SCHEMA
from edgemeter.sources.brokers import FolderBroker

MIDNIGHT = 1636070400
MIDNIGHT_TEXT = "2021-11-05 00:00:00"
LONG_MAX = 2**63 - 1

_DEFAULT_LOG_FIELDS = dict.fromkeys(LOG_FIELD_NAMES, "-") | {
    "sp_channel": "news",
    "msec": MIDNIGHT,
    "request_method": "GET",
    "status": 200,
    "segment_bytes_sent": 100,
    "device_node": "edge",
    "segment_type": 2,
}


class Message(NamedTuple):
    topic: str
    partition_num: int
    msg_offset: int
    arrived_at: datetime
    msg_key: str | None
    payload: str | None


def make_log_line(**overrides) -> str:
    """Build a log line, defaulting to a request for 100 bytes of channel ``news`` on node ``edge``."""
    assert overrides.keys() <= _DEFAULT_LOG_FIELDS.keys()
    return "|".join(map(str, (_DEFAULT_LOG_FIELDS | overrides).values()))


def make_bandwidth_report(**overrides) -> str:
    """Build a JSON bandwidth report for device ``d``, with optional field overrides."""
    return json.dumps(
        {"uuid": "d", "sp": "p", "bandwidth": 1.5, "location": [3, 4]} | overrides
    )


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def make_messages(
    *payloads: str | None,
    topic: str = "edge_access",
    partition: int = 0,
    offset: int = 0,
    at: float = MIDNIGHT,
) -> list[Message]:
    """Build one message per payload, at consecutive offsets in a single partition."""
    return [
        Message(topic, partition, msg_offset, to_utc_datetime(at), None, payload)
        for msg_offset, payload in enumerate(payloads, start=offset)
    ]


def _make_arrow_table(schema_ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(schema_ddl, rows), schema_ddl)


def make_messages_df(
    spark: SparkSession, *payloads: str | None, **message_kwargs
) -> DataFrame:
    return make_df(spark, MESSAGE_SCHEMA, make_messages(*payloads, **message_kwargs))


def write_rows(path: Path, schema_ddl: str, rows: Iterable[Sequence]) -> str:
    pq.write_table(_make_arrow_table(schema_ddl, rows), path)
    return str(path)


def read_messages(path: Path) -> list[Message]:
    return [Message(**row) for row in pq.read_table(path).to_pylist()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


class FakeBroker:
    """Wraps a ``FolderBroker`` so tests can publish batches of messages, one file per batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.broker = FolderBroker(spark, str(folder))
        self._deliveries = 0

    def deliver(self, messages: Iterable[Message]) -> None:
        self._deliveries += 1
        staging_path = self.folder / f".{self._deliveries}"
        write_rows(staging_path, MESSAGE_SCHEMA, messages)
        staging_path.rename(self.folder / f"{self._deliveries}.parquet")
