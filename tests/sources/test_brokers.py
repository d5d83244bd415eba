import json
import os

import pytest

from edgemeter.errors import OffsetOutOfRangeError, MeteringError
from edgemeter.schemas import MESSAGE_ID_COLUMNS, OFFSET_LEDGER_SCHEMA
from edgemeter.sources.brokers import (
    FolderBroker,
    from_kafka_rows,
    open_broker,
    to_kafka_rows,
)
from edgemeter.streaming.runner import UNTIL_DRAINED, StreamJob
from tests.support.rows import (
    MIDNIGHT,
    make_df,
    to_utc_datetime,
    make_messages_df,
    make_messages,
    collect_sorted_rows,
)

KAFKA_ROW_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@pytest.fixture
def kafka(spark):
    """Return a Kafka broker with a dummy address that is never contacted."""
    return open_broker(
        spark, "kafka://broker.invalid:9092", 500, {"security.protocol": "SSL"}
    )


def test_kafka_assigns_partitions_and_starting_offsets_from_ledger(spark, kafka):
    ledger_rows = [
        ("log", 3, 2**40),
        ("log", 0, 7),
        ("log", 0, 2),
        ("log", 1, None),
        ("other", 0, 1),
    ]
    options = kafka.assign_options(
        "log", make_df(spark, OFFSET_LEDGER_SCHEMA, ledger_rows)
    )
    assert json.loads(options.pop("assign")) == {"log": [0, 3]}
    assert json.loads(options.pop("startingOffsets")) == {"log": {"0": 7, "3": 2**40}}
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "1000000",
        "failOnDataLoss": "true",
    }


def test_kafka_batch_size_is_bounded_by_default(spark):
    options = open_broker(spark, "kafka://broker.invalid:9092").subscribe_options("log")
    assert int(options["maxOffsetsPerTrigger"]) > 0


def test_kafka_rejects_topic_without_committed_offsets(spark, kafka):
    with pytest.raises(OffsetOutOfRangeError):
        kafka.assign_options(
            "log", make_df(spark, OFFSET_LEDGER_SCHEMA, [("other", 0, 1)])
        )


def test_kafka_subscribes_to_topic_or_pattern_from_url(spark, kafka):
    assert kafka.subscribe_options("feed")["subscribe"] == "feed"
    pattern_broker = open_broker(spark, "kafka://broker.invalid:9092/edge_.*")
    assert pattern_broker.subscribe_options(None)["subscribePattern"] == "edge_.*"
    with pytest.raises(MeteringError, match="Name the topics"):
        kafka.subscribe_options(None)


def test_converts_between_kafka_rows_and_messages(spark):
    kafka_df = make_df(
        spark,
        KAFKA_ROW_SCHEMA,
        [(None, b"caf\xc3\xa9 \xff", "log", 1, 9, to_utc_datetime(MIDNIGHT))],
    )
    received_df = from_kafka_rows(kafka_df)
    assert received_df.dtypes == make_messages_df(spark, "any").dtypes
    assert collect_sorted_rows(received_df, *MESSAGE_ID_COLUMNS) == [("log", 1, 9)]
    sent_df = to_kafka_rows(received_df)
    assert collect_sorted_rows(sent_df, "topic", "key", "value") == [
        ("log", None, "café \ufffd")
    ]


def test_folder_broker_reads_files_with_old_modification_time(inbox, checkpoint):
    received = []

    def drain() -> None:
        payloads_df = inbox.broker.subscribe().select("payload")
        StreamJob(
            payloads_df,
            lambda batch_df, _: received.extend(collect_sorted_rows(batch_df)),
            checkpoint,
            UNTIL_DRAINED,
        ).wait()

    inbox.deliver(make_messages("new"))
    drain()
    inbox.deliver(make_messages("restored", offset=1))
    os.utime(inbox.folder / "2.parquet", (MIDNIGHT, MIDNIGHT))
    drain()
    assert received == [("new",), ("restored",)]


def test_folder_broker_assigns_unique_message_ids(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "new"))
    for _ in range(2):
        broker.publish(make_messages_df(spark, "a", "a", "b"))
    assert len(set(collect_sorted_rows(broker.retained(), *MESSAGE_ID_COLUMNS))) == 6
