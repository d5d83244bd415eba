"""Recover metering when the ledger's offsets fall outside the range retained by the broker.

Skipping ahead leaves traffic unbilled, and rewinding may double-bill it. A topic with out-of-range
offsets is therefore rejected until a reset is explicitly requested, and every reset is recorded.
"""

import hashlib
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgemeter.errors import OffsetOutOfRangeError
from edgemeter.functions.measures import zero_if_null
from edgemeter.operators.ledger import (
    RANGE_COLUMNS,
    find_out_of_range_offsets,
    positions,
)
from edgemeter.schemas import (
    OFFSET_LEDGER_SCHEMA,
    TOPIC_PARTITION_KEY,
    STORED_TRAFFIC_SCHEMA,
)
from edgemeter.sinks.table_store import TableStore, new_store
from edgemeter.sinks.traffic_target import FileTarget, TrafficTarget
from edgemeter.sources.brokers import Broker, open_table_broker
from edgemeter.sources.tables import read_table
from edgemeter.streaming.journal import partition_health
from edgemeter.streaming.node_traffic import declare_side_tables, start_metering
from edgemeter.streaming.runner import UNTIL_DRAINED
from edgemeter.workspace import materialize, new_folder, materialize_and_count

logger = logging.getLogger(__name__)

RESETS_TABLE = "ledger_resets"
_RESET_SCHEMA = f"{OFFSET_LEDGER_SCHEMA}, until_offset bigint, reset_at timestamp"


def meter_topics(
    broker: Broker,
    target: TrafficTarget,
    side_store: TableStore,
    checkpoint_root: str,
    topics: Iterable[str],
) -> list[str]:
    """Process each topic's backlog separately and return topics rejected for out-of-range offsets.

    ``side_store`` holds the quarantine and journal. A topic gets a new checkpoint after each reset.
    """
    rejected_topics = []
    for topic in topics:
        reset_count = side_store.snapshot().marks.get(_reset_marker_key(topic), 0)
        checkpoint = f"{checkpoint_root}/{hashlib.sha256(topic.encode()).hexdigest()[:32]}-{reset_count}"
        try:
            start_metering(
                broker,
                target,
                side_store,
                checkpoint,
                topic=topic,
                batch_interval=UNTIL_DRAINED,
            ).wait()
        except OffsetOutOfRangeError as error:
            logger.error("Topic %r was refused. %s", topic, error)
            rejected_topics.append(topic)
    return rejected_topics


def reset_out_of_range_offsets(
    broker: Broker, target: TrafficTarget, side_store: TableStore, topic: str
) -> int:
    """Clamp the out-of-range offsets of ``topic`` to the retained range; return the number reset.

    Resets are recorded in ``side_store`` first to guarantee an audit trail, then applied with
    the same compare-and-set as a batch commit.
    """
    topic_filter = col("topic") == topic
    out_of_range = find_out_of_range_offsets(
        broker.retained(topic), target.ledger().filter(topic_filter)
    )
    resets, count = materialize_and_count(
        out_of_range.selectExpr(
            *TOPIC_PARTITION_KEY,
            "position AS from_offset",
            "least(greatest(position, earliest_offset), end_offset) AS until_offset",
            "current_timestamp() AS reset_at",
        )
    )
    if count:
        with side_store.transaction() as txn:
            txn.append(RESETS_TABLE, resets)
            txn.marks[_reset_marker_key(topic)] = (
                txn.marks.get(_reset_marker_key(topic), 0) + 1
            )
        target.commit(
            side_store.spark.createDataFrame([], STORED_TRAFFIC_SCHEMA).limit(0),
            resets.select(*RANGE_COLUMNS),
        )
    return count


def _reset_marker_key(topic: str) -> str:
    return f"resets:{topic}"


def lost_offset_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run metering, reset out-of-range offsets, rerun, and return a per-partition report."""
    start_offsets = materialize(positions(read_table(spark, data_dir, "offset_ledger")))
    topics = [row.topic for row in start_offsets.select("topic").distinct().collect()]
    broker = open_table_broker(spark, data_dir, "access_log")
    target = FileTarget(new_store(spark, "node_traffic"))
    side_store = new_store(spark, "metering_side")
    checkpoint_root = new_folder(spark, "checkpoints")
    target.create(start_offsets)
    with side_store.transaction() as txn:
        declare_side_tables(txn)
        txn.declare(RESETS_TABLE, _RESET_SCHEMA)

    rejected_topics = meter_topics(broker, target, side_store, checkpoint_root, topics)
    first_run_ledger = target.ledger()
    for topic in rejected_topics:
        reset_out_of_range_offsets(broker, target, side_store, topic)
    meter_topics(broker, target, side_store, checkpoint_root, topics)

    report = start_offsets.selectExpr(
        *TOPIC_PARTITION_KEY, "from_offset AS start_offset"
    )
    report = report.withColumn("refused", col("topic").isin(rejected_topics))
    for df, column_expr in (
        (first_run_ledger, "from_offset AS first_run_offset"),
        (side_store.read(RESETS_TABLE), "until_offset - from_offset AS reset_by"),
        (target.ledger(), "from_offset AS final_offset"),
        (partition_health(side_store), "traffic"),
    ):
        report = report.join(
            df.selectExpr(*TOPIC_PARTITION_KEY, column_expr),
            list(TOPIC_PARTITION_KEY),
            "left",
        )
    return report.withColumns(
        {name: zero_if_null(name) for name in ("reset_by", "traffic")}
    )
