"""Start, await and gracefully stop streaming queries that use a Python ``foreachBatch`` handler."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from edgemeter.sinks.live_table import redone_on_conflict
from edgemeter.sinks.table_store import Snapshot, TableStore, Transaction, new_store
from edgemeter.sources.brokers import open_table_broker

UNTIL_DRAINED = None
"""Batch interval for the ``availableNow`` trigger: process all available data, then stop."""

# Keep state on disk, and let Spark coalesce a cached batch's partitions based on its size.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_POLL_SECONDS = 0.05


def get_trigger_options(batch_interval: str | None) -> dict:
    """Return the keyword arguments for ``DataStreamWriter.trigger``."""
    return (
        {"processingTime": batch_interval} if batch_interval else {"availableNow": True}
    )


class BatchId(NamedTuple):
    """Identifies a micro-batch. A retry after a crash has the same ID and the same messages."""

    stream: str
    number: int

    def is_in(self, snapshot: Snapshot) -> bool:
        """Return whether this batch is already committed in ``snapshot``."""
        return snapshot.marks.get(f"stream:{self.stream}", -1) >= self.number

    def mark(self, txn: Transaction) -> None:
        txn.marks[f"stream:{self.stream}"] = self.number


BatchHandler = Callable[[DataFrame, BatchId], None]
TableUpdate = Callable[[Transaction, DataFrame], object]


class _Declined(Exception):
    """Raised when a batch starts after a stop request. The batch stays uncommitted until restart."""


class StreamJob:
    """A running streaming query that passes each micro-batch to ``handler``.

    If ``rows`` is an aggregation, each batch contains the updated groups, and state is kept in
    RocksDB unless the session configures another state store provider.
    """

    def __init__(
        self,
        rows: DataFrame,
        handler: BatchHandler,
        checkpoint: str,
        batch_interval: str | None,
    ):
        self._handler = handler
        self._busy = threading.Lock()
        self._stopping = False
        self._last_handled = -1
        self._failure: Exception | None = None
        writer = rows.writeStream.outputMode("update").foreachBatch(self._run_batch)
        writer = writer.trigger(**get_trigger_options(batch_interval))
        with self._busy, _apply_session_defaults(rows.sparkSession, _STREAM_SETTINGS):
            self.query = writer.start(checkpointLocation=checkpoint)

    def wait(self, timeout: float | None = None) -> bool:
        """Block until the query terminates or ``timeout`` seconds pass; return whether it terminated.

        If a batch failed, its original exception is re-raised.
        """
        with self._own_errors():
            self.query.awaitTermination(timeout)
        return not self.query.isActive

    def catch_up(self) -> None:
        """Block until all available source data has been processed."""
        with self._own_errors():
            self.query.processAllAvailable()

    def stop(self) -> None:
        """Wait for the in-flight batch to finish and be checkpointed, then stop the query."""
        self._stopping = True
        with self._busy:
            last_handled = self._last_handled
        while self.query.isActive and self._last_checkpointed() < last_handled:
            time.sleep(_POLL_SECONDS)
        self.query.stop()
        self.wait()

    def _last_checkpointed(self) -> int:
        progress = self.query.lastProgress
        return progress.batchId if progress else -1

    def _run_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        with self._busy:
            try:
                if self._stopping:
                    raise _Declined(f"Batch {batch_number} is left for the next start.")
                self._handler(batch_df, BatchId(self.query.id, batch_number))
                self._last_handled = batch_number
            except Exception as error:
                self._failure = error
                raise

    @contextmanager
    def _own_errors(self) -> Iterator[None]:
        """Re-raise the handler's original exception, which Spark reports only as text."""
        try:
            yield
        except StreamingQueryException:
            if self._failure is None:
                raise
        if self._failure and not isinstance(self._failure, _Declined):
            raise self._failure


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys so that a starting query inherits them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@redone_on_conflict
def commit_once(
    store: TableStore, update: TableUpdate, rows: DataFrame, batch_id: BatchId
) -> bool:
    """Commit ``update`` atomically with the batch ID. Return False if it was already committed."""
    with store.transaction() as txn:
        if is_new := not batch_id.is_in(txn):
            update(txn, rows)
            batch_id.mark(txn)
    return is_new


def make_idempotent_handler(store: TableStore, update: TableUpdate) -> BatchHandler:
    """Return a handler that commits ``update`` exactly once per batch, even across retries."""

    def handle_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not commit_once(store, update, batch_df, batch_id):
            # Force evaluation: Spark saves streaming state only when the batch is computed.
            batch_df.write.format("noop").mode("overwrite").save()

    return handle_batch


def replay_tables(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamJob],
    *tables: str,
) -> TableStore:
    """Run a streaming job to completion over message tables in ``data_dir``; return its new store.

    ``start_job`` takes a broker per table, the store, a checkpoint folder and ``batch_interval``.
    """
    store = new_store(spark, start_job.__name__.removeprefix("start_"))
    brokers = [open_table_broker(spark, data_dir, table) for table in tables]
    start_job(
        *brokers, store, f"{store.root}/_checkpoint", batch_interval=UNTIL_DRAINED
    ).wait()
    return store
