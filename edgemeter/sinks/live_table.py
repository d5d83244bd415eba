"""Incremental table updates whose cost scales with batch size rather than table size."""

from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from edgemeter.errors import ConcurrentCommitError
from edgemeter.operators.joins import join_null_safe
from edgemeter.sinks.table_store import DataFolder, Snapshot, Transaction
from edgemeter.workspace import materialize_and_count

MAX_LAYERS = 8
_MAX_RETRIES = 2


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table that appends each batch as a layer and doubles as streaming state.

    When a partition exceeds ``max_layers``, its smallest layers are compacted. This keeps the
    directory count low and rewrites a row about eight times in a day of ten-second batches.

    ``combine`` merges rows with the same key into one row of the same schema, and must give the
    same result regardless of how the rows were previously grouped. Unlike a state store, the table
    needs no watermark to bound memory use, so a record that arrives a year late still updates the
    correct day. With ``max_layers=1``, the table never stores duplicate keys.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame] = _identity
    partition_by: str | None = None
    max_layers: int = MAX_LAYERS
    file_format: str = "parquet"

    def merge(self, txn: Transaction, rows: DataFrame) -> set[str]:
        """Add ``rows`` to the table and return the partitions that changed."""
        changed_partitions = txn.append(
            self.name, self.combine(rows), self.partition_by, self.file_format
        )
        layers_by_partition = defaultdict(list)
        for folder in txn.folders:
            if folder.table == self.name and folder.partition in changed_partitions:
                layers_by_partition[folder.partition].append(folder)
        over_limit = (
            layers
            for layers in layers_by_partition.values()
            if len(layers) > self.max_layers
        )
        if to_compact := {
            folder
            for layers in over_limit
            for folder in _select_layers_to_compact(txn, layers)
        }:
            compacted = self.read(
                Snapshot(txn.store, txn.version, to_compact, txn.layouts, {})
            )
            txn.folders -= to_compact
            txn.append(self.name, compacted, self.partition_by, self.file_format)
        return changed_partitions

    def read(
        self, snapshot: Snapshot, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions, and combine the layers."""
        return self.combine(snapshot.read(self.name, partitions))


def redone_on_conflict(commit: Callable) -> Callable:
    """Retry a batch's transaction if concurrent maintenance removed the layers it was compacting."""

    @wraps(commit)
    def wrapper(*args, **kwargs):
        for _ in range(_MAX_RETRIES):
            with suppress(ConcurrentCommitError):
                return commit(*args, **kwargs)
        return commit(*args, **kwargs)

    return wrapper


def _select_layers_to_compact(
    snapshot: Snapshot, layers: list[DataFolder]
) -> list[DataFolder]:
    """Select the two smallest layers, then add more while each is at most twice the total so far."""
    store = snapshot.store
    selected = []
    total_size = 0
    for size, layer in sorted(
        (store.files.size(f"{store.root}/{f.path}"), f) for f in layers
    ):
        if len(selected) >= 2 and size > 2 * total_size:
            break
        selected.append(layer)
        total_size += size
    return selected


def replace_rows_by_key(
    txn: Transaction,
    table: str,
    partition_by: str,
    keys: DataFrame,
    rows: DataFrame,
    partitions: Collection[str] | None = None,
) -> DataFrame | None:
    """Replace the rows in ``table`` that match ``keys`` with ``rows``, which must be distinct.

    Existing rows are looked up in ``partitions`` (all by default). Only partitions with changes
    are rewritten. Returns the inserted and deleted rows, or None if nothing changed.
    """
    txn.declare(table, rows.schema.toDDL())
    existing_rows = join_null_safe(
        txn.read(table, partitions), keys, keys.columns, "semi"
    )
    signed_rows = rows.withColumn("sign", lit(1)).unionByName(
        existing_rows.withColumn("sign", lit(-1))
    )
    diff, diff_count = materialize_and_count(
        signed_rows.groupBy(*rows.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    if not diff_count:
        return None
    changed_partitions = collect_partition_values(diff, partition_by)
    unchanged_rows = join_null_safe(
        txn.read(table, changed_partitions), diff, rows.columns, "anti"
    )
    merged_rows = unchanged_rows.unionByName(diff.filter("sign > 0").drop("sign"))
    txn.replace_partitions(table, merged_rows, partition_by, clear=changed_partitions)
    return diff.drop("sign")


def collect_partition_values(rows: DataFrame, partition_by: str) -> set[str]:
    """Collect the distinct partition values in ``rows``.

    Partitions are hours, days or months, so the result is small enough for the driver.
    """
    return {row[0] for row in rows.select(partition_by).distinct().collect()}
