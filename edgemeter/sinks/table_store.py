"""File-based tables with atomic multi-table commits.

Billing needs a batch's aggregates and its offsets to become visible atomically, which plain Parquet
folders cannot guarantee. Executors therefore write each change to a new folder, and a small
versioned commit file then records which folders are active::

    <root>/traffic/write=w3f2…/record_date=2021-11-05/part-….parquet
    <root>/_commits/0000000007.json

Readers see only committed folders, and an interrupted writer leaves the tables unchanged.
Concurrency control is optimistic: a commit fails if another has modified the data it replaces, so
compaction can run alongside the stream, but two streams cannot share one ledger. Files are never
overwritten or deleted; :meth:`TableStore.unused_folders` lists what a retention job may delete.
"""

import json
import random
import time
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from edgemeter.errors import ConcurrentCommitError, MeteringError
from edgemeter.sinks.files import Files
from edgemeter.workspace import new_folder

FULL_LISTING_INTERVAL = 50
"""Every Nth commit lists all folders rather than a delta, which keeps opening a store fast."""

_MAX_COMMIT_ATTEMPTS = 50
_BACK_OFF_SECONDS = 0.02


class DataFolder(NamedTuple):
    """A folder of data files; ``partition`` is empty for an unpartitioned table."""

    table: str
    partition: str
    path: str


class Snapshot:
    """The tables as of one commit, along with the writers' progress markers (``marks``)."""

    def __init__(
        self,
        store: "TableStore",
        version: int,
        folders: set[DataFolder],
        layouts: dict,
        marks: dict,
    ):
        self.store = store
        self.version = version
        self.folders = set(folders)
        self.layouts = dict(layouts)
        self.marks = dict(marks)

    def has_table(self, table: str) -> bool:
        return table in self.layouts

    def schema(self, table: str) -> StructType:
        if not self.has_table(table):
            raise MeteringError(
                f"No table {table!r} has been committed in {self.store.root}."
            )
        return StructType.fromJson(self.layouts[table]["schema"])

    def since(self, earlier: "Snapshot") -> "Snapshot":
        """Return a snapshot of the folders written after ``earlier``, including compacted ones."""
        folders = self.folders - earlier.folders
        return Snapshot(self.store, self.version, folders, self.layouts, self.marks)

    def partitions(self, table: str) -> Counter[str]:
        """Return the number of folders in each partition of ``table``."""
        return Counter(folder.partition for folder in self._folders_of(table))

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        spark = self.store.spark
        root = self.store.root
        schema = self.schema(table)
        paths = sorted(
            f"{root}/{folder.path}" for folder in self._folders_of(table, partitions)
        )
        if not paths:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return spark.range(0).select(*null_columns).limit(0)
        file_format = self.layouts[table]["format"]
        df = spark.read.load(paths, file_format, schema, basePath=f"{root}/{table}")
        return df.select(*schema.names)

    def _folders_of(
        self, table: str, partitions: Collection[str] | None = None
    ) -> set[DataFolder]:
        return {
            folder
            for folder in self.folders
            if folder.table == table
            and (partitions is None or folder.partition in partitions)
        }


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers see them only after the commit."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.store, base.version, base.folders, base.layouts, base.marks
        )
        self._base = base
        self._replaced: set[tuple[str, str]] = set()

    def declare(self, table: str, schema_ddl: str) -> None:
        """Create an empty, readable table from ``schema_ddl`` if it does not exist yet."""
        self.layouts.setdefault(
            table, _build_table_layout(StructType.fromDDL(schema_ddl), None, "parquet")
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> set[str]:
        """Append rows to a table and return the partitions written.

        Schemas are merged: a column that is missing from some writes reads as null for those rows.
        """
        path = f"{table}/write=w{uuid.uuid4().hex}"
        target = f"{self.store.root}/{path}"
        if partition_by is None:
            df.write.save(target, file_format)
            new_folders = [DataFolder(table, "", path)]
        else:
            # Rebalance so a small partition is written as one file and a large one is split up.
            rebalanced_df = df.hint("rebalance", partition_by)
            rebalanced_df.write.save(target, file_format, partitionBy=partition_by)
            new_folders = [
                DataFolder(table, unquote(name.partition("=")[2]), f"{path}/{name}")
                for name in self.store.files.subfolders(target)
                if name.startswith(f"{partition_by}=")
            ]
        existing_schema = self.schema(table) if self.has_table(table) else []
        columns = {column.name: column for column in (*existing_schema, *df.schema)}
        self.layouts[table] = _build_table_layout(
            StructType(list(columns.values())), partition_by, file_format
        )
        self.folders.update(new_folders)
        return {folder.partition for folder in new_folders}

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the whole table with ``df``."""
        self.replace_partitions(table, df, partition_by, self.partitions(table))

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        clear: Collection[str] = (),
    ) -> set[str]:
        """Overwrite the partitions present in ``df`` and return them; also truncate those in ``clear``."""
        previous_folders = self._folders_of(table)
        written_partitions = self.append(table, df, partition_by)
        replaced_partitions = written_partitions.union(clear)
        self.folders -= {
            folder
            for folder in previous_folders
            if folder.partition in replaced_partitions
        }
        self._replaced.update((table, partition) for partition in replaced_partitions)
        return written_partitions

    def take_out(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Remove the current rows from a table and return them so they can be rewritten.

        Unlike an overwrite, this does not conflict with concurrent appends.
        """
        df = self.read(table, partitions)
        self.folders -= self._folders_of(table, partitions)
        return df

    def as_commit(self, latest: Snapshot) -> dict:
        """Build the commit file content that applies these changes on top of ``latest``."""
        base = self._base
        layouts = _get_changed_entries(self.layouts, base.layouts)
        marks = _get_changed_entries(self.marks, base.marks)
        concurrent_partitions = {
            (folder.table, folder.partition) for folder in latest.folders ^ base.folders
        }
        added = self.folders - base.folders
        removed = base.folders - self.folders
        concurrent_marks = _get_changed_entries(latest.marks, base.marks)
        if (
            concurrent_partitions & self._replaced
            or removed - latest.folders
            or marks.keys() & concurrent_marks.keys()
        ):
            raise ConcurrentCommitError(
                f"Another writer changed the same data in {self.store.root}."
            )
        folders = (latest.folders - removed) | added
        inherited = _get_inherited_folders(latest, latest.version + 1)
        return {
            "added": sorted(folders - inherited),
            "removed": sorted(inherited - folders),
            "layouts": latest.layouts | layouts,
            "marks": latest.marks | marks,
        }


class TableStore:
    """The tables stored under the folder ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark, root)
        self._known = Snapshot(self, -1, set(), {}, {})

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        snapshot = self._known
        latest_version = self._latest_version(snapshot.version)
        last_full_listing = latest_version - latest_version % FULL_LISTING_INTERVAL
        for version in range(
            max(snapshot.version + 1, last_full_listing), latest_version + 1
        ):
            commit = json.loads(self.files.read_text(self._commit_path(version)))
            added, removed = (
                {DataFolder(*f) for f in commit[key]} for key in ("added", "removed")
            )
            folders = _get_inherited_folders(snapshot, version) - removed | added
            snapshot = Snapshot(
                self, version, folders, commit["layouts"], commit["marks"]
            )
        self._known = snapshot
        return snapshot

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    def save(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` in its own transaction and return the saved table."""
        with self.transaction() as txn:
            txn.replace(table, df, partition_by)
        return txn.read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes atomically, or discard them if it raises."""
        base = self.snapshot()
        txn = Transaction(base)
        yield txn
        base_state = (base.folders, base.layouts, base.marks)
        if (txn.folders, txn.layouts, txn.marks) == base_state:
            return
        for attempt in range(_MAX_COMMIT_ATTEMPTS):
            latest = self.snapshot()
            commit = json.dumps(txn.as_commit(latest))
            if self.files.create_text(self._commit_path(latest.version + 1), commit):
                return
            time.sleep(random.uniform(0, attempt * _BACK_OFF_SECONDS))
        raise ConcurrentCommitError(
            f"Other writers keep taking the next commit number of {self.root}."
        )

    def repack(self, table: str, partitions: Collection[str] | None = None) -> None:
        """Compact the small folders appended by batches, without changing any rows."""
        with self.transaction() as txn:
            df = txn.take_out(table, partitions).hint("rebalance")
            layout = txn.layouts[table]
            txn.append(table, df, layout["partition_by"], layout["format"])

    def unused_folders(self) -> list[str]:
        """List write folders that are no longer referenced or were never committed.

        They are safe to delete once they are older than the longest-running reader and writer.
        """
        snapshot = self.snapshot()
        referenced = {tuple(folder.path.split("/")[:2]) for folder in snapshot.folders}
        return [
            f"{self.root}/{table}/{write_folder}"
            for table in sorted(snapshot.layouts)
            for write_folder in self.files.subfolders(f"{self.root}/{table}")
            if (table, write_folder) not in referenced
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _latest_version(self, version: int) -> int:
        """Find the latest commit by exponential search, which relies on versions being contiguous."""
        step = 1
        while step:
            if self.files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _build_table_layout(
    schema: StructType, partition_by: str | None, file_format: str
) -> dict:
    schema_json = schema.toNullable().jsonValue()
    return {"schema": schema_json, "partition_by": partition_by, "format": file_format}


def _get_changed_entries(entries: dict, previous: dict) -> dict:
    return {
        name: value for name, value in entries.items() if previous.get(name) != value
    }


def _get_inherited_folders(previous: Snapshot, version: int) -> set[DataFolder]:
    """Return the folders that commit ``version`` inherits without listing them."""
    return previous.folders if version % FULL_LISTING_INTERVAL else set()


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """Create an empty store in the shared working folder for the output of a single run."""
    return TableStore(spark, new_folder(spark, purpose))
