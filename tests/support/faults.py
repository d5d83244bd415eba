"""Fault injection for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from edgemeter.sinks.table_store import TableStore, Transaction


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class CrashingStore(TableStore):
    """A store that shares the tables of ``store`` and crashes just before or after its first commit."""

    def __init__(self, store: TableStore, after_commit: bool):
        super().__init__(store.spark, store.root)
        self._after_commit = after_commit

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        with super().transaction() as txn:
            yield txn
            if not self._after_commit:
                raise SimulatedCrash
        raise SimulatedCrash
