import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from edgemeter.errors import ConcurrentCommitError, MeteringError
from edgemeter.functions.measures import sum_columns
from edgemeter.sinks.live_table import LiveTable
from edgemeter.sinks.table_store import FULL_LISTING_INTERVAL, TableStore
from tests.support.faults import SimulatedCrash
from tests.support.rows import make_df, collect_sorted_rows


@pytest.fixture
def days(spark):
    return lambda *rows: make_df(spark, "day string, amount bigint", rows)


def reopen_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, store.root)


def test_writes_are_visible_to_other_readers_only_after_commit(store, days):
    with store.transaction() as txn:
        txn.append("one", days(("mon", 1)))
        txn.append("two", days(("mon", 2)), "day")
        assert collect_sorted_rows(txn.read("one")) == [("mon", 1)]
        with pytest.raises(MeteringError, match="No table 'one'"):
            reopen_store(store).read("one")
    assert collect_sorted_rows(reopen_store(store).read("two")) == [("mon", 2)]


def test_aborted_transaction_leaves_table_unchanged_and_orphans_its_folder(store, days):
    store.save("table", days(("mon", 1)))
    with pytest.raises(SimulatedCrash), store.transaction() as txn:
        txn.replace("table", days(("tue", 2)))
        raise SimulatedCrash
    assert collect_sorted_rows(store.read("table")) == [("mon", 1)]
    (orphaned_folder,) = store.unused_folders()
    assert collect_sorted_rows(store.spark.read.parquet(orphaned_folder)) == [
        ("tue", 2)
    ]


def test_replaces_only_written_or_cleared_partitions(store, days):
    store.save("table", days(("mon", 1), ("tue", 2), ("wed", 3)), "day")
    snapshot_before = store.snapshot()
    with store.transaction() as txn:
        txn.replace_partitions(
            "table", days(("tue", 20), ("thu", 4)), "day", clear=["wed"]
        )
    assert collect_sorted_rows(store.read("table")) == [
        ("mon", 1),
        ("thu", 4),
        ("tue", 20),
    ]
    assert collect_sorted_rows(
        store.snapshot().since(snapshot_before).read("table")
    ) == [("thu", 4), ("tue", 20)]
    assert collect_sorted_rows(snapshot_before.read("table", ["tue"])) == [("tue", 2)]


def test_partition_values_support_special_characters(store, days):
    store.save("table", days(("a/b=c%*[", 1), ("007", 2)), "day")
    assert collect_sorted_rows(store.snapshot().read("table", ["a/b=c%*["])) == [
        ("a/b=c%*[", 1)
    ]
    assert collect_sorted_rows(store.snapshot().read("table", ["007"])) == [("007", 2)]


def test_declared_table_reads_as_empty(store):
    with store.transaction() as txn:
        txn.declare("table", "day string, amount bigint")
    assert store.read("table").dtypes == [("day", "string"), ("amount", "bigint")]
    assert store.read("table").isEmpty()
    assert store.unused_folders() == []


def test_concurrent_writes_to_different_partitions_both_commit(store, days):
    store.save("table", days(("mon", 1)), "day")
    with store.transaction() as txn:
        txn.replace_partitions("table", days(("mon", 10)), "day")
        with reopen_store(store).transaction() as concurrent_txn:
            concurrent_txn.append("table", days(("tue", 2)), "day")
            concurrent_txn.marks["quick"] = 1
    assert collect_sorted_rows(store.read("table")) == [("mon", 10), ("tue", 2)]
    assert store.snapshot().marks == {"quick": 1}


def test_partition_overwrite_conflicts_with_concurrent_append(store, days):
    store.save("table", days(("mon", 1)), "day")
    with pytest.raises(ConcurrentCommitError), store.transaction() as txn:
        txn.replace_partitions("table", days(("mon", 10)), "day")
        with reopen_store(store).transaction() as concurrent_txn:
            concurrent_txn.append("table", days(("mon", 2)), "day")
    assert collect_sorted_rows(store.read("table")) == [("mon", 1), ("mon", 2)]


def test_rewrite_preserves_concurrently_appended_rows(store, days):
    store.save("table", days(("mon", 1)), "day")
    with store.transaction() as txn:
        txn.append("table", txn.take_out("table"), "day")
        with reopen_store(store).transaction() as concurrent_txn:
            concurrent_txn.append("table", days(("mon", 2)), "day")
    assert collect_sorted_rows(store.read("table")) == [("mon", 1), ("mon", 2)]


def test_concurrent_rewrites_of_same_rows_conflict(store, days):
    for amount in (1, 1):
        with store.transaction() as txn:
            txn.append("table", days(("mon", amount)), file_format="json")
    with pytest.raises(ConcurrentCommitError), store.transaction() as rewrite_txn:
        rewrite_txn.append("table", rewrite_txn.take_out("table"), file_format="json")
        reopen_store(store).repack("table")
    assert collect_sorted_rows(store.read("table")) == [("mon", 1)] * 2
    assert [path[-5:] for path in store.read("table").inputFiles()] == [".json"]


def test_concurrent_updates_to_same_progress_marker_conflict(store):
    with pytest.raises(ConcurrentCommitError), store.transaction() as txn:
        txn.marks["batch"] = 0
        with reopen_store(store).transaction() as concurrent_txn:
            concurrent_txn.marks["batch"] = 0


@pytest.mark.parametrize(("hard_links", "commits"), [(True, 150), (False, 40)])
def test_concurrent_writers_do_not_lose_acknowledged_commits(
    store, hard_links, commits
):
    def write(writer_id: str) -> None:
        writer_store = reopen_store(store)
        writer_store.files.has_hard_links = hard_links
        for i in range(commits):
            with writer_store.transaction() as txn:
                txn.marks[f"{writer_id}{i}"] = i

    with ThreadPoolExecutor() as pool:
        list(pool.map(write, "ab"))
    snapshot = reopen_store(store).snapshot()
    assert len(snapshot.marks) == snapshot.version + 1 == 2 * commits


def test_concurrent_draft_blocks_create_until_stale_without_hard_links(store, tmp_path):
    store.files.has_hard_links = False
    concurrent_draft = tmp_path / "_drafts" / "commit.rival"
    concurrent_draft.parent.mkdir()
    concurrent_draft.touch()
    assert not store.files.create_text(f"{tmp_path}/commit", "mine")
    os.utime(concurrent_draft, (0, 0))
    assert store.files.create_text(f"{tmp_path}/commit", "mine")
    assert list(concurrent_draft.parent.iterdir()) == [concurrent_draft]


def test_reopened_store_reads_only_recent_commits(store, days):
    store.save("table", days(("mon", 1)))
    for batch_id in range(FULL_LISTING_INTERVAL + 3):
        with store.transaction() as txn:
            txn.marks["batch"] = batch_id
    # Corrupt an old commit so that any attempt to read it fails.
    Path(store.root, "_commits", "0000000001.json").write_text("damaged")

    snapshot = reopen_store(store).snapshot()
    assert snapshot.marks == {"batch": FULL_LISTING_INTERVAL + 2}
    assert collect_sorted_rows(snapshot.read("table")) == [("mon", 1)]


def test_live_table_compacts_partition_exceeding_max_layers(store, days):
    table = LiveTable(
        "table", lambda df: df.groupBy("day").agg(*sum_columns("amount")), "day", 2
    )
    layer_counts = []
    for batch in ([("mon", 1), ("tue", 5)], [("mon", 2)], [("mon", 4)]):
        with store.transaction() as txn:
            table.merge(txn, days(*batch))
        layer_counts.append(store.snapshot().partitions("table")["mon"])
    assert layer_counts == [1, 2, 1]
    assert collect_sorted_rows(store.read("table")) == [("mon", 7), ("tue", 5)]
