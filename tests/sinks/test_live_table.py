from pathlib import Path

import pyarrow.parquet as pq

from edgemeter.sinks.live_table import LiveTable, replace_rows_by_key
from edgemeter.sinks.table_store import TableStore
from edgemeter.streaming.runner import BatchId, commit_once
from tests.support.rows import make_df, collect_sorted_rows


def test_merge_bounds_write_amplification_and_folder_count(spark, store):
    table = LiveTable("table", partition_by="day", max_layers=4)
    num_batches = 24
    batch_size = 1000
    for batch_id in range(num_batches):
        keys_df = spark.range(batch_id * batch_size, (batch_id + 1) * batch_size, 1, 1)
        with store.transaction() as txn:
            table.merge(txn, keys_df.selectExpr("xxhash64(id) AS key", "'mon' AS day"))
        assert len(store.snapshot().folders) <= 4
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in Path(store.root).rglob("*.parquet")
    )
    assert (
        store.read("table").count()
        == store.read("table").distinct().count()
        == num_batches * batch_size
    )
    assert rows_written <= 3 * num_batches * batch_size


def test_batch_is_retried_after_conflict_with_concurrent_compaction(spark, store):
    store.save("table", spark.range(1))
    pending_compactors = [TableStore(spark, store.root)]

    def update(txn, batch_df) -> None:
        LiveTable("table", max_layers=1).merge(txn, batch_df)
        if pending_compactors:
            pending_compactors.pop().repack("table")

    assert commit_once(store, update, spark.range(1, 2), BatchId("stream", 0))
    assert collect_sorted_rows(store.read("table")) == [(0,), (1,)]


def test_replace_rows_by_key_rewrites_only_changed_partitions(spark, store):
    def replace_and_get_changed_partitions(*rows: tuple) -> set[str]:
        snapshot_before = store.snapshot()
        with store.transaction() as txn:
            replace_rows_by_key(
                txn, "table", "day", keys_df, make_df(spark, schema, rows)
            )
        return {
            folder.partition
            for folder in store.snapshot().folders ^ snapshot_before.folders
        }

    schema = "name string, amount int, day string"
    keys_df = make_df(spark, "name string", [("a",)])
    rows = [("a", None, "mon"), ("a", 1, "tue"), ("b", 1, "tue")]
    store.save("table", make_df(spark, schema, rows), "day")
    assert replace_and_get_changed_partitions(*rows[:2]) == set()
    assert replace_and_get_changed_partitions(rows[0], ("a", 2, "tue")) == {"tue"}
    assert replace_and_get_changed_partitions(("a", 2, "tue")) == {"mon"}
    assert collect_sorted_rows(store.read("table")) == [
        ("a", 2, "tue"),
        ("b", 1, "tue"),
    ]
