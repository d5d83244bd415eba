import pyarrow.parquet as pq
import pytest

from edgemeter.llm.jobs import deduplicated_lines
from edgemeter.llm.line_dedup import LineIndex, dedup_batch, dedup_lines, line_hashes
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_matches_definition,
    executed_plan,
    make_random_text,
    make_texts_df,
)
from tests.support.rows import make_df, collect_sorted_rows


def test_sample_matches_sql_definition(spark, corpus_dir):
    assert_matches_definition(deduplicated_lines, spark, corpus_dir)


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_line_in_lowest_doc_id_regardless_of_batching(spark, batches):
    long_line = make_random_text(1, 100_000)
    uppercase_line = " \tSUBSCRIBE NOW\r"
    cases = [
        (-5, "Subscribe now\nSubscribe now\nnine ünïs\nten ünïcös", None, 4, 0),
        (
            1,
            f"{uppercase_line}\nnine ünïs\nten ünïcös\nten ÜnÏcÖs\n",
            "nine ünïs\nten ÜnÏcÖs\n",
            5,
            2,
        ),
        (2, "subscribe now\nsubscribe now", "", 2, 2),
        (3, " subscribe now", None, 1, 0),
        (4, "", None, 1, 0),
        (5, None, None, 1, 0),
        (6, long_line, None, 1, 0),
        (7, "a repeated row\nsubscribe now", "a repeated row", 2, 1),
        (7, "a repeated row\nsubscribe now", "a repeated row", 2, 1),
        (2**63 - 1, f"{long_line}\n{long_line} more", f"{long_line} more", 2, 1),
        (None, "subscribe now", None, 1, 0),
    ]
    result_df = dedup_lines(
        make_df(spark, TEXTS_SCHEMA, [case[:2] for case in cases]), batches=batches
    )
    expected = [
        (doc_id, text if deduped is None else deduped, *counts)
        for doc_id, text, deduped, *counts in cases
    ]
    assert collect_sorted_rows(result_df) == [expected[-1], *expected[:-1]]


def test_handles_conflicting_columns_and_empty_input(spark):
    schema = f"{TEXTS_SCHEMA}, owned int, kept int, row int, n_lines string"
    result_df = dedup_lines(make_df(spark, schema, [(1, "a\nb", 2, 3, 4, "x")]))
    assert collect_sorted_rows(result_df) == [(1, "a\nb", 2, 3, 4, 2, 0)]
    assert dedup_lines(make_texts_df(spark, [])).collect() == []


def test_batches_are_compacted_into_sorted_runs_and_can_be_replayed(spark, tmp_path):
    def process_batch(batch_id):
        docs_df = make_df(
            spark,
            TEXTS_SCHEMA,
            [(9 - batch_id, f"a shared footer\nthe text of batch {batch_id}")],
        )
        return dedup_batch(
            docs_df, LineIndex(spark, str(tmp_path), 2, fan_in=2), batch_id
        ).first()

    assert [process_batch(batch_id).n_dropped for batch_id in range(5)] == [
        0,
        1,
        1,
        1,
        1,
    ]
    assert (
        process_batch(0).n_dropped == 0
        and process_batch(3).text == "the text of batch 3"
    )
    with pytest.raises(ValueError, match="Batch 5"):
        process_batch(6)

    index = LineIndex(spark, str(tmp_path), 2)
    runs = index.runs(4)
    assert [run["level"] for run in runs] == [2, 0]
    files = (tmp_path / runs[0]["name"]).glob("*.parquet")
    buckets = [pq.read_table(file)["line_hash"].to_pylist() for file in files]
    assert sum(map(len, buckets)) == 5 and all(
        hashes == sorted(hashes) for hashes in buckets
    )

    plan = executed_plan(
        index.unseen(line_hashes(make_texts_df(spark, ["something new"])), runs)
    )
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
