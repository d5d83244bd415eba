import json

import pytest

import corpus_pipeline
from edgemeter.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    make_random_text,
)
from tests.llm.test_packing import reference_token_ids
from tests.support.rows import make_df, collect_sorted_rows, write_rows

CONFLICTING_COLUMNS_SCHEMA = (
    "score int, n_lines int, component_id int, taken int, row int, ids int"
)


def run_stages(spark, docs_df) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df)
    return results


def test_stage_outputs_propagate_to_packed_sequences(spark):
    footer = "\nplease feed office gnome"
    long_text = make_random_text(3, 4000)
    first_text = make_random_text(1, 1996)
    second_text = make_random_text(2, 1000)
    rows = [
        (1, first_text + footer, "a"),
        (2, second_text + footer, None),
        (3, long_text, "b"),
    ]
    rows += [(4, f"{long_text} again", "b"), (5, "12 34", "b"), (6, None, "b")]
    input_rows = [
        (doc_id, text, "xx", source, 0, *range(6)) for doc_id, text, source in rows
    ]
    docs_df = make_df(
        spark, f"{DOCUMENTS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}", input_rows
    )

    *intermediate_dfs, pieces_df = (
        identified_df,
        cleaned_df,
        deduped_df,
        mixed_df,
        _,
    ) = run_stages(spark, docs_df)

    assert all(df.dtypes == docs_df.dtypes for df in intermediate_dfs)
    assert {row[5:] for row in mixed_df.collect()} == {tuple(range(6))}
    assert collect_sorted_rows(identified_df, "doc_id") == [(1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars")[1] == (
        2,
        second_text,
        len(second_text),
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [(1,), (2,), (3,)]
    # The null source is capped at 3,000 of the 7,000 words; a and b split the rest 1:2.
    assert collect_sorted_rows(mixed_df, "doc_id") == [(1,), (2,), (2,), (2,), (3,)]
    tokens_by_doc = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    ids = reference_token_ids([first_text + footer, second_text, long_text])
    assert tokens_by_doc == {
        1: len(ids[0]) // 4,
        2: 3 * len(ids[1]) // 4,
        3: len(ids[2]) // 4,
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_nulls_duplicate_rows_and_edge_case_texts(spark, stage):
    rows = [
        (n, text, "xx", "a", 1)
        for n, text in enumerate([*EDGE_CASE_TEXTS, make_random_text(1, 50_000)])
    ]
    rows += [(None,) * 5, (None, make_random_text(2, 9), None, None, None), rows[-1]]
    result_df = stage(spark, make_df(spark, DOCUMENTS_SCHEMA, rows), "unused")
    assert len(EDGE_CASE_TEXTS) in {row.doc_id for row in result_df.collect()}


def test_language_filter_does_not_empty_unlabelled_corpus(spark):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, None, "a", 0) for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "unused")
    assert collect_sorted_rows(filtered_df, "doc_id") == [(3,), (5,)]


def test_all_stages_handle_empty_input(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").isEmpty()
    completion_markers = [
        json.loads(path.read_text()) for path in tmp_path.glob("work/*/finished.json")
    ]
    assert [marker["rows"] for marker in completion_markers] == [0] * len(
        corpus_pipeline.STAGES
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    write_rows(
        tmp_path / "documents.parquet", TEXTS_SCHEMA, [(n, "text") for n in range(6)]
    )
    data_dir = str(tmp_path)
    work_dir = tmp_path / "work"
    calls = []

    def filter_even_ids(spark, docs_df, sf_dir):
        calls.append("even")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_once(spark, docs_df, sf_dir):
        calls.append("flaky")
        return docs_df.filter(
            f"assert_true(doc_id < 4 OR {len(calls) > 2}) IS NULL AND doc_id > 0"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("flaky", fail_once)]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, data_dir, str(work_dir))
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, str(work_dir)), "doc_id"
    ) == [(2,), (4,)]
    assert calls == ["even", "flaky", "flaky"]
    assert json.loads((work_dir / "even" / "finished.json").read_text())["rows"] == 3

    (tmp_path / "other").mkdir()
    write_rows(tmp_path / "other" / "documents.parquet", TEXTS_SCHEMA, [])
    with pytest.raises(ValueError, match="choose another folder"):
        corpus_pipeline.run(spark, f"{data_dir}/other", str(work_dir))
    assert corpus_pipeline.run(spark, f"{data_dir}/other").isEmpty()


def test_cli_writes_full_length_sequences(spark, tmp_path, monkeypatch):
    texts = [make_random_text(n, 150) for n in range(30)]
    rows = [(n, text, "xx", "a", len(text)) for n, text in enumerate(texts)]
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    monkeypatch.setattr(
        "sys.argv", ["", "--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    )
    corpus_pipeline.main()
    sequences = spark.read.parquet(f"{tmp_path}/out").collect()
    assert {len(row.ids) for row in sequences} == {4 * 2048}
    assert (
        sum(row.n_tokens for row in sequences)
        == sum(map(len, reference_token_ids(texts))) // 4
    )
