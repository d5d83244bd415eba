import random

import pytest
from pyspark.sql.functions import lit

from edgemeter.llm.jobs import deduplicated_passages, read_corpus_table
from edgemeter.llm.substring_dedup import (
    dedup_substrings,
    longest_repeats,
    window_lengths,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_matches_definition,
    executed_plan,
    make_random_text,
    make_texts_df,
    words,
)
from tests.support.rows import make_df, collect_sorted_rows


def reference_dedup(texts: list, length: int) -> list[list[str]]:
    seen, deduped = set(), []
    for tokens in map(words, texts):
        removed_positions = set()
        for start in range(len(tokens) - length + 1):
            window = tuple(tokens[start : start + length])
            if window in seen:
                removed_positions.update(range(start, start + length))
            seen.add(window)
        deduped.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in removed_positions
            ]
        )
    return deduped


def test_window_lengths_double_up_to_passage_length():
    assert [window_lengths(n) for n in (1, 20, 50)] == [
        (1,),
        (5, 10, 20),
        (4, 7, 13, 25, 50),
    ]


def test_sample_matches_sql_definition(spark, corpus_dir):
    assert_matches_definition(deduplicated_passages, spark, corpus_dir)


@pytest.mark.parametrize("length", [3, 20, 27])
def test_spliced_periodic_and_edge_case_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    source_words = make_random_text(0, 400).split()
    texts = [*EDGE_CASE_TEXTS, "la " * 100, "tick tock " * 11, "x " * (length + 1)]
    for n in range(80):
        starts = rng.choices(range(380), k=3)
        passages = [
            " ".join(source_words[start : start + rng.randint(length - 2, length + 9)])
            for start in starts
        ]
        texts.append(f"\n{make_random_text(n + 1, rng.randrange(4))}\t ".join(passages))
    texts += [" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(5)]
    actual = collect_sorted_rows(
        dedup_substrings(make_texts_df(spark, texts).repartition(3), length)
    )
    assert [words(row[1]) for row in actual] == reference_dedup(texts, length)
    for (_, deduped_text, n_words, n_removed, _), text in zip(
        actual, texts, strict=True
    ):
        assert n_words == len(words(text)) == len(words(deduped_text)) + n_removed


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    passage = make_random_text(1, 20)
    long_text = make_random_text(2, 900_000)
    rows = [
        (1, f"{long_text} {passage}"),
        (2, f"Title:\n\n{passage} The\tend."),
        (None, passage),
        (3, None),
    ]
    rows += [(4, make_random_text(3, 30))] * 2
    docs_df = make_df(
        spark,
        f"{TEXTS_SCHEMA}, starts int, removed int",
        [(*row, 7, 0) for row in rows],
    )
    deduped_df = dedup_substrings(docs_df.withColumn("meta.lang", lit("xx")))
    assert deduped_df.columns[-3:] == ["removed", "starts", "meta.lang"]
    assert collect_sorted_rows(deduped_df) == [
        (None, passage, 20, 0, [], 7, "xx"),
        (1, f"{long_text} {passage}", 900_020, 0, [], 7, "xx"),
        (2, "Title:\n\nThe\tend.", 23, 20, [(1, 21)], 7, "xx"),
        (3, None, 0, 0, [], 7, "xx"),
        *[(4, make_random_text(3, 30), 30, 0, [], 7, "xx")] * 2,
    ]


def test_texts_with_same_doc_id_are_deduplicated_by_content(spark):
    duplicate_text = make_random_text(1, 60)
    unique_text = make_random_text(2, 60)
    passage = make_random_text(3, 20)
    rows = [
        (1, duplicate_text),
        (2, duplicate_text),
        (2, unique_text),
        (3, f"{passage} left"),
        (3, f"{passage} right"),
    ]
    actual = collect_sorted_rows(
        dedup_substrings(make_df(spark, TEXTS_SCHEMA, rows)),
        "doc_id",
        "n_removed",
        "text",
    )
    assert actual[:3] == [(1, 0, duplicate_text), (2, 0, unique_text), (2, 60, "")]
    assert actual[3:] in (
        [(3, 0, f"{passage} left"), (3, 20, "right")],
        [(3, 0, f"{passage} right"), (3, 20, "left")],
    )


def test_text_shuffle_is_reused_across_levels(spark, sample_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = str(sample_data / "sf0.001")
    all_columns_df = dedup_substrings(read_corpus_table(session, data_dir))
    for plan in map(
        executed_plan, [deduplicated_passages(session, data_dir), all_columns_df]
    ):
        assert (plan.count("SortMergeJoin"), plan.count("ReusedExchange")) == (3, 2)


def test_handles_empty_input(spark):
    assert dedup_substrings(make_texts_df(spark, [])).collect() == []


def test_longest_repeats_doubles_window_until_no_candidates_remain(spark):
    texts = [
        f"{make_random_text(n, 10)} {make_random_text(-size, size)}"
        for n, size in enumerate([19, 39, 95] * 2)
    ]
    result_df = longest_repeats(make_texts_df(spark, texts))
    assert collect_sorted_rows(result_df) == [(1, 20), (2, 80), (4, 20), (5, 80)]
