from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgemeter.llm.jobs import mixed_sources, standard_mix
from edgemeter.llm.mixing import capped_targets, mix_sources, sainte_lague, source_names
from tests.llm.support import get_shuffle_row_counts, words
from tests.support.rows import make_df, collect_sorted_rows

SOURCE_TEXTS_SCHEMA = "doc_id long, text string, source string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=7).filter(any), st.integers(0, 60)
)
def test_sainte_lague_allocates_seats_by_highest_quotient(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)), key=lambda n: Fraction(votes[n], 2 * expected[n] + 1)
            )
        ] += 1
    assert sainte_lague(votes, seats) == expected


def test_capped_targets_redistributes_excess():
    assert capped_targets([1, 2, 3, 0], [900, 210, 30, 50], 600) == [360, 210, 30, 0]
    assert capped_targets([1, 1], [3, 0], 10) == [3, 0]


def test_sample_source_token_counts_approximate_targets(spark, corpus_dir, corpus):
    rows = mixed_sources(spark, corpus_dir).collect()
    sampled_tokens, targets = Counter(), {}
    for row in rows:
        assert (
            row.size == len(words(corpus[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        sampled_tokens[corpus[row.doc_id]["source"]] += row.taken
        targets[corpus[row.doc_id]["source"]] = row.target
    tokens_per_weight = sum(row.size for row in rows) / sum(
        1 + n % 3 for n in range(len(targets))
    )
    for index, source in enumerate(sorted(targets)):
        assert targets[source] == pytest.approx(tokens_per_weight * (1 + index % 3))
        assert sampled_tokens[source] == pytest.approx(targets[source], rel=0.005)


def test_spans_fill_shard_quotas_and_match_documents_and_corpus(spark):
    rows = [(n, "w " * (1 + n % 50), "abbbbbbc"[n % 8]) for n in range(800)]
    docs_df = make_df(spark, SOURCE_TEXTS_SCHEMA, rows)
    weights = {"a": 5, "b": 2, "c": 1.5}
    mix = mix_sources(docs_df, weights, shards=4)
    tokens_by_shard = Counter()
    tokens_by_doc = Counter()
    for span in mix.spans.collect():
        tokens_by_shard[span.source, span.shard] += span.length
        tokens_by_doc[span.doc_id] += span.length
    for (source, shard), tokens in tokens_by_shard.items():
        assert 0 <= mix.quotas[source][shard] * mix.block_size - tokens < mix.block_size
    assert all(max(quotas) - min(quotas) <= 2 for quotas in mix.quotas.values())

    documents = mix.documents.collect()
    assert tokens_by_doc == Counter({row.doc_id: row.taken for row in documents})
    expected_copies = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in documents}
    )
    assert Counter(row.doc_id for row in mix.corpus.collect()) == expected_copies
    assert collect_sorted_rows(
        mix_sources(docs_df.repartition(5), weights).documents
    ) == collect_sorted_rows(mix.documents)
    assert collect_sorted_rows(
        mix_sources(docs_df, weights, seed=1).documents
    ) != collect_sorted_rows(mix.documents)


def test_mixes_corpus_without_shuffling_most_rows(spark):
    docs_df = make_df(
        spark,
        SOURCE_TEXTS_SCHEMA,
        [(n, "w " * (1 + n % 9), "aab"[n % 3]) for n in range(6000)],
    )
    mix = mix_sources(docs_df, {"a": 1, "b": 3})
    expected_copies = {
        row.doc_id: int(row.taken / row.size + 0.5) for row in mix.documents.collect()
    }
    assert Counter(row.doc_id for row in mix.corpus.collect()) == Counter(
        expected_copies
    )
    assert max(get_shuffle_row_counts(mix.corpus)) < 300


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "é"),
        (2, " ", "é"),
        (None, "w " * 200_000, "Z"),
        *[(3, "a b", None)] * 2,
    ]
    docs_df = make_df(
        spark,
        f"{SOURCE_TEXTS_SCHEMA}, size string, lane int",
        [(*row, "big", 7) for row in rows],
    )
    assert source_names(docs_df) == ["Z", "é", None]
    mix = standard_mix(docs_df)
    assert collect_sorted_rows(
        mix.documents, "doc_id", "size", "source_size", "target", "taken", "lane"
    ) == [
        (None, 200_000, 200_000, 199_992, 199_992, 7),
        (1, 0, 0, 0, 0, 7),
        (2, 0, 0, 0, 0, 7),
        *[(3, 2, 4, 12, 6, 7)] * 2,
    ]
    assert collect_sorted_rows(mix.corpus, "doc_id", "size") == [
        (None, "big"),
        *[(3, "big")] * 6,
    ]
    assert collect_sorted_rows(mix_sources(docs_df, {None: 1}).corpus, "doc_id") == [
        (3,),
        (3,),
    ]


def test_handles_empty_input(spark):
    mix = standard_mix(make_df(spark, SOURCE_TEXTS_SCHEMA, []))
    assert mix.documents.collect() == mix.spans.collect() == mix.corpus.collect() == []
