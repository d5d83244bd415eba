import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from edgemeter.llm.cutting_stock import solve_knapsack, plan_patterns, solve_relaxation
from edgemeter.llm.jobs import TOKENIZER_FILE, packed_pieces, standard_packing
from edgemeter.llm.packing import assemble_sequences, pack_documents
from edgemeter.llm.tokenizing import token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    make_random_text,
    make_texts_df,
)
from tests.support.rows import make_df, collect_sorted_rows


def reference_token_ids(
    texts: list, tokenizer_file: str = TOKENIZER_FILE
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def check_contiguous_coverage(
    pieces: list, key_col: str, offset_col: str
) -> dict[int, int]:
    """Assert that each key's pieces are contiguous from 0 and return the total length per key."""
    spans_by_key = defaultdict(list)
    for piece in pieces:
        spans_by_key[piece[key_col]].append((piece[offset_col], piece.length))
    totals = {}
    for key, spans in spans_by_key.items():
        *starts, totals[key] = accumulate(
            (length for _, length in sorted(spans)), initial=0
        )
        assert starts == sorted(start for start, _ in spans)
    return totals


def make_token_ids_df(spark, lengths: list[int]):
    return make_df(
        spark, "doc_id long, ids binary", enumerate(b"\7\0\0\0" * n for n in lengths)
    )


def test_knapsack_finds_optimal_pattern():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.2, 0.37, -0.1, 0.8])
    optimum = max(
        prices @ counts
        for counts in product(range(8), repeat=4)
        if sizes @ counts <= 23
    )
    value, counts = solve_knapsack(sizes, prices, 23)
    assert value == pytest.approx(optimum) == prices @ counts and sizes @ counts <= 23


def test_lp_relaxation_matches_textbook_optimum():
    # Chvátal, "Linear Programming", chapter 13: the optimum is 452.25 rolls.
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(np.array([14, 31, 36, 45]), demand, 100)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)


def test_patterns_beat_first_fit_decreasing_on_its_worst_case():
    # First-fit decreasing needs 11 sequences for every 9 in the optimal packing.
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert (
        sum(pattern_count for _, pattern_count in plan_patterns(histogram, 100))
        == 9 * 10**9
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.data(), st.sampled_from([1, 7, 300, 2048]))
def test_patterns_cover_every_piece_exactly_once(data, capacity):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**10))
    )
    packed_counts = Counter()
    for lengths, pattern_count in plan_patterns(histogram, capacity):
        assert 0 < sum(lengths) <= capacity
        packed_counts.update(
            {length: n * pattern_count for length, n in Counter(lengths).items()}
        )
    assert packed_counts == histogram


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's ΟΔΟΣ 's e ́é <|endoftext|>x 3.14\x0bdon't",
        make_random_text(1, 9000),
    ]
    ids_col = token_ids(
        col("text"), os.path.join(os.environ["TOKENIZER_DIR"], name), 1, by_word
    )
    actual = collect_sorted_rows(make_texts_df(spark, texts).select("doc_id", ids_col))
    assert [bytes(ids) for _, ids in actual] == reference_token_ids(texts, name)


def test_packs_each_sample_token_once_with_low_padding(spark, corpus_dir, corpus):
    pieces = packed_pieces(spark, corpus_dir).collect()
    ids_by_doc = dict(
        zip(corpus, reference_token_ids([row["text"] for row in corpus.values()]))
    )
    assert check_contiguous_coverage(pieces, "doc_id", "start") == {
        doc_id: len(ids) // 4 for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces:
        piece_bytes = ids_by_doc[piece.doc_id][
            4 * piece.start : 4 * (piece.start + piece.length)
        ]
        assert (piece.ids_crc32, 4 * piece.doc_tokens) == (
            zlib.crc32(piece_bytes),
            len(ids_by_doc[piece.doc_id]),
        )
    sequence_lengths = check_contiguous_coverage(pieces, "sequence_id", "offset")
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 2048
    )
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
    assert len(pieces) < 1.03 * sum(-(-len(ids) // 8192) for ids in ids_by_doc.values())


@pytest.mark.parametrize(("max_padding", "sequences"), [(1, 64), (0.03, 36)])
def test_splits_short_documents_only_when_padding_exceeds_limit(
    spark, max_padding, sequences
):
    pieces = pack_documents(
        make_token_ids_df(spark, [9] * 64), col("ids"), 16, max_padding
    ).collect()
    assert check_contiguous_coverage(pieces, "doc_id", "start") == dict.fromkeys(
        range(64), 9
    )
    assert len(check_contiguous_coverage(pieces, "sequence_id", "offset")) == sequences


@pytest.mark.parametrize(("tokens", "padding"), [(4, 0), (5, 11)])
def test_pads_sequences_unless_length_is_power_of_two(spark, tokens, padding):
    pieces_df = pack_documents(make_token_ids_df(spark, [16 + tokens]), col("ids"), 16)
    assert collect_sorted_rows(
        assemble_sequences(pieces_df, 16, pad_id=2), "n_tokens", "ids", "documents"
    ) == [
        (tokens, b"\7\0\0\0" * tokens + b"\2\0\0\0" * padding, [(0, 0)]),
        (16, b"\7\0\0\0" * 16, [(0, 0)]),
    ]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [(None, "a b"), (1, None), (2, ""), (3, "a"), (3, "a")]
    docs_df = make_df(
        spark, f"{TEXTS_SCHEMA}, length int, whole int", [(*row, 0, 0) for row in rows]
    )
    pieces = standard_packing(docs_df).collect()
    piece_counts = Counter((piece.doc_id, piece.length) for piece in pieces)
    assert piece_counts == {(None, 3): 1, (1, 1): 1, (2, 1): 1, (3, 2): 2}
    assert check_contiguous_coverage(pieces, "sequence_id", "offset") == {0: 9}
    assert standard_packing(make_texts_df(spark, [])).collect() == []
