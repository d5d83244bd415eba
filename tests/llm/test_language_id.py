import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from edgemeter.llm.jobs import predicted_languages
from edgemeter.llm.language_id import (
    identify_languages,
    filter_identified,
    learn_profiles,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    executed_plan,
    make_random_text,
    make_texts_df,
)
from tests.support.rows import make_df, collect_sorted_rows, write_rows

ALPHABETS = {"aa": "abcdefg", "el": "αβγδεζη", "zh": "的一是不了人我"}
LABELLED_TEXTS = [
    (make_random_text(seed, 200, ALPHABETS[lang]), lang)
    for lang in ALPHABETS
    for seed in "xy"
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "aa"), ("unlabelled", None), ("123", "digits")]
    return learn_profiles(
        make_df(spark, "text string, lang string", LABELLED_TEXTS + invalid_rows)
    )


def reference_profile(text: str) -> np.ndarray:
    def encode_letter(letter: str, position: int) -> np.ndarray:
        digest = hashlib.shake_128(b"%d" % ord(letter)).digest(256)
        return np.roll(
            1 - 2.0 * np.unpackbits(np.frombuffer(digest, np.uint8)), 8 * position
        )

    letters = [c.lower()[0] if c.isalpha() else "\0" for c in f" {text} "]
    trigram_counts = Counter(
        trigram
        for trigram in zip(letters, letters[1:], letters[2:])
        if trigram[1] != "\0"
    )
    profile = sum(
        round(4 * count**0.5)
        * encode_letter(a, 0)
        * encode_letter(b, 1)
        * encode_letter(c, 2)
        for (a, b, c), count in trigram_counts.items()
    )
    return profile / np.linalg.norm(profile)


def test_scores_match_cosine_similarity_of_trigram_profiles(spark, profiles):
    texts = [
        make_random_text(3, 40, alphabet).title() + " 12, x!"
        for alphabet in ALPHABETS.values()
    ]
    predictions = collect_sorted_rows(
        identify_languages(make_texts_df(spark, texts), profiles)
    )
    assert profiles.languages == [row[2] for row in predictions] == list(ALPHABETS)
    for _, text, lang, score in predictions:
        lang_profile = reference_profile(
            " ".join(text for text, label in LABELLED_TEXTS if label == lang)
        )
        assert score == pytest.approx(reference_profile(text) @ lang_profile, abs=1e-8)


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    rows = predicted_languages(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == corpus[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(corpus) and np.mean(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, make_random_text(n, 30), "leak" if zlib.crc32(b"%d" % n) % 4 == 2 else "aa")
        for n in range(40)
    ]
    write_rows(
        tmp_path / "documents.parquet", "doc_id long, text string, lang string", rows
    )
    assert {
        row.lang_pred for row in predicted_languages(spark, str(tmp_path)).collect()
    } == {"aa"}


def test_long_text_is_not_truncated(spark, profiles):
    text = "abc defg " * 70_000 + make_random_text(1, 60_000, ALPHABETS["el"])
    assert (
        identify_languages(make_texts_df(spark, [text]), profiles).first().lang_pred
        == "el"
    )


def test_chunk_boundaries_do_not_affect_scores(spark, profiles):
    text = make_random_text(1, 50, ALPHABETS["aa"])
    padded_texts = ["." * (2**21 - shift) + text for shift in (1, 2, 100)]
    result_df = identify_languages(
        make_texts_df(spark, [text, *padded_texts]), profiles
    )
    assert len(set(collect_sorted_rows(result_df, "lang_pred", "score"))) == 1


def test_texts_without_letters_are_undetermined_and_dropped(spark, profiles):
    docs_df = make_texts_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            make_random_text(1, 9, "abc"),
            make_random_text(1, 90, "абвгд"),
        ],
    )
    predictions = collect_sorted_rows(
        identify_languages(docs_df, profiles), "doc_id", "lang_pred", "score"
    )
    assert [
        doc_id for doc_id, lang, score in predictions if (lang, score) == ("und", 0)
    ] == [0, 1, 2, 4]
    assert all(0 <= score <= 1 for _, _, score in predictions)
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            filter_identified(docs_df, profiles), "doc_id"
        )
    ]
    assert retained_ids == [
        doc_id for doc_id, _, score in predictions if score >= profiles.chance_score
    ]
    assert 6 in retained_ids and 7 not in retained_ids
    assert collect_sorted_rows(
        filter_identified(docs_df, profiles, min_score=0.15), "doc_id"
    ) == [(6,)]


def test_handles_conflicting_columns_and_duplicate_rows_without_shuffle(
    spark, profiles
):
    docs_df = make_df(
        spark, "text string, score string, row int, found int", [("abc", "x", 1, 2)] * 2
    )
    result_df = identify_languages(docs_df, profiles)
    assert result_df.columns == ["text", "score", "row", "found", "lang_pred"]
    assert (
        collect_sorted_rows(result_df, "lang_pred", "row", "found")
        == [("aa", 1, 2)] * 2
    )
    assert (
        "Exchange" not in executed_plan(result_df)
        and executed_plan(result_df).count("predict(") == 1
    )


def test_predicts_undetermined_when_training_set_is_empty(spark):
    empty_df = make_df(spark, "text string, lang string", [])
    profiles = learn_profiles(empty_df)
    assert identify_languages(empty_df, profiles).collect() == []
    assert collect_sorted_rows(
        identify_languages(make_texts_df(spark, ["a"]), profiles)
    ) == [(0, "a", "und", 0)]
