import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from edgemeter.llm.hamming_trie import find_spanning_edges
from edgemeter.llm.jobs import simhash_groups
from edgemeter.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    ascii_lower,
    components,
    executed_plan,
    make_random_text,
    make_texts_df,
    words,
)
from tests.support.rows import make_df, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    tokens = words(ascii_lower(text or ""))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(n, n).title() for n in range(2, 9)),
        "Echo " * 70_000 + "end",
    ]
    actual = collect_sorted_rows(
        make_texts_df(spark, texts).select("doc_id", simhash(col("text")))
    )
    assert [bits % 2**64 for _, bits in actual] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(0, 9999), (4, 9999), (7, 9999), (4, 300)]
)
def test_trie_components_match_brute_force(spark, distance, task_rows):
    rng = random.Random(distance)

    def flip_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    values = {
        *centres,
        *(flip_bits(centre, distance + n % 2) for n, centre in enumerate(centres)),
    }
    values |= {flip_bits(centres[2], rng.randint(3, 6)) for _ in range(1200)}
    fingerprints = dict(enumerate(values))
    signed_rows = [(n, bits - (bits >> 63 << 64)) for n, bits in fingerprints.items()]
    fingerprints_df = make_df(spark, "id long, fingerprint long", signed_rows)
    edges = find_spanning_edges(fingerprints_df, distance, task_rows).collect()
    assert components(fingerprints, edges) == reference_groups(fingerprints, distance)


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    hypercube_df = spark.range(1 << 13).selectExpr("id", "id << 20 AS fingerprint")
    edges = find_spanning_edges(hypercube_df, 4).collect()
    assert len(edges) < 5 << 13 and set(components(range(1 << 13), edges).values()) == {
        0
    }


def test_sample_groups_match_brute_force(spark, corpus_dir, corpus):
    rows = simhash_groups(spark, corpus_dir).collect()
    for row in rows[:40]:
        assert (
            row.fingerprint == f"{reference_simhash(corpus[row.doc_id]['text']):016x}"
        )
    expected = reference_groups(
        {row.doc_id: int(row.fingerprint, 16) for row in rows}, 4
    )
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert len(set(expected.values())) < len(rows) == len(corpus)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_random_text(1, 3000)
    rows = [
        (5, text),
        (2, text.upper()),
        (2, text.upper()),
        (9, f"{text} more"),
        (7, make_random_text(2, 50)),
    ]
    rows += [(3, None), (4, " "), (None, text)]
    docs_df = make_df(
        spark,
        f"{TEXTS_SCHEMA}, component_id int, place int",
        [(*row, 0, 1) for row in rows],
    )
    groups = dict(
        collect_sorted_rows(near_duplicate_groups(docs_df), "doc_id", "component_id")
    )
    assert groups == {None: None, 2: 2, 3: 3, 4: 3, 5: 2, 7: 7, 9: 2}
    expected = [
        (None, text),
        (2, text.upper()),
        (3, None),
        (7, make_random_text(2, 50)),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, 0, 1) for row in expected
    ]


def test_texts_with_same_doc_id_are_deduplicated_by_content(spark):
    duplicate_text = f"a {make_random_text(1, 60)}"
    long_text = make_random_text(2, 3000)
    unrelated = [
        (2, f"y {make_random_text(3, 60)}"),
        (2, f"z {make_random_text(4, 60)}"),
    ]
    near_duplicates = [(3, long_text), (3, f"{long_text} more")]
    docs_df = make_df(
        spark,
        TEXTS_SCHEMA,
        [(1, duplicate_text), (2, duplicate_text), *unrelated, *near_duplicates],
    )
    *other_rows, last_row = collect_sorted_rows(drop_near_duplicates(docs_df))
    assert (
        other_rows == [(1, duplicate_text), *unrelated] and last_row in near_duplicates
    )


def test_duplicates_are_pruned_before_shuffle_with_deterministic_tiebreak(spark):
    rows = [(1, "the same text", f"mirror {n:03d}") for n in reversed(range(300))]
    deduped_df = drop_near_duplicates(
        make_df(spark, f"{TEXTS_SCHEMA}, source string", rows).repartition(5)
    )
    assert collect_sorted_rows(deduped_df) == [(1, "the same text", "mirror 000")]
    assert re.search("WindowGroupLimit .*Partial", executed_plan(deduped_df))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_texts_df(spark, [])).collect() == []
