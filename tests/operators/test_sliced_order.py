"""Test that operators that split a key's rows into slices match a single pass over those rows."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from edgemeter.operators.as_of import sum_by_latest_state
from edgemeter.operators.ordered import with_prefix_max, with_bounded_lag
from edgemeter.operators.runs import merge_intervals, number_spans
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df, collect_sorted_rows

KEYS = ("hot", "", None)
SLICE_WIDTHS = (1, 16, 10**6)


def make_random_positions(seed: int, count: int = 60) -> list[int]:
    return sorted(Random(seed).sample(range(-200, 200), count))


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_prefix_max_returns_max_of_preceding_rows(spark, width):
    rng = Random(1)
    rows = [
        (key, pos, rng.choice([None, rng.random()]))
        for key in KEYS
        for pos in make_random_positions(1)
    ]
    df = make_df(spark, "key string, at bigint, value double", rows)

    def reference_prefix_max(key, current_pos):
        values = [
            value
            for row_key, pos, value in rows
            if row_key == key and pos < current_pos and value
        ]
        return max(values, default=None)

    result_df = with_prefix_max(df, ["key"], "at", width, best=col("value"))
    assert_same_rows(
        result_df.collect(), [(*row, reference_prefix_max(*row[:2])) for row in rows]
    )


def test_bounded_lag_returns_previous_value_within_max_gap(spark):
    seconds = make_random_positions(2, 120)
    df = make_df(
        spark, "key string, at bigint", [(key, ts) for key in KEYS for ts in seconds]
    )
    previous = {ts: prev_ts for prev_ts, ts in pairwise(seconds) if ts - prev_ts <= 3}
    result_df = with_bounded_lag(df, ["key"], "at", [], 3, before="at")
    assert_same_rows(
        result_df.collect(),
        [(key, ts, previous.get(ts)) for key in KEYS for ts in seconds],
    )


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_merges_overlapping_and_adjacent_intervals(spark, width):
    rng = Random(3)
    intervals = [
        (first, first + rng.choice([0, 1, 2, 4, 35]))
        for first in make_random_positions(3)
    ]
    covered = sorted(
        {pos for first, last in intervals for pos in range(first, last + 1)}
    )
    expected = []
    for _, run in groupby(enumerate(covered), key=lambda entry: entry[1] - entry[0]):
        positions = [pos for _, pos in run]
        expected.append(
            (
                "k",
                positions[0],
                positions[-1],
                sum(pos in positions for pos, _ in intervals),
            )
        )

    rows = [("k", *interval, 1) for interval in intervals]
    df = make_df(spark, "key string, first bigint, last bigint, uses int", rows)
    assert_same_rows(merge_intervals(df, ["key"], ["uses"], width).collect(), expected)


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_as_of_join_sums_facts_by_latest_state(spark, width):
    rng = Random(4)
    states = [
        (key, ts, rng.choice("abc"))
        for key in ("hot", "")
        for ts in make_random_positions(5, 12)
    ]
    facts = [
        (key, ts, ts % 2, 1) for key in ("hot", "unknown") for ts in range(-210, 210)
    ]
    expected = Counter()
    for key, ts, group, amount in facts:
        prior_states = [
            state
            for state_key, valid_from, state in states
            if state_key == key and valid_from <= ts
        ]
        expected[group, prior_states[-1] if prior_states else None] += amount

    result_df = sum_by_latest_state(
        make_df(spark, "key string, instant bigint, kind int, amount int", facts),
        make_df(spark, "key string, instant bigint, state string", states),
        *("key", ["kind"], ["amount"], width),
    )
    assert_same_rows(
        result_df.collect(), [(*group, total) for group, total in expected.items()]
    )


def test_nested_spans_share_run_with_enclosing_span(spark):
    spans = [
        ("k", 0, 100),
        ("k", 5, 6),
        ("k", 50, 51),
        ("k", 110, 110),
        ("k", 121, 130),
    ]
    df = make_df(spark, "key string, start int, stop int", spans)
    numbered_df = number_spans(df, ["key"], "start", "stop", max_gap=10)
    assert collect_sorted_rows(numbered_df, "start", "run_no") == [
        (0, 1),
        (5, 1),
        (50, 1),
        (110, 1),
        (121, 2),
    ]
