import pytest

from edgemeter.operators.ledger import (
    advance_ledger,
    check_ranges,
    describe_rows,
    find_out_of_range_offsets,
    positions,
    resume_points,
)
from edgemeter.schemas import MESSAGE_SCHEMA, OFFSET_LEDGER_SCHEMA
from tests.support.rows import make_df, make_messages, collect_sorted_rows

RANGES_SCHEMA = f"{OFFSET_LEDGER_SCHEMA}, until_offset bigint"


@pytest.fixture
def ledger(spark):
    entries = [
        (0, 10),
        (0, 4),
        (1, 10),
        (1, 10),
        (2, 10),
        (3, 10),
        (4, None),
        (None, 1),
    ]
    return make_df(spark, OFFSET_LEDGER_SCHEMA, [("log", *entry) for entry in entries])


def test_positions_take_max_offset_and_ignore_entries_with_nulls(ledger):
    assert collect_sorted_rows(positions(ledger)) == [
        ("log", partition, 10) for partition in range(4)
    ]


def test_check_ranges_classifies_each_conflict(spark, ledger):
    start_offsets = {0: 10, 1: 10, 2: 9, 3: 11, 4: 0, 5: 0}
    ranges_df = make_df(
        spark,
        RANGES_SCHEMA,
        [("log", partition, start, 20) for partition, start in start_offsets.items()],
    )
    assert collect_sorted_rows(
        check_ranges(ranges_df, ledger), "partition_num", "matched_rows", "verdict"
    ) == [
        (0, 1, "ok"),
        (1, 2, "ambiguous"),
        (2, 0, "replay"),
        (3, 0, "gap"),
        (4, 0, "missing"),
        (5, 0, "missing"),
    ]


def test_advance_ledger_updates_only_matched_entry(spark, ledger):
    advanced_df = advance_ledger(
        ledger, make_df(spark, RANGES_SCHEMA, [("log", 0, 10, 20)])
    )
    assert collect_sorted_rows(advanced_df.exceptAll(ledger)) == [("log", 0, 20)]
    assert collect_sorted_rows(ledger.exceptAll(advanced_df)) == [("log", 0, 10)]


def test_resume_points_compare_positions_with_retained_offsets(spark, ledger):
    earliest_offsets = {0: 8, 1: 11, 2: 7, 4: 0}
    retained_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [
            message
            for partition, offset in earliest_offsets.items()
            for message in make_messages(
                None, None, topic="log", partition=partition, offset=offset
            )
        ],
    )
    resume_points_df = resume_points(retained_df, ledger)
    assert collect_sorted_rows(
        resume_points_df, "partition_num", "pending_messages", "state"
    ) == [
        (0, 0, "ready"),
        (1, 2, "expired"),
        (2, 0, "ahead"),
        (3, 0, "idle"),
        (4, None, "unassigned"),
    ]
    assert collect_sorted_rows(
        find_out_of_range_offsets(retained_df, ledger), "partition_num"
    ) == [(1,), (2,)]


def test_describe_rows_truncates_long_output(spark):
    entries_df = make_df(
        spark, OFFSET_LEDGER_SCHEMA, [("log", partition, 0) for partition in range(50)]
    )
    description = describe_rows(entries_df)
    assert description.count("'log'") == 10 and description.endswith("and more")
    assert describe_rows(entries_df.limit(0)) == ""
