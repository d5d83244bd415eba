"""Test offset reports on small synthetic inputs against hand-computed results."""

import json
from pathlib import Path
from edgemeter.schemas import OFFSET_LEDGER_SCHEMA
from edgemeter.sources.brokers import KafkaBroker
from edgemeter.workspace import get_shared_folder
from tests.support.rows import (
    MIDNIGHT,
    make_df,
    to_utc_datetime,
    make_log_line,
    make_messages,
)


def make_messages_at_offsets(*offsets: int, **message_kwargs) -> list:
    return [
        make_messages(make_log_line(), topic="log", offset=offset, **message_kwargs)[0]
        for offset in offsets
    ]


def make_attempt(
    attempt_id: int, start: int, end: int, topic: str = "log", partition: int = 0
) -> tuple:
    return attempt_id, to_utc_datetime(MIDNIGHT), topic, partition, start, end


def test_classifies_ranges_as_contiguous_gap_or_overlap(run_job):
    offsets_by_arrival = {0: [0, 1], 10: [2], 29.9: [4, 9], 30: [5]}
    log = [
        m
        for time, offsets in offsets_by_arrival.items()
        for m in make_messages_at_offsets(*offsets, at=MIDNIGHT + time)
    ]
    assert [
        (row[2][-2:], *row[3:])
        for row in run_job("batch_offset_ranges", access_log=log)
    ] == [
        ("10", 0, 2, 2, "first"),
        ("20", 2, 3, 1, "contiguous"),
        ("30", 4, 10, 2, "gap"),
        ("40", 5, 6, 1, "overlap"),
    ]


def test_offset_range_includes_start_and_excludes_end(run_job):
    ranges = [
        make_attempt(1, 0, 3),
        make_attempt(2, 3, 6),
        make_attempt(3, 5, 7),
        make_attempt(4, 9, 0),
    ]
    log = make_messages_at_offsets(0, 3, 5, 7)
    range_traffic = run_job(
        "traffic_by_offset_range", access_log=log, batch_ranges=ranges
    )
    assert [row[3:] for row in range_traffic] == [
        (1, 1, 100, 2),
        (2, 2, 200, 1),
        (1, 1, 100, 1),
        (0,) * 4,
    ]
    coverage_runs = [row[2:] for row in run_job("offset_coverage_audit")]
    assert coverage_runs == [(0, 3, 1, 2), (5, 5, 2, 1), (7, 7, 0, 1)]


def test_computes_resume_points_and_saves_kafka_starting_offsets(spark, run_job):
    log = [
        message
        for partition in range(4)
        for message in make_messages_at_offsets(5, 7, partition=partition)
    ]
    ledger = [
        ("log", 0, 4),
        ("log", 1, 8),
        ("log", 1, 2),
        ("log", 2, 9),
        ("log", 200_000, 1),
    ]
    existing_dirs = set(Path(get_shared_folder(spark)).glob("assignments-*"))
    resume_points = run_job(
        "offset_resume_points", access_log=log, offset_ledger=ledger
    )
    assert [row[1:] for row in resume_points] == [
        (0, 4, 5, 8, 2, "expired"),
        (1, 8, 5, 8, 0, "ready"),
        (2, 9, 5, 8, 0, "ahead"),
        (3, None, 5, 8, None, "unassigned"),
        (200_000, 1, None, None, 0, "idle"),
    ]
    (output_dir,) = (
        set(Path(get_shared_folder(spark)).glob("assignments-*")) - existing_dirs
    )
    (assignment,) = spark.read.parquet(str(output_dir)).collect()
    assert json.loads(assignment.starting_offsets) == {
        "log": {"0": 4, "1": 8, "2": 9, "200000": 1}
    }
    kafka = KafkaBroker(spark, "broker.invalid:9092")
    options = kafka.assign_options("log", make_df(spark, OFFSET_LEDGER_SCHEMA, ledger))
    assert (options["assign"], options["startingOffsets"]) == (
        assignment.assign,
        assignment.starting_offsets,
    )


def test_conflict_blocks_all_partitions_of_its_topic_only(run_job):
    ledger = [("good", 0, 5), *(("log", partition, 5) for partition in (0, 1, 1, 2, 3))]
    ranges = [
        make_attempt(1, start, 9, partition=n)
        for n, start in enumerate([5, 5, 4, 6, 5])
    ]
    ranges += [make_attempt(2, 5, 8, "good"), make_attempt(3, 8, 9, "good")]
    result = run_job(
        "ledger_compare_and_set", offset_ledger=ledger, batch_ranges=ranges
    )
    assert [row[3:] for row in result] == [
        (1, "ok", True, 8),
        (1, "ok", False, 5),
        (2, "ambiguous", False, 5),
        (0, "replay", False, 5),
        (0, "gap", False, 5),
        (0, "missing", False, None),
    ]
