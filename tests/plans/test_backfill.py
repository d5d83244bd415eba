"""Backfill tests. The malformed lines in this module are synthetic."""

import gzip

import pytest

from edgemeter.functions.clock import DAY
from edgemeter.plans.metering.backfill import (
    FILE_QUARANTINE_TABLE,
    QUARANTINE_TABLE,
    TRAFFIC_TABLE,
    backfill,
    backfill_files,
    read_file_traffic,
)
from edgemeter.sources.log_files import read_log_files
from tests.support.rows import (
    MIDNIGHT,
    make_log_line,
    make_messages_df,
    collect_sorted_rows,
)


def test_rerun_overwrites_only_recomputed_dates(spark, store):
    backfill(
        make_messages_df(
            spark, make_log_line(), make_log_line(msec=MIDNIGHT + DAY), "junk"
        ),
        store,
    )
    backfill(make_messages_df(spark, make_log_line(), make_log_line(), "junk"), store)
    assert collect_sorted_rows(store.read(TRAFFIC_TABLE), "record_date", "traffic") == [
        ("2021-11-05", 200),
        ("2021-11-06", 100),
    ]
    assert collect_sorted_rows(
        store.read(QUARANTINE_TABLE), "msg_offset", "payload"
    ) == [(2, "junk")]


def test_record_dates_use_given_time_zone(spark, store):
    backfill(make_messages_df(spark, make_log_line()), store, "America/New_York")
    assert collect_sorted_rows(
        store.read(TRAFFIC_TABLE), "record_date", "record_time"
    ) == [("2021-11-04", "2021-11-04 20:00:00")]


def test_files_are_metered_line_by_line(spark, store, tmp_path):
    files = {
        "2021-11-05/a.log.gz": gzip.compress(
            f"{make_log_line()}\r\n\n{make_log_line()}\rjunk\njunk\n".encode()
        ),
        "2021-11-05/b.log": make_log_line(request_method="HEAD").encode(),
        "day=2021-11-06/c.log": b" \n",
        "2021-11-07/empty.log": b"\n",
    }
    for name, content in files.items():
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    folder_summary_df = backfill_files(
        read_log_files(spark, str(tmp_path / "logs")), store
    )

    assert collect_sorted_rows(folder_summary_df) == [
        ("2021-11-05", 5, 2, 2, 200),
        ("2021-11-06", 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(read_file_traffic(store), "traffic") == [(200,)]
    assert collect_sorted_rows(
        store.read(FILE_QUARANTINE_TABLE), "file_name", "payload", "lines"
    ) == [
        ("a.log.gz", "junk", 2),
        ("c.log", " ", 1),
    ]


@pytest.mark.parametrize("runs", [["*"], ["05", "06", "06"], ["06", "05", "*", "05"]])
def test_late_lines_in_another_folder_count_toward_event_date(
    spark, store, tmp_path, runs
):
    lines_by_folder = {
        "05": [make_log_line(segment_bytes_sent=100_000)],
        "06": [make_log_line(segment_bytes_sent=7), make_log_line(msec=MIDNIGHT + DAY)],
    }
    for day, lines in lines_by_folder.items():
        (tmp_path / f"2021-11-{day}").mkdir()
        (tmp_path / f"2021-11-{day}" / "edge.log").write_text("\n".join(lines))
    for day in runs:
        backfill_files(read_log_files(spark, f"{tmp_path}/2021-11-{day}"), store)
    totals = collect_sorted_rows(read_file_traffic(store), "record_date", "traffic")
    assert totals == [("2021-11-05", 100_007), ("2021-11-06", 100)]
