"""Test data quality reports against hand-computed results. The malformed data is synthetic."""

from edgemeter.plans.quality.parsing import quarantine
from tests.support.rows import (
    MIDNIGHT,
    make_log_line,
    make_messages_df,
    make_messages,
    make_bandwidth_report,
    collect_sorted_rows,
)


def test_quarantine_saves_counts_by_rejection_reason(spark, tmp_path):
    log_df = make_messages_df(
        spark,
        make_log_line(),
        None,
        "",
        "cut|short",
        f"{make_log_line()}|x",
        make_log_line(status="x"),
    )
    assert quarantine(log_df, str(tmp_path)).count() == 5
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "reasons"))) == [
        ("bad_number", 1),
        ("null_payload", 1),
        ("too_few_fields", 2),
        ("too_many_fields", 1),
    ]


def test_line_is_late_when_delay_exceeds_300_whole_seconds(run_job):
    log = make_messages(
        *(make_log_line(msec=MIDNIGHT - delay) for delay in (-1, 0, 300, 300.5)),
        make_log_line(msec="-"),
    )
    assert run_job("log_arrival_delay", access_log=log) == [
        ("edge", "2021-11-05", 4, 1, 1, 0, 301, 301, 301)
    ]


def test_profiles_fields_by_raw_text(run_job):
    raw_values = ("-", "", "200", "200", "😀" * 4)
    log = make_messages(
        *(make_log_line(status=value, host=value) for value in raw_values), "cut"
    )
    profile = {row[2]: row[3:] for row in run_job("log_field_profile", access_log=log)}
    assert len(profile) == 39
    assert (profile["status"], profile["host"]) == (
        (5, 1, 1, 2, 4, 4),
        (5, 1, 1, 0, 4, 4),
    )


def test_reconciles_segment_bytes_with_declared_total(run_job):
    log = make_messages(
        *[make_log_line(http_x_session_id="whole", segment_type=1)] * 2,
        make_log_line(http_x_session_id="whole", msec=MIDNIGHT + 300, bytes_sent=200),
        make_log_line(http_x_session_id="lossy", bytes_sent=200),
        make_log_line(http_x_session_id="summed", segment_type=0, bytes_sent=7),
    )
    assert [row[1:] for row in run_job("download_reassembly", access_log=log)] == [
        ("lossy", 1, 100, 200, 1, "mismatch"),
        ("summed", 0, 0, 7, 0, "open"),
        ("whole", 2, 200, 200, 2, "complete"),
    ]


def test_sums_device_bandwidth_by_arrival_date(run_job):
    feed = make_messages(
        make_bandwidth_report(),
        make_bandwidth_report(bandwidth="2", location="[3,4]"),
        make_bandwidth_report(bandwidth=None),
    )
    feed += make_messages(make_bandwidth_report(bandwidth=-1), at=MIDNIGHT - 0.001)
    assert [
        row[1:] for row in run_job("device_bandwidth_daily", bandwidth_feed=feed)
    ] == [
        ("2021-11-04", "d", "p", "[3,4]", -1, 1, -1),
        ("2021-11-05", "d", "p", "[3,4]", 3.5, 2, 2),
    ]
