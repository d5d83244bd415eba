"""Test that live tables converge regardless of message batching, ordering and interruptions."""

from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from edgemeter.functions.clock import HOUR
from edgemeter.streaming import channel_usage, corrections
from edgemeter.streaming.alerts import read_incidents, start_error_alerts
from edgemeter.streaming.heavy_clients import (
    MAX_COUNTERS,
    SUMMARY_TABLE,
    read_heavy_clients,
    start_heavy_clients,
)
from edgemeter.streaming.runner import UNTIL_DRAINED
from tests.support.rows import (
    MIDNIGHT,
    make_log_line,
    make_messages,
    collect_sorted_rows,
)

SQL_NAMES_BY_TABLE = {
    "daily_totals": "stream_channel_daily_totals",
    "sliding_bandwidth": "stream_sliding_bandwidth",
    "quota_crossings": "stream_quota_crossings",
    "deduplicated_traffic": "stream_traffic_deduplicated",
    "late_split": "stream_traffic_late_split",
    "incidents": "stream_error_alerts",
    "viewer_sessions": "stream_viewer_sessions",
    "device_latest": "stream_device_latest",
    "reported_vs_metered": "stream_reported_vs_metered",
}


def test_late_records_merge_and_retract_incidents(inbox, store, checkpoint):
    def ingest_and_get_incidents(status: int, count: int, *minutes: int) -> list[tuple]:
        lines = [
            make_log_line(msec=MIDNIGHT + 60 * minute, status=status)
            for minute in minutes
        ]
        inbox.deliver(make_messages(*lines * count))
        start_error_alerts(
            inbox.broker, store, checkpoint, batch_interval=UNTIL_DRAINED
        ).wait()
        intervals = collect_sorted_rows(read_incidents(store), "started_at", "ended_at")
        return [(start[11:16], end[11:16]) for start, end in intervals]

    assert ingest_and_get_incidents(503, 5, -5, 5) == [
        ("23:55", "00:00"),
        ("00:05", "00:10"),
    ]
    assert ingest_and_get_incidents(503, 5, 0) == [("23:55", "00:10")]
    assert ingest_and_get_incidents(200, 21, -5, 0, 5) == []


def test_deduplication_reads_only_matching_hour_partitions(inbox, store, checkpoint):
    def run_metering(*hours: int) -> None:
        inbox.deliver(
            make_messages(
                *(make_log_line(msec=MIDNIGHT + hour * HOUR) for hour in hours)
            )
        )
        stream_args = (inbox.broker, store, checkpoint)
        corrections.start_deduplicated_metering(
            *stream_args, batch_interval=UNTIL_DRAINED
        ).wait()

    run_metering(0, 1)
    # Corrupt the first hour's partition so that any batch reading it fails.
    (first_hour_file,) = Path(store.root).rglob("record_hour=2021-11-05T00/*.parquet")
    first_hour_file.write_text("damaged")
    run_metering(1, 2, 2)
    assert (
        collect_sorted_rows(corrections.read_deduplicated_traffic(store), "lines")
        == [(1,)] * 3
    )


def test_quota_crossings_are_recomputed_only_when_they_can_change(
    inbox, store, checkpoint, monkeypatch
):
    crossings_spy = Mock(wraps=channel_usage.quota_crossings)
    monkeypatch.setattr(channel_usage, "quota_crossings", crossings_spy)

    def ingest_and_get_crossings(hour: int, size: int) -> tuple[list[str], int]:
        inbox.deliver(
            make_messages(
                make_log_line(msec=MIDNIGHT + hour * HOUR, segment_bytes_sent=size)
            )
        )
        channel_usage.start_quota_crossings(
            inbox.broker,
            store,
            checkpoint,
            tiers=[10, 100],
            batch_interval=UNTIL_DRAINED,
        ).wait()
        crossings = collect_sorted_rows(
            channel_usage.read_quota_crossings(store), "tier_bytes", "crossed_at"
        )
        return [
            crossed_at[11:13] for _, crossed_at in crossings
        ], crossings_spy.call_count

    assert ingest_and_get_crossings(1, 5) == ([], 0)
    assert ingest_and_get_crossings(2, 5) == (["02"], 1)
    assert ingest_and_get_crossings(3, 5) == (["02"], 1)
    assert ingest_and_get_crossings(0, -1) == (["03"], 2)


def test_detects_heavy_clients_with_bounded_summary(inbox, store, checkpoint):
    """Detect a steady and a last-batch heavy hitter among thousands of single-request clients."""
    exact_counts = {"steady": 3 * 7, "late": 21, "light": 3 * 3}
    for batch_id in range(3):
        clients = (
            [f"{batch_id}.{i}" for i in range(3300)] + ["steady"] * 7 + ["light"] * 3
        )
        clients += ["late"] * 21 * (batch_id == 2)
        inbox.deliver(
            make_messages(
                *(make_log_line(remote_addr=client) for client in [*clients, "-"])
            )
        )
        start_heavy_clients(
            inbox.broker, store, checkpoint, batch_interval=UNTIL_DRAINED
        ).wait()
        assert store.read(SUMMARY_TABLE).count() <= MAX_COUNTERS + 1

    total = 3 * 3300 + sum(exact_counts.values())
    reported = collect_sorted_rows(read_heavy_clients(store))
    assert [(client, reported_total) for client, _, reported_total in reported] == [
        ("late", total),
        ("steady", total),
    ]
    assert all(
        abs(estimate - exact_counts[client]) <= total / 1000
        for client, estimate, _ in reported
    )
