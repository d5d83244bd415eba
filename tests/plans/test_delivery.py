"""Test delivery reports against hand-computed results. Clients and tokens are synthetic."""

import gzip
import zlib
from pathlib import Path

from edgemeter.plans.delivery.customer_logs import MANIFEST_TABLE, deliver_logs
from tests.support.rows import (
    MIDNIGHT,
    make_log_line,
    make_messages_df,
    make_messages,
    collect_sorted_rows,
)


def test_interim_segments_count_only_toward_byte_hit_ratio(run_job):
    interim_line = make_log_line(is_hit="HIT", segment_type=1)
    log = make_messages(
        make_log_line(is_hit="hit"),
        make_log_line(is_hit="HIT "),
        interim_line,
        interim_line,
    )
    assert run_job("cache_hit_ratio", access_log=log)[0][3:] == (
        2,
        1,
        400,
        300,
        0.5,
        0.75,
    )


def test_status_classes_and_percentiles_without_interpolation(run_job):
    responses = [(299, 1), (300, 2), (499, 3), (599, 4), (600, 0)]
    log = make_messages(
        *(
            make_log_line(status=status, response_time=latency)
            for status, latency in responses
        )
    )
    (row,) = run_job("channel_service_levels", access_log=log)
    assert row[2:] == (5, 1, 1, 1, 1, 1, 0.8, 4, 2, 4, 4)


def test_groups_upstreams_by_host_ignoring_port(run_job):
    log = make_messages(
        make_log_line(
            upstream_addr="o:80", status=504, upstream_connect_time=1, body_bytes_sent=5
        ),
        make_log_line(upstream_addr="o:443", status=500, upstream_connect_time=2),
        make_log_line(upstream_addr="o"),
        make_log_line(),
    )
    assert run_job("upstream_health", access_log=log) == [
        ("edge", "o", 3, 2, 1, 5, 1.5, None)
    ]


def test_object_ranking_ignores_query_string_and_breaks_ties_by_path(run_job):
    requests = [("/z?1", "x"), ("/z?2", "x"), ("/b", "-"), ("/a", "y")]
    log = make_messages(
        *(
            make_log_line(request_uri=uri, remote_addr=client)
            for uri, client in requests
        )
    )
    assert [row[3:] for row in run_job("top_objects", access_log=log)] == [
        ("/z", 200, 2, 1, 0.5),
        ("/a", 100, 1, 1, 0.75),
        ("/b", 100, 1, 0, 1),
    ]


def test_hotlinks_exclude_subdomains_but_include_partial_suffix_matches(run_job):
    referers = [
        "http://www.cdn.test/",
        "HTTPS://NotCDN.test:8/",
        "ftp://other.test",
        "http://",
    ]
    log = make_messages(
        *(make_log_line(host="CDN.test", http_referer=referer) for referer in referers)
    )
    assert run_job("hotlink_traffic", access_log=log) == [
        ("news", "notcdn.test", 1, 0, 100, 0.25)
    ]


def test_merges_adjacent_byte_ranges_and_splits_on_one_byte_gap(run_job):
    ranges = ["0-9", "10-19", "0-9", "21-21", "5-", "9-1"]
    log = make_messages(
        *(
            make_log_line(status=206, http_range=f"bytes={byte_range}")
            for byte_range in ranges
        )
    )
    assert run_job("byte_range_coverage", access_log=log) == [
        ("-", "-", 4, 31, 21, 2, 20)
    ]


def test_gap_equal_to_ttl_counts_as_reuse(run_job):
    log = make_messages(
        *(make_log_line(msec=MIDNIGHT + second) for second in (0, 0, 60.9, 121, 90_000))
    )
    assert [row[1:] for row in run_job("object_reuse_intervals", access_log=log)] == [
        (60, 4, 1, 0.25),
        *((ttl, 4, 2, 0.5) for ttl in (600, 3600, 86400)),
    ]


def test_prefetch_rule_requires_two_transitions_within_a_minute(run_job):
    lines = []
    next_requests = [("/b", 60), ("/b", 1), ("/c", 1), ("/d", 1), ("/c", 61)]
    for client, (path, delay) in enumerate(next_requests):
        lines.append(make_log_line(remote_addr=client, request_uri="/a"))
        lines.append(
            make_log_line(remote_addr=client, request_uri=path, msec=MIDNIGHT + delay)
        )
    rules = run_job("next_object_prefetch", access_log=make_messages(*lines))
    assert rules == [("-", "/a", 1, "/b", 2, 0.5)]


def test_delivers_redacted_logs_per_customer_idempotently(spark, store):
    sensitive_fields = {
        "remote_addr": "10.1.2.3",
        "request_uri": "/a\r\nb?key=1",
        "ant_auth_info": "token",
    }
    log_df = make_messages_df(
        spark,
        *[make_log_line(sp_channel="Né/ws", status="+200", **sensitive_fields)] * 2,
        make_log_line(
            sp_channel="né/ws",
            remote_addr="::1",
            msec=f" {MIDNIGHT}.50",
            segment_bytes_sent=-1,
        ),
        *(make_log_line(sp_channel="-"), make_log_line(request_method="HEAD"), "junk"),
    )
    expected = {
        "Né/ws": [f"{MIDNIGHT}|10.1.2.|GET|-|/a%0D%0Ab|+200|-|100".encode()] * 2,
        "né/ws": [f" {MIDNIGHT}.50|-|GET|-|-|200|-|-1".encode()],
    }
    manifest_df = deliver_logs(log_df, store, "first")
    assert collect_sorted_rows(manifest_df, "lines", "traffic") == [(1, -1), (2, 200)]
    for row in manifest_df.collect():
        files = Path(row.folder).glob("*.gz")
        lines = b"".join(
            gzip.decompress(file.read_bytes()) for file in files
        ).splitlines()
        assert lines == expected[row.sp_channel]
        assert (row.text_bytes, row.checksum) == (
            sum(map(len, lines)),
            sum(map(zlib.crc32, lines)),
        )

    assert collect_sorted_rows(
        deliver_logs(log_df, store, "first")
    ) == collect_sorted_rows(store.read(MANIFEST_TABLE))
    assert deliver_logs(make_messages_df(spark, "junk"), store, "second").isEmpty()
    assert len(list(Path(store.root).rglob("*.gz"))) == 2
