"""Test capacity reports on small synthetic inputs against hand-computed results."""

from random import Random
from edgemeter.plans.capacity import cache_sizing
from tests.support.rows import (
    MIDNIGHT,
    make_log_line,
    make_messages_df,
    make_messages,
    collect_sorted_rows,
)


def test_prorates_segment_traffic_by_duration_ms(run_job):
    log = make_messages(
        make_log_line(duration=0.004),
        make_log_line(duration="NaN"),
        make_log_line(msec="-"),
    )
    assert run_job(
        "traffic_prorated", "pieces", "prorated_traffic", access_log=log
    ) == [
        (1, 75),
        (2, 125),
    ]


def test_compares_busiest_server_with_mean_load(run_job):
    log = make_messages(*(make_log_line(device_id=device) for device in "bbaac-"))
    assert run_job("server_load_balance", access_log=log) == [
        ("edge", "2021-11-05", 3, 500, "a", 200, 1.2)
    ]


def test_back_to_back_downloads_are_not_concurrent(run_job):
    spans = [(-5, 20), (0, 10), (0, 10), (10, 15)]
    log = make_messages(
        *(
            make_log_line(msec=MIDNIGHT + end, request_time=end - start)
            for start, end in spans
        )
    )
    assert run_job("peak_concurrent_downloads", access_log=log) == [
        ("edge", "2021-11-04", 1, 1, (MIDNIGHT - 5) * 1000),
        ("edge", "2021-11-05", 2, 2, MIDNIGHT * 1000),
    ]


def test_capacity_curve_matches_lru_simulation(spark, monkeypatch):
    monkeypatch.setattr(cache_sizing, "_SLICE_BITS", 5)
    rng = Random(1)
    capacities = [0, 40, 200, 500, 5000]
    requests = [(rng.choice("ab"), int(rng.expovariate(0.07))) for _ in range(700)]
    lines = [
        make_log_line(
            msec=1 + n // 3,
            device_node=node,
            request_uri=f"/{size}?{n}",
            body_bytes_sent=size,
        )
        for n, (node, size) in enumerate(requests)
    ]
    expected = []
    for node in "ab":
        sizes = [size for request_node, size in requests if request_node == node]
        for capacity in capacities:
            cache, hit_sizes = [], []
            for size in sizes:
                hit_sizes += [size] * (size in cache)
                cache = [
                    *(cached_size for cached_size in cache if cached_size != size),
                    size,
                ]
                while sum(cache) > capacity:
                    del cache[0]
            expected.append(
                (node, capacity, len(sizes), sum(sizes), len(hit_sizes), sum(hit_sizes))
            )
    curve_df = cache_sizing.compute_capacity_curve(
        make_messages_df(spark, *lines, *lines[:50]), capacities
    )
    assert collect_sorted_rows(curve_df) == expected
