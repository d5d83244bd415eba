"""Generate a small edge-case dataset with ties, hot keys, extreme values and malformed records.

All data is synthetic, including the auth tokens and corrupted lines.
"""

import json
from decimal import Decimal
from pathlib import Path
from random import Random

from edgemeter.functions.clock import BUCKET, DAY, HOUR
from edgemeter.schemas import NUMERIC_LOG_FIELDS
from tests.support.rows import (
    LONG_MAX,
    MIDNIGHT,
    Message,
    to_utc_datetime,
    make_log_line,
)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_NAMES = [
    "-",
    "",
    "Hot",
    "hot ",
    "a/b=c%20",
    "tab\tand\nbreak",
    "～",
    "\U0001f600",
]
_EDGE_CASE_NUMBERS = [
    "",
    " 1",
    "1.0",
    "nan",
    "inf",
    "1e",
    "٣",
    "--1",
    "9" * 20,
    "+7",
    "007",
    "-0",
    "-",
]
_EDGE_CASE_TIMESTAMPS = [
    "-",
    "-301",
    "-0.5",
    "0.4",
    "-9999999999",
    "9999999999.5",
    "1e10",
]
_VALID_DURATIONS = [
    "0.001",
    "0.25",
    " 0.25 ",
    ".5",
    "1.5e-2",
    "1d",
    "59",
    "300",
    "4000.5",
    "86400",
]
_INVALID_DURATIONS = ["-", "0", "-1", "0.0009", "86400.5", "NaN", "Infinity"]
_DST_END = MIDNIGHT + 2 * DAY + 6 * HOUR
_BOUNDARY_TIMESTAMPS = [MIDNIGHT + DAY, MIDNIGHT + 3 * DAY, _DST_END, _DST_END - HOUR]
_PARTITION_START_OFFSETS = {0: 0, 1: 65_000, 2: 2**40, 3: 17}


def _choose_value(
    rng: Random, common_values: list, edge_cases: list, edge_case_rate: float = 0.1
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else common_values)


def _random_name(rng: Random) -> str:
    return _choose_value(rng, ["hot", "hot", "warm"], _EDGE_CASE_NAMES, 0.25)


def _random_timestamp(rng: Random) -> float:
    """Return epoch seconds near midnight or a DST transition, often on a window boundary."""
    step = rng.choice([1, 30, 60, BUCKET, 1800])
    return (
        rng.choice(_BOUNDARY_TIMESTAMPS)
        + step * rng.randint(-6, 6)
        + rng.choice([0, 0, 0.5])
    )


def _random_log_line(rng: Random) -> tuple[float, str | None]:
    event_time = _random_timestamp(rng)
    server_id = rng.randrange(14)
    first_byte = rng.choice([0, 2**22, 2**50]) + 10 * rng.randrange(12)
    fields = {
        "http_x_session_id": _choose_value(
            rng, [f"s{rng.randrange(900)}"], ["hot", "-", ""]
        ),
        "sp_channel": _random_name(rng),
        "device_node": _random_name(rng),
        "device_id": _random_name(rng),
        "msec": _choose_value(rng, [event_time], _EDGE_CASE_TIMESTAMPS, 0.05),
        "request_method": _choose_value(
            rng, ["GET"], ["HEAD", "PURGE", "head", "POST", ""]
        ),
        "request_uri": _choose_value(
            rng, ["/a", "/a?v=1", "/b", "/c"], ["?", *_EDGE_CASE_NAMES]
        ),
        "host": _choose_value(
            rng, ["cdn.example"], ["CDN.example", "", "-", "İ.example"]
        ),
        "status": _choose_value(
            rng, [200, 200, 206, 206, 304, 404, 500, 504], [199, 600, -250, "-"]
        ),
        "is_hit": _choose_value(rng, ["HIT", "MISS"], ["hit", "HIT ", "hıt", "-", ""]),
        "segment_type": _choose_value(rng, [2, 2, 2, 1], [0, "-", 3, -1]),
        "segment_bytes_sent": _choose_value(
            rng, [0, 100, 100, 10**7], [-5, "-", 10**11], 0.05
        ),
        "bytes_sent": rng.choice([100, 200, LONG_MAX]),
        "body_bytes_sent": _choose_value(rng, [10, 1000, 10**6], [0, -1, LONG_MAX]),
        "request_length": _choose_value(rng, [0], [-3, 2**31 - 1], 0.02),
        "remote_addr": _choose_value(
            rng, ["hot", f"c{rng.randrange(300)}"], _EDGE_CASE_NAMES
        ),
        "http_user_agent": _choose_value(rng, ["player"], _EDGE_CASE_NAMES),
        "ant_auth_info": _choose_value(
            rng, ["-", ""], [f"t{rng.randrange(150)}"], 0.12
        ),
        "server_addr": _choose_value(rng, [f"h{server_id}"], ["-", ""]),
        "upstream_addr": _choose_value(
            rng, [_get_upstream(server_id)], ["-:80", ":1", "h1:", "h2:1:2", "h3"]
        ),
        "http_referer": _random_referer(rng),
        "http_range": _choose_value(
            rng,
            [f"bytes={first_byte}-{first_byte + rng.choice([0, 8, 9])}"],
            [
                "-",
                "bytes=5-",
                "bytes=9-1",
                "bytes=0-1,4-5",
                "bytes=0-9\n",
                f"bytes=50-{2**23}",
            ],
        ),
    }
    for name in ("response_time", "request_time", "duration"):
        fields[name] = _choose_value(rng, _VALID_DURATIONS, _INVALID_DURATIONS)
    for name in ("upstream_response_time", "upstream_connect_time"):
        fields[name] = _choose_value(
            rng, [rng.randrange(2000) / 1000], _INVALID_DURATIONS, 0.4
        )
    if fields["device_node"] == "-":
        fields["segment_bytes_sent"] = LONG_MAX
    if rng.random() < 0.06:
        fields[rng.choice(NUMERIC_LOG_FIELDS).name] = rng.choice(_EDGE_CASE_NUMBERS)
    line = make_log_line(**fields)
    corrupted_payloads = [
        None,
        "",
        "|||",
        line[:40],
        line[:-1],
        line + "||",
        line + "|x",
        f"{line}\n{line}",
    ]
    delay = rng.choice([-2, 0, 0, 300, 301, 900, 900.001, DAY])
    return event_time + delay, _choose_value(rng, [line], corrupted_payloads, 0.05)


def _get_upstream(server_id: int) -> str:
    """Return the server's upstream address.

    The topology has a chain to an origin, a three-node cycle with an inbound chain, and a self-loop.
    """
    overrides = {0: "origin", 7: "h9", 13: "h13"}
    return overrides.get(server_id, f"h{server_id - 1}") + ":443"


def _random_referer(rng: Random) -> str:
    scheme = rng.choice(["http://", "HTTPS://", "ftp://", " http://", "httpſ://"])
    host = rng.choice(
        ["cdn.example", "www.CDN.example", "notcdn.example", "Ä.example", "", "x."]
    )
    return scheme + host + rng.choice(["", "/p", ":80/", "?q", "#f"])


def _random_report(rng: Random) -> tuple[float, str | None]:
    fields = {
        "uuid": _choose_value(rng, [_random_name(rng)], [None, 7, "unlogged"]),
        "sp": _choose_value(rng, ["p"], [None, "", "q", 2, True], 0.3),
        "location": _choose_value(
            rng, [[3, 4], "[3,4]"], [None, [], [3, None], {"x": 1}], 0.3
        ),
        "bandwidth": _choose_value(
            rng, [1.5, 4, -2.25, "8"], [None, "x", " 1", "1e999", [1], False]
        ),
        "extra": {"bandwidth": 99},
    }
    payload = json.dumps(
        dict(rng.sample(sorted(fields.items()), _choose_value(rng, [5], [4])))
    )
    corrupted_payloads = [
        None,
        "",
        "null",
        "7",
        f"[{payload}]",
        payload[:-1],
        payload + payload,
        payload + " x",
    ]
    return _random_timestamp(rng), _choose_value(
        rng, [payload], corrupted_payloads, 0.08
    )


def _build_messages(
    rng: Random, topic: str, trial_topic: str, arrivals: list
) -> list[Message]:
    """Duplicate some payloads, then distribute all messages across partitions with offset gaps."""
    duplicates = [
        (arrival_time + rng.choice([0, DAY]), text)
        for arrival_time, text in arrivals[:40] * 2
    ]
    next_offsets, messages = {}, []
    for arrival_time, payload in sorted(
        arrivals + duplicates, key=lambda arrival: arrival[0] + 20 * rng.random()
    ):
        topic_partition = (
            _choose_value(rng, [topic], [trial_topic]),
            rng.choice([0, 0, 1, 2, 3]),
        )
        offset = next_offsets.get(
            topic_partition, _PARTITION_START_OFFSETS[topic_partition[1]]
        )
        next_offsets[topic_partition] = offset + _choose_value(rng, [1], [2, 9])
        messages.append(
            Message(
                *topic_partition, offset, to_utc_datetime(arrival_time), None, payload
            )
        )
    return messages


def _random_reading(rng: Random) -> tuple:
    strings = [None, 'say "hi" \\', "\x00 ", *_EDGE_CASE_NAMES]
    bandwidths = [
        None,
        0.1,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        float("nan"),
        float("-inf"),
    ]
    locations = [None, [], [3, 4], [None, -(2**31)]]
    return (
        rng.choice(strings),
        rng.choice(strings),
        rng.choice(bandwidths),
        rng.choice(locations),
    )


def _make_offset_rows() -> list[tuple]:
    return [
        ("edge_access", 0, 40),
        ("edge_access", 0, 3),
        ("edge_access", 0, None),
        ("edge_access", 1, 64_000),
        ("edge_access", 2, 2**41),
        ("edge_access", 3, None),
        ("edge_access", 9, 5),
        ("edge_access", None, 5),
        ("edge_access ", 0, 40),
        ("edge_trial", 0, 0),
        ("edge_trial", 0, 0),
        (None, 0, 1),
    ]


def _random_attempt_ranges(rng: Random) -> list[tuple]:
    committed_offsets = {
        ("edge_access", 0): 40,
        ("edge_access", 1): 64_000,
        ("edge_trial", 0): 0,
    }
    ranges = []
    for attempt in range(40):
        start_offsets = {
            topic_partition: _choose_value(rng, [offset], [offset - 7, offset + 7])
            for topic_partition, offset in committed_offsets.items()
        }
        if rng.random() < 0.1:
            start_offsets["edge_access", 3] = 30
        if rng.random() < 0.3:
            del start_offsets["edge_trial", 0]
        end_offsets = {
            topic_partition: offset + rng.choice([0, -2, 60, 200])
            for topic_partition, offset in start_offsets.items()
        }
        ranges += [
            (
                attempt,
                to_utc_datetime(MIDNIGHT),
                *key,
                start_offsets[key],
                end_offsets[key],
            )
            for key in start_offsets
        ]
        if start_offsets.items() <= committed_offsets.items():
            committed_offsets |= end_offsets
    return ranges


def _random_tariff(rng: Random, tariff_id: int) -> tuple:
    time_zones = ["UTC", "Asia/Kathmandu", "Europe/Berlin", "America/New_York"]
    start = (
        MIDNIGHT - 4 * DAY + rng.choice([-40 * DAY, -DAY, -HOUR, 0, 0.001, 450, DAY])
    )
    return (
        tariff_id,
        _choose_value(rng, ["hot", "warm", "idle", *_EDGE_CASE_NAMES[:5]], [None]),
        _choose_value(rng, ["p95", "daily_peak", "volume"], ["P95", None]),
        _choose_value(
            rng, [Decimal("0.0125"), Decimal("99999999.9999")], [0, -1, None]
        ),
        _choose_value(rng, [None, Decimal("10.50")], [0, -1]),
        _choose_value(rng, time_zones, ["utc", "+01:00", "Europe/Nowhere", None]),
        _choose_value(rng, [to_utc_datetime(start)], [None]),
        rng.choice(
            [
                None,
                None,
                to_utc_datetime(start + DAY),
                to_utc_datetime(start + 600),
                to_utc_datetime(start - 1),
            ]
        ),
    )
