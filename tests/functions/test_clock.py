from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from edgemeter.functions.clock import (
    format_date,
    floor_div,
    format_month,
    format_timestamp,
    to_millis,
)
from tests.support.rows import (
    LONG_MAX,
    MIDNIGHT,
    make_df,
    to_utc_datetime,
    collect_sorted_rows,
)

EPOCH_SECONDS = [
    -86401,
    -1,
    0,
    MIDNIGHT - 1,
    MIDNIGHT,
    1636263000,
    1636266600,
    9_999_999_999,
]


@pytest.fixture
def seconds(spark):
    return make_df(spark, "second bigint", [(second,) for second in EPOCH_SECONDS])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_format_timestamp_uses_given_time_zone(seconds, zone):
    assert collect_sorted_rows(
        seconds.select("second", format_timestamp("second", zone))
    ) == [
        (second, f"{datetime.fromtimestamp(second, ZoneInfo(zone)):%Y-%m-%d %H:%M:%S}")
        for second in EPOCH_SECONDS
    ]


def test_format_date_and_format_month_use_utc(seconds):
    assert collect_sorted_rows(
        seconds.select(format_date("second"), format_month("second"))
    ) == [
        (f"{to_utc_datetime(second):%Y-%m-%d}", f"{to_utc_datetime(second):%Y-%m}")
        for second in EPOCH_SECONDS
    ]


def test_floor_div_is_exact_for_negative_and_large_values(spark):
    values = [-301, -300, -1, 0, 299, 2**53 + 1, LONG_MAX]
    df = make_df(spark, "value bigint", [(value,) for value in values])
    assert collect_sorted_rows(df.select(floor_div("value", 300))) == [
        (value // 300,) for value in values
    ]


def test_to_millis_rounds_half_up(spark):
    df = make_df(spark, "seconds double", [(0.0014,), (0.0025,), (1636075218.752,)])
    assert collect_sorted_rows(df.select(to_millis("seconds"))) == [
        (1,),
        (3,),
        (1636075218752,),
    ]
