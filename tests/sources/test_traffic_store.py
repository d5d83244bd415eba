from edgemeter.sources.traffic_store import get_dated_rows, with_date_partition
from tests.support.rows import make_df, collect_sorted_rows

VALID_RECORD_TIMES = {"1969-12-31 23:55:00": -300, "2020-02-29 00:05:00": 1582934700}
INVALID_TIMESTAMPS = [
    *("-", "", "2021-02-29 00:00:00", "2021-11-05 24:00:00", "2021-11-05 00:01:00"),
    *(
        "2021-11-05 00:00:01",
        "2021-11-05T00:00:00",
        "2021-11-5 00:00:00",
        "2021-11-05 00:00:00\n",
    ),
]


def test_only_valid_five_minute_boundaries_get_bucket_and_date_partition(spark):
    stored_df = make_df(
        spark,
        "record_time string",
        [(text,) for text in (*VALID_RECORD_TIMES, *INVALID_TIMESTAMPS)],
    )
    assert (
        dict(collect_sorted_rows(get_dated_rows(stored_df), "record_time", "bucket"))
        == VALID_RECORD_TIMES
    )
    assert dict(collect_sorted_rows(with_date_partition(stored_df))) == {
        **{text: text[:10] for text in VALID_RECORD_TIMES},
        **dict.fromkeys(INVALID_TIMESTAMPS, "undated"),
    }
