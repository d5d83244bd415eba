import pytest
from edgemeter.plans.metering import upkeep
from edgemeter.schemas import STORED_TRAFFIC_SCHEMA
from tests.support.rows import MIDNIGHT_TEXT, make_df, collect_sorted_rows

EARLIER_RECORD_TIME = "2021-11-04 12:00:00"


def make_traffic_df(spark, *rows: tuple):
    """Build a traffic DataFrame for one channel and node from (submit ID, time, bytes) tuples."""
    return make_df(
        spark,
        STORED_TRAFFIC_SCHEMA,
        [(row[0], "news", "edge", *row[1:]) for row in rows],
    )


@pytest.fixture
def history(spark):
    rows = [
        (1, MIDNIGHT_TEXT, 2**70),
        (3, MIDNIGHT_TEXT, -(2**70)),
        (2, EARLIER_RECORD_TIME, 4),
        (2, "-", 5),
    ]
    return make_traffic_df(spark, *rows)


def test_merge_delivery_is_idempotent_and_rewrites_only_affected_partitions(
    spark, store, history
):
    upkeep.create_totals(store, history)
    snapshot_before = store.snapshot()
    new_bucket = "2021-11-04 12:05:00"
    delivery_df = make_traffic_df(
        spark, (0, EARLIER_RECORD_TIME, 10), (0, new_bucket, 0)
    ).drop("submit_id")
    for _ in range(2):
        upkeep.merge_delivery(store, delivery_df, "late")

    outcome_df = upkeep.with_merge_outcome(store.read(upkeep.TOTALS_TABLE), "late")
    assert collect_sorted_rows(
        outcome_df, "record_time", "traffic", "previous_traffic", "outcome"
    ) == [
        ("-", 5, 5, "kept"),
        (EARLIER_RECORD_TIME, 14, 4, "updated"),
        (new_bucket, 0, None, "inserted"),
        (MIDNIGHT_TEXT, 0, 0, "kept"),
    ]
    assert set(
        store.snapshot().since(snapshot_before).partitions(upkeep.TOTALS_TABLE)
    ) == {"2021-11-04"}
