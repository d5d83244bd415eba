from itertools import groupby
from random import Random

from edgemeter.operators.ordered import with_balanced_slices
from edgemeter.plans.devices.whereabouts import build_state_history
from edgemeter.schemas import ARRIVAL_ORDER
from tests.support.rows import (
    MIDNIGHT,
    make_messages_df,
    make_bandwidth_report,
    collect_sorted_rows,
)


def test_skewed_timestamp_is_split_across_slices_and_runs_are_merged(spark):
    providers = Random(1).choices(["p", "q", None], k=200) + [None] * 400 + ["p"] * 200
    feed_df = make_messages_df(
        spark, *(make_bandwidth_report(sp=sp, location=None) for sp in providers)
    )

    slice_sizes = collect_sorted_rows(
        with_balanced_slices(feed_df, ARRIVAL_ORDER).groupBy("slice_no").count(),
        "count",
    )
    assert max(slice_sizes) < (200,)

    runs = [(sp, len(list(run))) for sp, run in groupby(providers)]
    assert collect_sorted_rows(
        build_state_history(feed_df), "version_no", "sp", "events", "valid_to_ms"
    ) == [
        (version, *run, MIDNIGHT * 1000 if version < len(runs) else None)
        for version, run in enumerate(runs, start=1)
    ]
