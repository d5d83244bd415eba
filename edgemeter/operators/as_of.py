"""An as-of join fused with its downstream aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, last, lit, when

from edgemeter.functions.clock import floor_div
from edgemeter.functions.measures import sum_columns


def sum_by_latest_state(
    facts: DataFrame,
    states: DataFrame,
    key: str,
    groups: Sequence[str],
    amounts: Sequence[str],
    slice_width: int,
) -> DataFrame:
    """Sum ``amounts`` by ``groups`` and the ``state`` of each fact's key as of the fact's time.

    Both inputs have ``key`` and an integer ``instant``; ``states`` has one non-null ``state`` per
    key and instant. Each fact gets the latest state at or before its instant, with no lookback
    limit, or null if there is none.

    Facts and states are sorted together within time slices, so a hot key is spread over many tasks.
    Facts with no matching state in their own slice are pre-aggregated; only those sums and each
    slice's final state go through a window over the whole key. Each input is read once.
    """
    timeline = (
        facts.withColumn("_is_fact", lit(True))
        .unionByName(
            states.withColumn("_is_fact", lit(False)), allowMissingColumns=True
        )
        .withColumn("_slice", floor_div("instant", slice_width))
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy("instant", "_is_fact")
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_state = last("state", ignorenulls=True)
    is_fact = col("_is_fact")
    slice_totals = (
        timeline.withColumns(
            {
                "_found": when(is_fact, latest_state.over(slice_window)),
                "_closing": when(~is_fact, latest_state.over(full_slice_window)),
            }
        )
        .groupBy(key, "_slice", "_is_fact", "_found", "_closing", *groups)
        .agg(*sum_columns(*amounts))
    )

    # Sums already matched to a state stay partitioned by slice, outside the key-wide window.
    matched_slice = when(col("_found").isNotNull(), col("_slice"))
    cross_slice_window = Window.partitionBy(key, matched_slice).orderBy(
        "_slice", is_fact.desc()
    )
    forward_filled_state = last("_closing", ignorenulls=True).over(cross_slice_window)
    return (
        slice_totals.withColumn("state", coalesce("_found", forward_filled_state))
        .filter(is_fact)
        .groupBy(*groups, "state")
        .agg(*sum_columns(*amounts))
    )
