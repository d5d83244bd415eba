"""Group ordered rows into maximal runs (gaps and islands) and merge intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, max_by, min_by, when

from edgemeter.functions.measures import sum_columns
from edgemeter.operators.joins import join_null_safe
from edgemeter.operators.ordered import with_prefix_max


def number_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], state_col: str
) -> DataFrame:
    """Add a 1-based ``run_no`` that increments whenever the non-null ``state_col`` changes.

    Each key is sorted in a single task, so it must identify a slice or have pre-aggregated rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    continues_run = lag(state_col).over(window) == col(state_col)
    return _count_run_starts(df, window, continues_run)


def number_spans(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Assign the same ``run_no`` to time spans that overlap or are at most ``max_gap`` apart.

    Each key is sorted in a single task, so spans must be pre-aggregated, e.g. one per time bucket.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _count_run_starts(
        spans, window, col(start_col) - previous_max_end <= max_gap
    )


def _count_run_starts(
    df: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    flagged = df.withColumn("run_no", when(continues_run, 0).otherwise(1))
    return flagged.withColumn("run_no", F.sum("run_no").over(window))


def join_sliced_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    slice_col: str,
    state_col: str,
    start_col: str,
) -> DataFrame:
    """Renumber per-slice runs so that ``run_no`` is sequential across each key.

    ``partial_runs`` has one row per key, slice and ``run_no``, and is read twice. Runs that
    continue across a slice boundary share a number. ``next_start`` is the next partial run's
    ``start_col``. The per-key window processes one row per slice, however often the state changes.
    """
    key_window = Window.partitionBy(*keys).orderBy(slice_col)
    continues_run = (
        lag("last_state").over(key_window).eqNullSafe(col("first_state")).cast("int")
    )
    slice_summaries = (
        partial_runs.groupBy(*keys, slice_col)
        .agg(
            F.max("run_no").alias("runs"),
            min_by(state_col, "run_no").alias("first_state"),
            max_by(state_col, "run_no").alias("last_state"),
            F.min(start_col).alias("first_start"),
        )
        .withColumn("new_runs", col("runs") - continues_run)
        .select(
            *keys,
            slice_col,
            (F.sum("new_runs").over(key_window) - col("runs")).alias("_runs_before"),
            lead("first_start").over(key_window).alias("next_start"),
        )
    )
    slice_window = Window.partitionBy(*keys, slice_col).orderBy("run_no")
    return (
        join_null_safe(partial_runs, slice_summaries, [*keys, slice_col])
        .withColumn(
            "next_start", coalesce(lead(start_col).over(slice_window), "next_start")
        )
        .withColumn("run_no", col("run_no") + col("_runs_before"))
        .drop("_runs_before")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], slice_width: int
) -> DataFrame:
    """Merge overlapping or adjacent integer intervals per key, summing ``sum_cols``.

    ``first`` and ``last`` are inclusive bounds, and ``first`` must be unique within a key. A key
    may have any number of intervals. ``intervals`` is read several times.
    """
    with_max_end = with_prefix_max(
        intervals, keys, "first", slice_width, reach=col("last")
    )
    run_start = expr("if(first <= reach + 1, NULL, first)")
    with_run_start = with_prefix_max(
        with_max_end, keys, "first", slice_width, opened_at=run_start
    )
    return with_run_start.groupBy(
        *keys, coalesce(run_start, "opened_at").alias("first")
    ).agg(F.max("last").alias("last"), *sum_columns(*sum_cols))
