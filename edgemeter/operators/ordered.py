"""Skew-resistant prefix aggregates and lags over each key's ordered rows.

A window partitioned by the key alone would sort a hot key in a single task. These operators split
each key's rows into consecutive slices, process the slices in parallel, and carry over only the
state that the next slice needs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    sequence,
    spark_partition_id,
    when,
)

from edgemeter.functions.clock import floor_div
from edgemeter.functions.measures import zero_if_null
from edgemeter.operators.joins import join_null_safe
from edgemeter.workspace import materialize

_SLICE_TO_LOOKBACK_RATIO = 10


def with_balanced_slices(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``slice_no``, numbering roughly equal range partitions of the unique ``order_by`` key.

    Fixed-width slices are cheaper, but cannot split a burst of rows with the same timestamp. Range
    partitioning scans the input twice to find the boundaries, so it is materialized first.
    """
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        materialize(rows)
        .repartitionByRange(num_slices, *order_by)
        .withColumn("slice_no", spark_partition_id())
        .repartitionById(num_slices, "slice_no")
    )


def with_prefix_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_width: int,
    **values: Column,
) -> DataFrame:
    """Add a column per keyword argument with its maximum over the key's preceding rows.

    ``order_col`` must hold integers that are unique within a key, so a task sorts at most
    ``slice_width`` rows per slice. The window over the whole key processes only one row per slice.
    """
    return _with_prefix_aggregate(
        rows, keys, order_col, slice_width, values, F.max, greatest
    )


def with_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_width: int,
    **values: Column,
) -> DataFrame:
    """Like :func:`with_prefix_max`, but sum the preceding values, defaulting to 0."""
    return _with_prefix_aggregate(
        rows,
        keys,
        order_col,
        slice_width,
        values,
        F.sum,
        lambda a, b: zero_if_null(a) + zero_if_null(b),
    )


def _with_prefix_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_width: int,
    values: dict[str, Column],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, str], Column],
) -> DataFrame:
    sliced = rows.withColumns({"_slice": floor_div(order_col, slice_width), **values})
    frame = (Window.unboundedPreceding, -1)
    preceding_slices = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*keys, "_slice").orderBy(order_col).rowsBetween(*frame)
    )

    prefix_aliases = {name: f"_carried_{name}" for name in values}
    slice_prefixes = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(aggregate(name).alias(alias) for name, alias in prefix_aliases.items()))
        .withColumns(
            {
                alias: aggregate(alias).over(preceding_slices)
                for alias in prefix_aliases.values()
            }
        )
    )
    result_columns = {
        name: combine(aggregate(name).over(preceding_rows), alias)
        for name, alias in prefix_aliases.items()
    }
    joined = join_null_safe(sliced, slice_prefixes, [*keys, "_slice"], "left")
    return joined.withColumns(result_columns).drop("_slice", *prefix_aliases.values())


def with_bounded_lag(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
    lookback_seconds: int,
    **values: str,
) -> DataFrame:
    """Add a column per keyword argument with its value from the key's previous row.

    Rows are ordered by ``time_col`` (in seconds), then ``order_by``. The result is null if the
    previous row is more than ``lookback_seconds`` earlier. Each time slice therefore needs only a
    copy of the last ``lookback_seconds`` of the previous slice, which avoids a join.
    """
    slice_width = lookback_seconds * _SLICE_TO_LOOKBACK_RATIO
    row_slice = floor_div(time_col, slice_width)
    target_slices = sequence(
        row_slice, floor_div(col(time_col) + lookback_seconds, slice_width)
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col, *order_by)
    is_recent = col(time_col) - lag(time_col).over(slice_window) <= lookback_seconds
    lag_columns = {
        name: when(is_recent, lag(column).over(slice_window))
        for name, column in values.items()
    }
    return (
        rows.withColumn("_slice", explode(target_slices))
        .withColumns(lag_columns)
        .filter(col("_slice") == row_slice)
        .drop("_slice")
    )
