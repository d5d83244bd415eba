"""Exact percentiles per group, without holding a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from edgemeter.functions.measures import sum_columns
from edgemeter.operators.joins import join_null_safe

# Log-scale bins have a relative width under one percent, and a few thousand cover any range.
_LOG_BIN_EXPR = "coalesce(floor(signum(_value) * log1p(abs(_value) * 1e6) * 128), 0)"


def percentiles_with_sums(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    addends: Mapping[str, Column],
) -> DataFrame:
    """Compute the named nearest-rank ``percentiles`` of ``value`` and sums of ``addends`` per key.

    ``measured`` counts the non-null values. Percentile p is the value at rank ceil(p * measured /
    100), or null if there are no values.

    A single pass over the input builds a histogram of distinct values. Its counts are rolled up
    into coarse bins, and only bins that contain a requested rank are expanded again. Both steps
    use the same histogram columns, so Spark computes it once and reuses its shuffle.
    """
    sum_cols = ["measured", *addends]
    histogram = (
        df.groupBy(*keys, value.alias("_value"))
        .agg(
            count(value).alias("measured"),
            *(F.sum(addend).alias(name) for name, addend in addends.items()),
        )
        .withColumn("_band", expr(_LOG_BIN_EXPR))
    )
    bins = _cumulative_bins(histogram, keys, sum_cols)
    ranks = {
        name: f"({percent} * _all + 99) div 100"
        for name, percent in percentiles.items()
    }
    contains_rank = " OR ".join(
        f"{rank} - _below BETWEEN 1 AND _unopened.measured" for rank in ranks.values()
    )
    bin_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    measures = {
        name: expr(f"if(measured IS NULL, _unopened.{name}, {name})")
        for name in sum_cols
    }
    expanded_bins = (
        join_null_safe(bins, histogram, [*keys, "_band"], "left", expr(contains_rank))
        .withColumns(measures)
        .withColumn("_rank", col("_below") + F.sum("measured").over(bin_window))
    )
    percentile_exprs = [
        f"min(if(_rank >= {rank}, _value, NULL)) AS {name}"
        for name, rank in ranks.items()
    ]
    return expanded_bins.groupBy(*keys).agg(
        *sum_columns(*sum_cols), *map(expr, percentile_exprs)
    )


def _cumulative_bins(
    histogram: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return each bin's sums, the count of values in lower bins, and the key's total count."""
    cumulative_window = Window.partitionBy(*keys).orderBy("_band")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histogram.groupBy(*keys, "_band")
        .agg(*sum_columns(*sum_cols))
        .select(
            *keys,
            "_band",
            (F.sum("measured").over(cumulative_window) - col("measured")).alias(
                "_below"
            ),
            F.sum("measured").over(full_window).alias("_all"),
            struct(*sum_cols).alias("_unopened"),
        )
    )
