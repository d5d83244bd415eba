"""Helpers for joining per-key aggregates back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from edgemeter.workspace import materialize


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching how ``groupBy`` compares keys."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [expr(f"`{key}` <=> `{alias}`") for key, alias in aliases.items()]
    if extra_condition is not None:
        conditions.append(extra_condition)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join an aggregate with one row per key to ``df``, whose keys may be skewed.

    The aggregate is materialized first, so Spark broadcasts it if it is small enough and avoids
    shuffling ``df``. Otherwise, adaptive query execution splits hot keys across tasks, which it can
    do only when both join sides come directly from shuffles.
    """
    return df.join(materialize(aggregate_df), list(keys))
