"""Match messages to offset ranges without a range join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from edgemeter.schemas import TOPIC_PARTITION_KEY

_BLOCK_BITS = 16


def filter_non_empty_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges that span at least one offset."""
    return ranges.filter("from_offset < until_offset")


def explode_range_boundaries(ranges: DataFrame) -> DataFrame:
    """Emit two ``boundary`` rows per range, with ``step`` 1 at the start and -1 at the end."""
    return ranges.selectExpr(
        "*", "stack(2, from_offset, 1, until_offset, -1) AS (boundary, step)"
    )


def aggregate_by_segment(
    messages: DataFrame, ranges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Split each partition's offsets at all range boundaries and aggregate messages per segment.

    A segment starts at ``boundary`` and is entirely inside or outside each range. ``step`` is the
    number of ranges that start there minus the number that end there. ``aggregates`` must ignore
    rows with null message columns, which represent range boundaries.

    Messages and boundaries are sorted together once, regardless of how many ranges overlap. The
    sort runs in blocks of 65,536 offsets to spread a hot partition across tasks, reducing it to
    one row per block and two per batch.
    """
    boundaries = (
        explode_range_boundaries(filter_non_empty_ranges(ranges))
        .groupBy(*TOPIC_PARTITION_KEY, "boundary")
        .agg(F.sum("step").alias("step"))
    )
    combined = messages.unionByName(boundaries, allowMissingColumns=True).selectExpr(
        "*",
        "coalesce(msg_offset, boundary) AS _offset",
        f"shiftleft(shiftright(coalesce(msg_offset, boundary), {_BLOCK_BITS}), {_BLOCK_BITS}) "
        "AS _block",
    )
    block_window = Window.partitionBy(*TOPIC_PARTITION_KEY, "_block").orderBy("_offset")
    return (
        combined.withColumn(
            "boundary", coalesce(F.max("boundary").over(block_window), "_block")
        )
        .groupBy(*TOPIC_PARTITION_KEY, "_block", "boundary")
        .agg(expr("coalesce(sum(step), 0) AS step"), *aggregates)
        .drop("_block")
    )
