"""Size-balanced sharding that co-locates similar documents, using the leaves of a k-d tree.

Each node is split at the byte-weighted median of its widest metadata dimension, with width
normalized by that dimension's global range. A node with an odd number of target shards is split
proportionally. All medians of a level are computed together by iteratively refining histograms
aggregated in Spark, so no sort is needed and only a bounded number of bins is collected.

Ties in a dimension are broken by group and then by document. A group whose rows have identical
metadata therefore stays in one shard, unless the shards can only be balanced by splitting it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from edgemeter.llm.frames import (
    nested_literal,
    bucket_count,
    bucket_totals,
    nest_columns,
    unnest_columns,
    with_prefix_sum,
)
from edgemeter.workspace import materialize

# A row's sort key per dimension packs three fields of this width: coordinate, group and document.
_FIELD_BITS = 21
_FIELD_MAX = (1 << _FIELD_BITS) - 1
_MAX_BIN_BITS = 10
_BINS_PER_PASS = 1 << 17
_NODE_TABLE = "array<array<long>>"


@dataclass
class _MedianSearch:
    """Search state for a node's split point in the key range ``low`` to ``high`` on one ``axis``.

    ``missing`` is the number of bytes in that range that belong below the split. ``fewest`` and
    ``most`` bound the corresponding row count, so that very large documents leave no shard empty.
    Keys above the split point ``cut`` go to the child whose first shard is ``upper``.
    """

    axis: int
    upper: int
    low: int
    high: int
    missing: float
    fewest: int
    most: int
    cut: int | None = None

    def shift(self, bin_bits: int) -> int:
        """Return how many low key bits the next histogram ignores; groups are split last."""
        differing_bits = (self.low ^ self.high).bit_length()
        return max(
            differing_bits - bin_bits,
            _FIELD_BITS if differing_bits > _FIELD_BITS else 0,
        )

    def narrow(self, bins: list[Row], tolerance_bytes: float) -> None:
        """Narrow the range to the median's bin, and split at its edge if within tolerance."""
        for bin_row in bins:
            target_reached = (
                bin_row.bytes >= self.missing and bin_row.rows >= self.fewest
            )
            if target_reached or bin_row.rows > self.most or bin_row is bins[-1]:
                break
            self.missing -= bin_row.bytes
            self.fewest -= bin_row.rows
            self.most -= bin_row.rows
        self.low, self.high = bin_row.low, bin_row.high
        shortfall = abs(self.missing) if self.fewest <= 0 else math.inf
        excess = (
            abs(bin_row.bytes - self.missing) if bin_row.rows <= self.most else math.inf
        )
        if min(shortfall, excess) <= tolerance_bytes or self.low == self.high:
            self.cut = self.high if excess <= shortfall else self.low - 1


def categorical_dimension(column: Column) -> Column:
    """Hash a categorical column, such as a language, into a numeric sharding dimension."""
    return F.hash(column)


def assign_shards(
    docs: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    group: Column,
    *,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add each row's ``shard`` and a consecutive ``slot`` in it, ordered by a hash of ``doc_id``.

    Nodes are split until each leaf holds ``target_bytes``, or an equal share of the data if
    ``shards`` is given. A split deviates from its median by at most ``tolerance`` of a shard, or by
    half a document, unless that would leave a shard empty.

    A null or negative ``size`` counts as 0, and a null or non-finite coordinate as the minimum.
    Exact duplicate rows, ``doc_id`` included, share a shard and get distinct slots. Shards are
    empty only if there are too few rows. Other columns pass through, and any with the same name as
    an output column are overwritten.
    """
    if not dimensions or target_bytes < 1 or shards is not None and shards < 1:
        raise ValueError(
            "Sharding needs a dimension, and a positive size or number of shards"
        )
    rows = docs.select(
        nest_columns(),
        greatest(size.cast("long"), lit(0)).alias("bytes"),
        array(
            *(_finite_or_null(dimension.cast("double")) for dimension in dimensions)
        ).alias("point"),
        xxhash64(group).alias("group"),
        xxhash64("doc_id").alias("draw"),
    )
    points = materialize(rows.drop("row"))
    global_stats = points.agg(*_extent_aggregates("point", len(dimensions))).first()
    total_bytes = global_stats.bytes or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    rows, points = (
        _with_keys(df, global_stats.lows, global_stats.highs) for df in (rows, points)
    )
    tree, leaves, tolerance_bytes = [], {0: shards}, tolerance * total_bytes / shards
    while nodes_to_split := {
        node: count for node, count in leaves.items() if count > 1
    }:
        tree.append(
            _find_median_splits(
                _route_to_nodes(points, tree),
                nodes_to_split,
                len(dimensions),
                tolerance_bytes,
            )
        )
        leaves = {}
        for node, median in tree[-1].items():
            leaves[node] = median.upper - node
            leaves[median.upper] = nodes_to_split[node] - leaves[node]

    row_counts = bucket_totals(_route_to_nodes(points, tree), "shard", lit(1))
    sort_columns = ["draw", "group", "bytes"]
    numbered = with_prefix_sum(
        _route_to_nodes(rows, tree), row_counts, "shard", sort_columns, lit(1)
    )
    return unnest_columns(numbered.withColumnRenamed("before", "slot"), "shard", "slot")


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)


def _extent_aggregates(column: str, num_axes: int) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        array(*(F.min(col(column)[axis]) for axis in range(num_axes))).alias("lows"),
        array(*(F.max(col(column)[axis]) for axis in range(num_axes))).alias("highs"),
    ]


def _with_keys(points: DataFrame, lows: list, highs: list) -> DataFrame:
    tiebreaker = expr(f"(group & {_FIELD_MAX}) << {_FIELD_BITS} | draw & {_FIELD_MAX}")
    keys = []
    for axis, (low, high) in enumerate(zip(lows, highs)):
        normalized = (
            (col("point")[axis] - low) / (high - low) if low != high else lit(0)
        )
        coordinate = coalesce((normalized * _FIELD_MAX).cast("long"), lit(0))
        keys.append(shiftleft(coordinate, 2 * _FIELD_BITS).bitwiseOR(tiebreaker))
    bucket = shiftright("draw", 64 - bucket_count(points.sparkSession).bit_length())
    return points.withColumns({"keys": array(*keys), "lane": bucket})


def _to_node_table(values: dict[int, list[int]]) -> list[list[int] | None]:
    return [values.get(node) for node in range(max(values, default=0) + 1)]


def _find_median_splits(
    points: DataFrame,
    nodes_to_split: dict[int, int],
    num_axes: int,
    tolerance_bytes: float,
) -> dict[int, _MedianSearch]:
    """Split each non-empty node of a level; ``nodes_to_split`` maps nodes to shard counts."""
    medians = {}
    for node in (
        points.groupBy("shard").agg(*_extent_aggregates("keys", num_axes)).collect()
    ):
        if num_shards := nodes_to_split.get(node.shard):
            bounds = zip(node.lows, node.highs)
            widths = [
                (high >> 2 * _FIELD_BITS) - (low >> 2 * _FIELD_BITS)
                for low, high in bounds
            ]
            axis = widths.index(max(widths))
            lower_shards = num_shards // 2
            min_rows = min(lower_shards, node.rows * lower_shards // num_shards)
            medians[node.shard] = _MedianSearch(
                axis=axis,
                upper=node.shard + lower_shards,
                low=node.lows[axis],
                high=node.highs[axis],
                missing=node.bytes * lower_shards / num_shards,
                fewest=min_rows,
                most=max(min_rows, node.rows - (num_shards - lower_shards)),
            )

    while pending := {node: m for node, m in medians.items() if m.cut is None}:
        bin_bits = min(
            _MAX_BIN_BITS, max(2, (_BINS_PER_PASS // len(pending)).bit_length() - 1)
        )
        bin_specs = {
            node: [m.axis, m.low, m.high, m.shift(bin_bits)]
            for node, m in pending.items()
        }
        histogram = (
            points.withColumn(
                "zoom",
                get(nested_literal(_to_node_table(bin_specs), _NODE_TABLE), "shard"),
            )
            .selectExpr("*", "keys[int(zoom[0])] AS key")
            .selectExpr(
                "*",
                "if(key BETWEEN zoom[1] AND zoom[2], key >> int(zoom[3]), -1) AS bin",
            )
            .groupBy("shard", "bin")
            .agg(F.min("key"), F.max("key"), F.sum("bytes"), F.count("*"))
            .toDF("shard", "bin", "low", "high", "bytes", "rows")
        )
        bins_in_range = sorted(row for row in histogram.collect() if row.bin >= 0)
        for node, bins in groupby(bins_in_range, key=lambda row: row.shard):
            pending[node].narrow(list(bins), tolerance_bytes)
    return medians


def _route_to_nodes(
    points: DataFrame, tree: list[dict[int, _MedianSearch]]
) -> DataFrame:
    """Traverse the tree built so far and add ``shard``, the first shard of each row's node."""
    levels = [
        _to_node_table(
            {
                node: [median.axis, median.cut, median.upper]
                for node, median in level.items()
            }
        )
        for level in tree
    ]

    def select_child(node: Column, level: Column) -> Column:
        axis, split_key, upper = (get(level, node)[field] for field in range(3))
        return when(
            col("keys")[axis.cast("int")] > split_key, upper.cast("int")
        ).otherwise(node)

    shard = aggregate(
        nested_literal(levels, f"array<{_NODE_TABLE}>"), lit(0), select_child
    )
    return points.withColumn("shard", coalesce(shard, lit(0)))
