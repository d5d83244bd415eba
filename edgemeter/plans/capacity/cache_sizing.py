"""Cache sizing: evaluate each node's requests against LRU caches of different capacities.

A request is a cache hit if its *reuse distance*, the total size of the distinct items requested on
the node since the item's previous request, fits in the cache (Mattson et al., 1970). One distance
per request covers every capacity, so no step-by-step simulation is needed. The distance is the size
of all requests in that interval, minus the size of those that repeat an item within it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    row_number,
    struct,
    xxhash64,
)

from edgemeter.functions.measures import sum_where, sum_columns
from edgemeter.operators.joins import join_aggregate
from edgemeter.operators.ordered import (
    with_balanced_slices,
    with_prefix_max,
    with_prefix_sums,
)
from edgemeter.schemas import MESSAGE_ID_COLUMNS
from edgemeter.sources.access_log import line_fingerprint, get_requests
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize, materialize_and_count

CAPACITIES = (10**7, 10**8, 10**9, 10**10, 10**11)

_ITEM_KEY = ["item_high", "item_low"]
_SLICE_BITS = 20
_DIGIT_BITS = 3


def compute_reuse_distances(messages_df: DataFrame) -> DataFrame:
    """Return ``node_tag``, item ``size`` and reuse ``distance`` per distinct cacheable request.

    An item is an object and byte range, sized by its largest response on the node. The distance is
    null for an item's first request.
    """
    numbered_df, request_count = materialize_and_count(
        _with_position_and_running_bytes(_get_cacheable_requests(messages_df))
    )
    offsets = struct("position", "passed")
    with_previous_df = materialize(
        with_prefix_max(
            numbered_df, _ITEM_KEY, "position", 1 << _SLICE_BITS, earlier=offsets
        ).selectExpr(
            *("node_tag", "size", "position", "earlier.position AS previous"),
            "passed - earlier.passed AS between_bytes",
        )
    )
    nested_reuse_df = _sum_nested_reuse_bytes(
        with_previous_df.filter("previous IS NOT NULL"), request_count
    )
    return with_previous_df.join(nested_reuse_df, "position", "left").selectExpr(
        "node_tag", "size", "between_bytes - coalesce(repeated, 0) AS distance"
    )


def _get_cacheable_requests(messages_df: DataFrame) -> DataFrame:
    """Return distinct cacheable requests, keyed by a 128-bit hash of node, host, path and range."""
    cache_key = concat_ws("|", "node_tag", "host", "path", "http_range")
    deduplicated_df = materialize(
        get_requests(messages_df)
        .filter("request_method = 'GET' AND status IN (200, 206) AND msec > 0")
        .withColumns({name: xxhash64(lit(name), cache_key) for name in _ITEM_KEY})
        .groupBy(*line_fingerprint(), "node_tag", "msec", "body_bytes_sent", *_ITEM_KEY)
        .agg(F.min(struct(*MESSAGE_ID_COLUMNS)).alias("address"))
        .select("node_tag", "msec", "address", "body_bytes_sent", *_ITEM_KEY)
    )
    item_sizes_df = deduplicated_df.groupBy(*_ITEM_KEY).agg(
        expr("greatest(max(body_bytes_sent), 0) AS size")
    )
    return join_aggregate(
        deduplicated_df.drop("body_bytes_sent"), item_sizes_df, _ITEM_KEY
    )


def _with_position_and_running_bytes(requests_df: DataFrame) -> DataFrame:
    """Add a global ``position`` and running byte total (``passed``), ordered by node and time."""
    sort_columns = ["node_tag", "msec", "address"]
    slice_window = Window.partitionBy("slice_no").orderBy(*sort_columns)
    sliced_df = materialize(
        with_balanced_slices(requests_df, sort_columns).select(
            *("slice_no", "node_tag", "size", *_ITEM_KEY),
            row_number().over(slice_window).alias("position"),
            F.sum("size").over(slice_window).alias("passed"),
        )
    )
    slice_totals_df = sliced_df.groupBy("slice_no").agg(
        count("*").alias("rows"), *sum_columns("size")
    )
    slice_offsets_df = slice_totals_df.selectExpr(
        "slice_no",
        "sum(rows) OVER (ORDER BY slice_no) - rows AS rows_before",
        "sum(size) OVER (ORDER BY slice_no) - size AS bytes_before",
    )
    return join_aggregate(sliced_df, slice_offsets_df, ["slice_no"]).selectExpr(
        *("node_tag", "size", *_ITEM_KEY),
        "rows_before + position AS position",
        "bytes_before + passed AS passed",
    )


def _sum_nested_reuse_bytes(reuses_df: DataFrame, positions: int) -> DataFrame:
    """Sum the sizes of the reuses nested strictly between each ``previous`` and ``position``.

    A nested reuse has a greater ``previous`` and a smaller ``position``. Each pair is counted once,
    at the level of the most significant octal digit in which the positions differ, using prefix
    sums ordered by descending ``previous`` among positions that share all higher digits.
    """
    digits = range(1, 1 << _DIGIT_BITS)
    bit_offset = f"explode(sequence(0, {positions.bit_length()}, {_DIGIT_BITS})) AS bit"
    levels_df = reuses_df.selectExpr(
        "position", "previous", "size", bit_offset
    ).selectExpr(
        "*",
        f"position >> (bit + {_DIGIT_BITS}) AS higher",
        f"position >> bit & {digits[-1]} AS digit",
        "-previous AS latest_first",
    )
    lower_digit_sizes = {
        f"below_{digit}": expr(f"if(digit < {digit}, size, NULL)") for digit in digits
    }
    prefix_sums_df = with_prefix_sums(
        levels_df,
        ["bit", "higher"],
        "latest_first",
        1 << _SLICE_BITS,
        **lower_digit_sizes,
    )
    nested_bytes = get(array(*lower_digit_sizes), col("digit").cast("int") - 1)
    return prefix_sums_df.groupBy("position").agg(F.sum(nested_bytes).alias("repeated"))


def compute_capacity_curve(
    messages_df: DataFrame, capacities: Sequence[int] = CAPACITIES
) -> DataFrame:
    """Compute cache hits and bytes served per node and capacity, starting from a cold cache."""
    is_hit = col("distance") <= col("capacity_bytes")
    return (
        compute_reuse_distances(messages_df)
        .withColumn(
            "capacity_bytes", explode(lit(list(capacities)).cast("array<bigint>"))
        )
        .groupBy("node_tag", "capacity_bytes")
        .agg(
            count("*").alias("requests"),
            F.sum("size").alias("requested_bytes"),
            count_if(is_hit).alias("served_requests"),
            sum_where(is_hit, "size").alias("served_bytes"),
        )
    )


def cache_capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each node's cache hits at several capacities, to show the benefit of more storage."""
    return compute_capacity_curve(read_table(spark, data_dir, "access_log"))
