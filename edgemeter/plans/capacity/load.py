"""Node load metrics: top channels, server imbalance and peak download concurrency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from edgemeter.functions.clock import BUCKET, format_date, floor_div, to_millis
from edgemeter.functions.measures import (
    is_valid_duration,
    argmax_label,
    safe_divide,
    sum_columns,
)
from edgemeter.operators.ranking import top_items_with_total
from edgemeter.schemas import BLANK_VALUES
from edgemeter.sources.access_log import (
    get_metered_records,
    get_requests,
    deduplicate_lines,
)
from edgemeter.sources.tables import read_table
from edgemeter.sources.traffic_store import sum_traffic_by
from edgemeter.workspace import materialize

TOP_CHANNELS = 5


def get_top_channels(traffic_df: DataFrame, top_n: int = TOP_CHANNELS) -> DataFrame:
    """Return the ``top_n`` channels by traffic per node and day, with their previous-day rank.

    This avoids a full sort of each node's channels. The previous rank is only needed for the top
    channels, and is computed as one plus the number of channels that ranked ahead of them.
    """
    day_key = ["node_tag", "record_date"]
    daily_df = materialize(sum_traffic_by(traffic_df, *day_key, "sp_channel"))
    previous_day_df = daily_df.selectExpr(
        "node_tag",
        "string(date_add(date(record_date), 1)) AS record_date",
        "sp_channel",
        "struct(-traffic AS lack, sp_channel) AS standing",
    )
    top_channels_df = materialize(
        top_items_with_total(
            daily_df, day_key, ["sp_channel"], ["traffic"], top_n
        ).join(previous_day_df, [*day_key, "sp_channel"], "left")
    )
    previous_sort_keys_df = previous_day_df.selectExpr(*day_key, "standing AS rival")
    return (
        top_channels_df.join(previous_sort_keys_df, day_key, "left")
        .groupBy(*day_key, col("rank").alias("traffic_rank"), "sp_channel", "traffic")
        .agg(
            safe_divide("traffic", F.max("key_total")).alias("node_share"),
            expr("int(nullif(count_if(rival <= standing), 0)) AS previous_rank"),
        )
    )


def compute_server_imbalance(messages_df: DataFrame) -> DataFrame:
    """Compute the ratio of maximum to mean server traffic per node and day."""
    day_key = ["node_tag", "record_date"]
    imbalance = safe_divide(col("busiest_traffic") * col("devices"), "traffic")
    return (
        get_metered_records(messages_df)
        .filter(~col("device_id").isin(*BLANK_VALUES))
        .groupBy(*day_key, "device_id")
        .agg(*sum_columns("traffic"))
        .groupBy(*day_key)
        .agg(
            count("*").alias("devices"),
            *sum_columns("traffic"),
            argmax_label("device_id", "traffic").alias("busiest_device"),
            F.max("traffic").alias("busiest_traffic"),
        )
        .withColumn("imbalance", when(col("traffic") > 0, imbalance))
    )


def compute_peak_concurrency(messages_df: DataFrame) -> DataFrame:
    """Compute peak concurrent downloads per node and day, measured at download start times.

    Uses a sweep line over start and end events, partitioned into five-minute slices. Each slice
    yields a local peak and a net change; adding the net changes of all earlier slices to the local
    peak gives the actual concurrency.
    """
    downloads_df = deduplicate_lines(
        get_requests(messages_df).filter(
            (col("msec") > 0) & is_valid_duration("request_time")
        ),
        "node_tag",
        (to_millis("msec") - to_millis("request_time")).alias("start_ms"),
        to_millis("msec").alias("end_ms"),
    )
    events_df = (
        downloads_df.selectExpr(
            "node_tag", "stack(2, start_ms, 1, end_ms, -1) AS (at_ms, change)"
        )
        .groupBy("node_tag", "at_ms")
        .agg(*sum_columns("change"), expr("count_if(change > 0) AS downloads"))
        .withColumn("slice_no", floor_div("at_ms", BUCKET * 1000))
    )
    slice_window = Window.partitionBy("node_tag", "slice_no").orderBy("at_ms")
    slices_df = (
        events_df.withColumn("level", F.sum("change").over(slice_window))
        .groupBy("node_tag", "slice_no")
        .agg(
            *sum_columns("change", "downloads"),
            expr(
                "max(if(downloads > 0, struct(level, -at_ms AS earliness), NULL)) AS top"
            ),
        )
    )
    cumulative_change = F.sum("change").over(
        Window.partitionBy("node_tag").orderBy("slice_no")
    )
    return (
        slices_df.withColumn(
            "level", cumulative_change - col("change") + col("top.level")
        )
        .withColumn("at_ms", -col("top.earliness"))
        .filter("downloads > 0")
        .groupBy("node_tag", format_date(col("slice_no") * BUCKET).alias("start_date"))
        .agg(
            *sum_columns("downloads"),
            F.max("level").alias("peak_downloads"),
            argmax_label("at_ms", "level").alias("peak_at_ms"),
        )
    )


def top_channels_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five channels by traffic per node and day, with their previous-day rank."""
    return get_top_channels(read_table(spark, data_dir, "traffic_store"))


def server_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly each node's daily traffic is distributed across its servers."""
    return compute_server_imbalance(read_table(spark, data_dir, "access_log"))


def peak_concurrent_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent downloads per node and day, for sizing connection limits."""
    return compute_peak_concurrency(read_table(spark, data_dir, "access_log"))
