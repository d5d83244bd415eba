"""Channel traffic breakdowns by top objects and hotlinking sites."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract

from edgemeter.functions.measures import safe_divide, sum_columns
from edgemeter.operators.joins import join_aggregate
from edgemeter.operators.ranking import top_items_with_total
from edgemeter.sources.access_log import ascii_lower, get_metered_records
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize

TOP_OBJECTS = 10

_REFERER_HOST_PATTERN = r"\A(?i:https?)://([^/:?#]*)"


def get_top_objects(messages_df: DataFrame, top_n: int = TOP_OBJECTS) -> DataFrame:
    """Return each channel's ``top_n`` objects by traffic, with their cumulative traffic share."""
    metric_columns = ["traffic", "requests", "distinct_clients"]
    per_client_df = (
        get_metered_records(messages_df)
        .groupBy("sp_channel", "host", "path", "client")
        .agg(
            *sum_columns("traffic"),
            expr("count_if(is_closing) AS requests"),
            expr("int(client IS NOT NULL) AS distinct_clients"),
        )
    )
    cumulative_traffic = F.sum("traffic").over(
        Window.partitionBy("sp_channel").orderBy("rank")
    )
    top_objects_df = top_items_with_total(
        per_client_df, ["sp_channel"], ["host", "path"], metric_columns, top_n
    )
    return top_objects_df.select(
        "sp_channel",
        col("rank").alias("traffic_rank"),
        "host",
        "path",
        *metric_columns,
        safe_divide(cumulative_traffic, "key_total").alias("cumulative_share"),
    )


def detect_hotlinks(messages_df: DataFrame) -> DataFrame:
    """Sum traffic per channel and referring site, excluding the request host and its subdomains."""
    is_external = "site != '' AND site != own AND NOT endswith(site, '.' || own)"
    records_df = (
        get_metered_records(messages_df)
        .withColumn("own", ascii_lower("host"))
        .withColumn(
            "site",
            ascii_lower(regexp_extract("http_referer", _REFERER_HOST_PATTERN, 1)),
        )
        .withColumn("site", expr(f"if({is_external}, site, NULL)"))
    )
    # Keep non-hotlinked traffic in a row with a null site so it counts towards the channel total.
    site_totals_df = materialize(
        records_df.groupBy("sp_channel", "site").agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT if(site IS NULL, NULL, client)) AS distinct_clients"),
            *sum_columns("traffic"),
        )
    )
    channel_totals_df = site_totals_df.groupBy("sp_channel").agg(
        F.sum("traffic").alias("channel_traffic")
    )
    return (
        join_aggregate(
            site_totals_df.filter("site IS NOT NULL"), channel_totals_df, ["sp_channel"]
        )
        .withColumn("channel_share", safe_divide("traffic", "channel_traffic"))
        .drop("channel_traffic")
    )


def top_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's top ten objects by traffic."""
    return get_top_objects(read_table(spark, data_dir, "access_log"))


def hotlink_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the external sites that hotlink a channel's content and the traffic they generate."""
    return detect_hotlinks(read_table(spark, data_dir, "access_log"))
