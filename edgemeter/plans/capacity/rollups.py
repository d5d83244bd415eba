"""Hourly, daily and monthly rollups of five-minute traffic."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring

from edgemeter.functions.measures import bits_per_second, sum_columns
from edgemeter.sinks.reports import save_report
from edgemeter.sources.tables import read_table
from edgemeter.sources.traffic_store import get_dated_rows
from edgemeter.workspace import new_folder

# Maps each grain, finest first, to the ``record_time`` prefix length that identifies its period.
GRAINS = {"hour": 13, "day": 10, "month": 7}
GROUPING_SETS = (("sp_channel", "node_tag"), ("sp_channel",), ("node_tag",), ())


def write_rollups(traffic_df: DataFrame, output_dir: str) -> DataFrame:
    """Write a ``traffic_by_<grain>`` table per grain under ``output_dir`` and return their union.

    Each table has totals per channel and node, per channel, per node and overall, with rolled-up
    dimensions set to null. The input is read once, and each grain is built from the next finer one.
    """
    grouping_sets = [["record_time", *dimensions] for dimensions in GROUPING_SETS]
    finer_df = (
        get_dated_rows(traffic_df)
        .groupingSets(grouping_sets, "record_time", *GROUPING_SETS[0])
        .agg(*sum_columns("traffic"))
        .withColumnRenamed("record_time", "period")
        .withColumns({"active_buckets": lit(1), "peak_bps": bits_per_second("traffic")})
    )
    rollup_dfs = []
    for grain, prefix_length in GRAINS.items():
        period = substring("period", 1, prefix_length).alias("period")
        rollup_df = finer_df.groupBy(
            lit(grain).alias("grain"), period, *GROUPING_SETS[0]
        ).agg(
            *sum_columns("traffic", "active_buckets"),
            F.max("peak_bps").alias("peak_bps"),
        )
        finer_df = save_report(rollup_df, f"{output_dir}/traffic_by_{grain}")
        rollup_dfs.append(finer_df)
    return reduce(DataFrame.unionByName, rollup_dfs)


def traffic_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and peak bandwidth by hour, day and month, per channel, node and overall."""
    return write_rollups(
        read_table(spark, data_dir, "traffic_store"), new_folder(spark, "rollups")
    )
