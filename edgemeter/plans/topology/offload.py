"""Origin offload: how much of a channel's traffic is served by caches instead of its origin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgemeter.functions.measures import safe_divide, sum_where, sum_columns
from edgemeter.sources.access_log import get_metered_records
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize

# Unpivot each record's addresses (up to three) into rows so that the log is scanned only once.
_ADDRESS_UNPIVOT_SQL = """stack(3,
    'client', remote_addr, sp_channel, record_date,
    'upstream', if(cache_hit, '-', upstream), sp_channel, record_date,
    'server', server_addr, NULL, NULL) AS (role, address, sp_channel, record_date)"""


def compute_origin_offload(messages: DataFrame) -> DataFrame:
    """Compute viewer, cache-to-cache and origin traffic per channel and day.

    A cache is any address that logs metered records. Parent caches log their children's fetches, so
    ``internal_traffic`` is metered although no viewer received it. ``offload_ratio`` is the fraction
    of viewer traffic that the origin did not have to serve.
    """
    address_traffic = materialize(
        get_metered_records(messages)
        .selectExpr(_ADDRESS_UNPIVOT_SQL, "traffic")
        .filter("role = 'client' OR address NOT IN ('-', '')")
        .groupBy("role", "address", "sp_channel", "record_date")
        .agg(*sum_columns("traffic"))
    )
    caches = address_traffic.filter("role = 'server'").selectExpr(
        "address", "true AS is_cache"
    )
    conditions = {
        "viewer_traffic": "role = 'client' AND is_cache IS NULL",
        "internal_traffic": "role = 'client' AND is_cache",
        "origin_traffic": "role = 'upstream' AND is_cache IS NULL",
    }
    return (
        address_traffic.filter("role != 'server'")
        .join(caches, "address", "left")
        .groupBy("sp_channel", "record_date")
        .agg(
            *(
                sum_where(expr(condition), "traffic").alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "offload_ratio", 1 - safe_divide("origin_traffic", "viewer_traffic")
        )
    )


def origin_offload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily traffic to viewers, between caches and from its origin."""
    return compute_origin_offload(read_table(spark, data_dir, "access_log"))
