"""Cache dependency analysis: paths to the origin, routing loops and failure impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from edgemeter.functions.measures import argmax_label, sum_where, sum_columns
from edgemeter.operators.graphs import find_roots
from edgemeter.operators.reach import aggregate_dependents
from edgemeter.schemas import BLANK_VALUES
from edgemeter.sources.access_log import get_valid_records
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize


def _get_server_records(messages: DataFrame) -> DataFrame:
    return get_valid_records(messages).filter(~col("server_addr").isin(*BLANK_VALUES))


def find_upstream_roots(messages: DataFrame) -> DataFrame:
    """Find each server's most frequent upstream and follow the chain to a root or a loop."""
    main_upstreams = (
        _get_server_records(messages)
        .filter(~col("upstream").isin(*BLANK_VALUES))
        .groupBy("server_addr", "upstream")
        .agg(count("*").alias("fetches"))
        .groupBy(col("server_addr").alias("node"))
        .agg(argmax_label("upstream", "fetches").alias("parent"))
    )
    return find_roots(main_upstreams).selectExpr(
        "node AS server_addr",
        "parent AS main_upstream",
        "root AS root_addr",
        "int(hops) AS hops",
        """CASE WHEN root IS NOT NULL THEN 'rooted'
                WHEN on_loop THEN 'on_loop'
                ELSE 'into_loop' END AS state""",
    )


def compute_failure_impact(messages: DataFrame) -> DataFrame:
    """Count each parent cache's direct and transitive dependents and sum their traffic."""
    edge_traffic = materialize(
        _get_server_records(messages)
        .groupBy(col("server_addr").alias("source"), col("upstream").alias("target"))
        .agg(sum_where("is_metered", "traffic").alias("traffic"))
    )
    server_traffic = materialize(
        edge_traffic.groupBy("source").agg(*sum_columns("traffic"))
    )
    edges = (
        edge_traffic.filter("source != target")
        .join(server_traffic.select(col("source").alias("target")), "target", "semi")
        .select("source", "target")
    )
    return aggregate_dependents(edges, server_traffic.toDF("node", "load")).selectExpr(
        "node AS server_addr",
        "direct AS direct_servers",
        "in_all AS dependent_servers",
        "int(max_hops) AS max_hops",
        "load AS exposed_traffic",
    )


def upstream_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each cache server's main upstream chain to its origin and detect routing loops."""
    return find_upstream_roots(read_table(spark, data_dir, "access_log"))


def upstream_failure_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the servers and traffic that depend on each parent cache, directly or transitively."""
    return compute_failure_impact(read_table(spark, data_dir, "access_log"))
