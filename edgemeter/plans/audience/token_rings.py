"""Detect clients connected by shared access tokens, a sign of leaked or resold links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from edgemeter.operators.graphs import connected_components
from edgemeter.operators.joins import join_aggregate
from edgemeter.schemas import BLANK_VALUES
from edgemeter.sources.access_log import get_valid_records
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize


def find_token_sharing_rings(messages: DataFrame) -> DataFrame:
    """Assign each client that shares a token to a ring (a connected component of such clients).

    A token's clients are connected to an anchor, its lexicographically smallest client, rather
    than pairwise, so the edge count is linear in the number of clients. Each token is counted
    once in the ring's total, through its anchor.
    """
    client_tokens = materialize(
        get_valid_records(messages)
        .filter(col("client").isNotNull() & ~col("ant_auth_info").isin(*BLANK_VALUES))
        .selectExpr("client", "ant_auth_info AS token")
        .distinct()
    )
    anchors = materialize(
        client_tokens.groupBy("token").agg(F.min("client").alias("anchor"))
    )
    with_anchors = client_tokens.join(anchors, "token")
    edges = with_anchors.filter("client != anchor").selectExpr(
        "anchor AS a", "client AS b"
    )
    token_counts = with_anchors.groupBy(col("client").alias("node")).agg(
        expr("count(*) AS client_tokens"),
        expr("count_if(client = anchor) AS anchored_tokens"),
    )
    members = materialize(connected_components(edges).join(token_counts, "node"))
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        count("*").alias("ring_clients"),
        F.sum("anchored_tokens").alias("ring_tokens"),
    )
    return join_aggregate(members, rings, ["component"]).selectExpr(
        "node AS remote_addr", "ring_id", "ring_clients", "ring_tokens", "client_tokens"
    )


def shared_token_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of clients connected by shared access tokens."""
    return find_token_sharing_rings(read_table(spark, data_dir, "access_log"))
