"""Graph algorithms over edge tables, each running in logarithmic iterations with no depth limit.

Each iteration is materialized to shared storage to truncate lineage and survive executor loss.
Both join sides are materialized, so Spark can broadcast by actual size and split skewed keys.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, struct, xxhash64

from edgemeter.workspace import materialize, materialize_and_count


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following its single ``parent`` pointer.

    Adds ``root`` and ``hops``, both null if the path enters a cycle, and ``on_loop``, which flags
    the nodes on a cycle.

    Uses pointer jumping, which doubles the path length with each jump. The set of endpoints of
    unresolved paths can only shrink. Once it stops shrinking, following edges only permutes it,
    so it contains exactly the nodes on cycles.
    """
    paths = materialize(
        parents.selectExpr(
            "node", "parent", "parent AS tip", "1L AS hops", "false AS ended"
        )
    )
    previous_counts = None
    while True:
        paths, unresolved_count = materialize_and_count(
            _pointer_jump(_pointer_jump(paths)), "NOT ended"
        )
        endpoints = (
            paths.filter("NOT ended").select(col("tip").alias("node")).distinct()
        )
        counts = (unresolved_count, endpoints.count()) if unresolved_count else None
        if counts in (None, previous_counts):
            break
        previous_counts = counts
    return paths.join(
        endpoints.withColumn("on_loop", lit(True)), "node", "left"
    ).selectExpr(
        "node",
        "parent",
        "if(ended, tip, NULL) AS root",
        "if(ended, hops, NULL) AS hops",
        "on_loop IS NOT NULL AS on_loop",
    )


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its endpoint."""
    next_paths = paths.selectExpr(
        "node AS lookup", "tip AS next_tip", "hops AS next_hops", "ended AS next_ended"
    )
    # Resolved paths join on their own node to avoid skew when many share the same root.
    keyed_paths = paths.withColumn("lookup", expr("if(ended, node, tip)"))
    return keyed_paths.join(next_paths, "lookup", "left").selectExpr(
        "node",
        "parent",
        "coalesce(next_tip, tip) AS tip",
        "if(ended, hops, hops + coalesce(next_hops, 0)) AS hops",
        "coalesce(next_ended, true) AS ended",
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    ``edges`` must be distinct and free of self-loops. Each counts as one hop unless a ``hops``
    column is present. Given the shortest paths of up to n edges, any shorter path of up to 2n edges
    is a path of exactly n followed by a known path. Each iteration writes only the improved paths.

    Most nodes in a hierarchy are leaves with no incoming edges. Their edges are excluded from the
    iteration and prepended to the final paths.
    """
    hops_expr = "hops" if "hops" in edges.columns else "1L AS hops"
    edges = materialize(edges.selectExpr("source", "target", hops_expr, "1L AS steps"))
    targets = edges.selectExpr("target AS source").distinct()
    known_paths, frontier_size = materialize_and_count(
        edges.join(targets, "source", "semi")
    )
    new_paths, path_length = known_paths, 1
    while frontier_size:
        candidates = concat_paths(
            new_paths.filter(col("steps") == path_length), known_paths
        )
        path_length *= 2
        new_paths, frontier_size = materialize_and_count(
            filter_shorter_paths(candidates, known_paths), f"steps = {path_length}"
        )
        known_paths = known_paths.unionByName(new_paths)
    leaf_edges = edges.join(targets, "source", "anti")
    paths = known_paths.unionByName(leaf_edges).unionByName(
        concat_paths(leaf_edges, known_paths)
    )
    return paths.groupBy("source", "target").agg(F.min("hops").alias("hops"))


def concat_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Concatenate paths, summing ``hops`` and ``steps``; drop any that end at their own source."""
    return (
        prefixes.selectExpr(
            "source", "target AS via", "hops AS first_hops", "steps AS first_steps"
        )
        .join(suffixes.withColumnRenamed("source", "via"), "via")
        .filter("source != target")
        .selectExpr(
            "source",
            "target",
            "first_hops + hops AS hops",
            "first_steps + steps AS steps",
        )
    )


def filter_shorter_paths(candidates: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Return each node pair's shortest candidate if it has fewer hops than every known path."""
    shortest = candidates.groupBy("source", "target").agg(
        expr("min(struct(hops, steps)) AS chain")
    )
    existing = known_paths.selectExpr(
        "source AS known_source", "target AS known_target", "hops"
    )
    is_dominated = expr(
        "source = known_source AND target = known_target AND hops <= chain.hops"
    )
    return shortest.join(existing, is_dominated, "anti").select(
        "source", "target", "chain.*"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with its ``component``.

    The label is one of the component's nodes. Each iteration contracts every node into the
    neighbour with the lowest hash, which shrinks any graph by a constant factor in expectation, so
    the total cost is a few passes over the edges (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges = materialize(edges.distinct())
    label_mappings = []
    for seed in count():
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        min_hash_node = least(
            *(
                struct(
                    xxhash64(lit(seed), column).alias("hash"),
                    col(column).alias("label"),
                )
                for column in ("node", "neighbour")
            )
        )
        mapping = materialize(
            adjacency.groupBy("node").agg(
                F.min(min_hash_node)["label"].alias("component")
            )
        )
        label_mappings.append(mapping)
        contracted_edges = (
            edges.join(mapping.toDF("a", "merged_a"), "a")
            .join(mapping.toDF("b", "merged_b"), "b")
            .filter("merged_a != merged_b")
            .selectExpr(
                "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
            )
            .distinct()
        )
        edges, edge_count = materialize_and_count(contracted_edges)
        if not edge_count:
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels
