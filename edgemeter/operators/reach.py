"""Aggregate each graph node's dependents without computing the full transitive closure.

A *fork* is a node with several parents, or the representative of a cycle of single-parent nodes.
Removing the forks' outgoing edges leaves a forest, and every path out of a tree passes through its
root. Trees and chains are therefore aggregated in a logarithmic number of iterations with one row
per node, and reachable pairs are enumerated only for forks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest

from edgemeter.functions.measures import sum_columns
from edgemeter.operators.graphs import (
    concat_paths,
    filter_shorter_paths,
    shortest_paths,
)
from edgemeter.operators.ordered import with_prefix_max
from edgemeter.workspace import materialize, materialize_and_count

_SPINE_SLICE_WIDTH = 100_000


def aggregate_dependents(edges: DataFrame, loads: DataFrame) -> DataFrame:
    """For each ``node`` with dependents, return their ``direct`` and total (``in_all``) counts,
    the length of their longest shortest path (``max_hops``), and their total ``load``.

    ``edges`` (``source``, ``target``) must be distinct and free of self-loops. ``loads`` holds the
    ``load`` of every ``node``. Each dependent is counted once, even if it has multiple paths.
    """
    edges = materialize(edges)
    single_parent_nodes = materialize(
        edges.groupBy(col("source").alias("node"))
        .agg(F.min("target").alias("parent"), count("*").alias("parents"))
        .filter("parents = 1")
        .drop("parents")
    )
    parents = materialize(
        single_parent_nodes.join(
            _find_cycle_representatives(single_parent_nodes), "node", "anti"
        )
    )
    trees, jump_tables = _aggregate_subtrees(loads.join(parents, "node", "left"))
    fork_edges = edges.join(parents.selectExpr("node AS source"), "source", "anti")
    fork_paths = _shortest_paths_from_forks(
        materialize(fork_edges.selectExpr("*", "1L AS hops", "1L AS steps")),
        trees,
        jump_tables,
    )

    subtree_dependents = trees.filter("size > 1").selectExpr(
        "node", "size - 1 AS in_all", "deepest.depth AS hops", "total - load AS load"
    )
    direct_dependents = edges.selectExpr("target AS node", "1L AS direct")
    return (
        subtree_dependents.unionByName(
            _dependents_via_forks(fork_paths, trees, parents)
        )
        .unionByName(direct_dependents, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *sum_columns("direct", "in_all"),
            F.max("hops").alias("max_hops"),
            *sum_columns("load"),
        )
    )


def _find_cycle_representatives(single_parent_nodes: DataFrame) -> DataFrame:
    """Find the minimum node of each cycle by pointer jumping until the path minima converge."""
    paths = single_parent_nodes.selectExpr("node", "parent AS tip", "parent AS lowest")
    changed = True
    while changed:
        next_paths = paths.selectExpr(
            "node AS tip", "tip AS next_tip", "lowest AS next_lowest"
        )
        extended_paths = paths.join(next_paths, "tip").selectExpr(
            "node",
            "next_tip AS tip",
            "least(lowest, next_lowest) AS lowest",
            "next_lowest < lowest AS changed",
        )
        paths, changed = materialize_and_count(extended_paths, "changed")
    return paths.filter("lowest = node").select("node")


def _aggregate_subtrees(forest: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's ``root``, distance from it (``height``), and subtree ``size``, ``total``
    load and ``deepest`` node, along with jump tables to the ancestors 1, 2, 4, ... edges up.

    Uses binary lifting: merging a node's n-level aggregate into its nth ancestor covers 2n levels.
    """
    trees = forest.selectExpr(
        "node",
        "load",
        "coalesce(parent, node) AS root",
        "bigint(parent IS NOT NULL) AS height",
        "1L AS size",
        "load AS total",
        "struct(0L AS depth, node) AS deepest",
    )
    jump_tables, jump_length = [], 1
    while True:
        trees, active_count = materialize_and_count(trees, f"height = {jump_length}")
        if not active_count:
            return trees, jump_tables
        active_nodes = trees.filter(col("height") == jump_length)
        jump_tables.append(
            active_nodes.selectExpr(
                "node AS source", "root AS target", "height hops", "1L steps"
            )
        )
        ancestor_updates = active_nodes.selectExpr(
            "root AS node",
            "size",
            "total",
            "struct(deepest.depth + height AS depth, deepest.node) AS deepest",
        )
        ancestors = trees.selectExpr(
            "node AS root", "root AS next_root", "height AS next_height"
        )
        advanced_nodes = trees.join(ancestors, "root").selectExpr(
            *("node", "load", "size", "total", "deepest"),
            "next_root AS root",
            "height + next_height AS height",
        )
        max_exprs = (
            F.max(name).alias(name) for name in ("load", "root", "height", "deepest")
        )
        combined = advanced_nodes.unionByName(
            ancestor_updates, allowMissingColumns=True
        )
        trees = combined.groupBy("node").agg(*max_exprs, *sum_columns("size", "total"))
        jump_length = 2 * jump_length


def _shortest_paths_from_forks(
    fork_edges: DataFrame, trees: DataFrame, jump_tables: list[DataFrame]
) -> DataFrame:
    """Return the minimum hops from each fork to every reachable node by computing root-to-root
    paths, then extending them up the final tree."""
    paths_to_root = trees.selectExpr(
        "node AS source", "root AS target", "height AS hops", "0L AS steps"
    )
    root_edges = (
        concat_paths(fork_edges, paths_to_root)
        .groupBy("source", "target")
        .agg(F.min("hops"))
    )
    paths_between_roots = shortest_paths(root_edges.toDF("source", "target", "hops"))
    entry_paths = fork_edges.unionByName(
        concat_paths(paths_between_roots.selectExpr("*", "1L AS steps"), fork_edges)
    )
    known_paths = materialize(entry_paths.distinct())
    for jump_table in jump_tables:
        known_paths = known_paths.unionByName(
            materialize(
                filter_shorter_paths(concat_paths(known_paths, jump_table), known_paths)
            )
        )
    return materialize(
        known_paths.groupBy("source", "target").agg(F.min("hops").alias("hops"))
    )


def _dependents_via_forks(
    fork_paths: DataFrame, trees: DataFrame, parents: DataFrame
) -> DataFrame:
    """Count a fork's tree as dependents of each node it reaches, excluding that node's subtree."""
    source_trees = trees.selectExpr(
        "node AS source", "struct(size, total, deepest) AS tree"
    )
    reached_nodes = (
        fork_paths.join(source_trees, "source")
        .withColumnRenamed("target", "node")
        .join(trees, "node")
    )
    return reached_nodes.join(
        _max_depth_outside_subtree(trees, parents), "node", "left"
    ).selectExpr(
        "node",
        "tree.size - if(root = source, size, 0) AS in_all",
        "hops + coalesce(if(root = source, beside, NULL), tree.deepest.depth) AS hops",
        "tree.total - if(root = source, total, 0) AS load",
    )


def _max_depth_outside_subtree(trees: DataFrame, parents: DataFrame) -> DataFrame:
    """For each node on a tree's spine (deepest path), return the max depth outside its subtree."""
    spine_ends = trees.filter("node = root").selectExpr(
        "root", "deepest.node AS spine_end"
    )
    flagged_nodes = materialize(
        trees.join(spine_ends, "root").selectExpr(
            "node",
            "root",
            "height",
            "deepest.depth",
            "deepest.node = spine_end AS on_spine",
        )
    )
    branch_depths = (
        flagged_nodes.filter("NOT on_spine")
        .join(parents, "node")
        .groupBy(col("parent").alias("node"))
        .agg(expr("max(height + depth) AS branch"))
    )
    spine_nodes = flagged_nodes.filter("on_spine").join(branch_depths, "node", "left")
    local_max_depth = greatest("height", "branch")
    outside_depths = with_prefix_max(
        spine_nodes, ["root"], "height", _SPINE_SLICE_WIDTH, beside=local_max_depth
    )
    return materialize(outside_depths.select("node", "beside"))
