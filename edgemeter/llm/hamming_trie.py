"""Hamming-distance self-join of 64-bit fingerprints by traversing node pairs of a binary trie.

Two nodes are traversed together, counting the bits where their paths differ, and the pair is
pruned once the count exceeds the error budget. Spark expands the top of the trie until a node pair
is small enough for one task, and tasks traverse the rest locally.

The budget grows with depth. If the bits are split into ``distance + 1`` blocks, every matching pair
has a starting block from which, in cyclic order, the first j blocks contain fewer than j errors
(Qin and Xiao, "Pigeonring", 2018). One trie per starting block therefore finds every pair, and
prunes most aggressively near the root, where nodes are largest.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from edgemeter.llm.batches import run_bounds
from edgemeter.llm.components import union_components
from edgemeter.llm.frames import bucket_count
from edgemeter.workspace import materialize_and_count

BITS = 64
_STRIDE = 6
_FRONTIER_BATCH_SIZE = 1 << 15
_NODE_PAIR_KEY = ["turn", "depth", "low", "high"]


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, task_rows: int = 50_000
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``distance`` bits.

    ``fingerprints`` has one ``id`` per distinct ``fingerprint``. Tasks return spanning forests, so
    a dense cluster is never expanded into all its pairs. Node pairs with more than ``task_rows``
    rows are split further.
    """
    if not 0 <= distance < BITS or task_rows < 2:
        raise ValueError(
            f"distance must be from 0 to {BITS - 1}, and task_rows at least 2"
        )
    rotations = [block * BITS // (distance + 1) for block in range(distance + 1)]
    budgets = _error_budgets(rotations)

    depth = BITS // len(rotations)
    paths = fingerprints.select(
        "id", "fingerprint", explode(lit(rotations)).alias("turn")
    ).selectExpr(
        "id", "turn", f"fingerprint << turn | fingerprint >>> ({BITS} - turn) AS path"
    )
    members = _with_node_pair(paths.withColumn("partner", _node_prefix(depth)), depth)
    total_rows = fingerprints.count() * len(rotations)
    small_pairs = []
    while True:
        pair_sizes = members.groupBy(_NODE_PAIR_KEY).count()
        oversized, num_oversized = materialize_and_count(
            pair_sizes.filter(col("count") > task_rows).select(_NODE_PAIR_KEY)
        )
        if not num_oversized:
            break
        small_pairs.append(members.join(oversized, _NODE_PAIR_KEY, "anti"))
        child_depth = min(depth + _STRIDE, BITS)
        parents = members.join(oversized, _NODE_PAIR_KEY, "semi")
        members, count = materialize_and_count(
            _expand_to_child_pairs(
                parents, depth, child_depth, budgets[:, child_depth - 1]
            )
        )
        depth = child_depth
        total_rows = total_rows + count

    def find_bucket_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in _NODE_PAIR_KEY])
        return _link_node_pairs(table, budgets, distance)

    num_buckets = bucket_count(fingerprints.sparkSession, total_rows, task_rows)
    return (
        reduce(DataFrame.unionByName, [*small_pairs, members])
        .select(
            "id",
            "path",
            *_NODE_PAIR_KEY,
            (col("partner") != col("high")).alias("is_high"),
        )
        .withColumn("lane", pmod(xxhash64(*_NODE_PAIR_KEY), lit(num_buckets)))
        .groupBy("lane")
        .applyInArrow(find_bucket_edges, "a long, b long")
    )


def _error_budgets(rotations: list[int]) -> np.ndarray:
    """Return the cumulative error budget by rotation and bit: one per block after the first."""
    budgets = np.zeros((BITS, BITS), np.int32)
    for rotation in rotations:
        block_starts = sorted((start - rotation) % BITS for start in rotations)
        budgets[rotation] = (
            np.searchsorted(block_starts, np.arange(BITS), side="right") - 1
        )
    return budgets


def _node_prefix(depth: int) -> Column:
    return shiftrightunsigned("path", BITS - depth)


def _with_node_pair(members: DataFrame, depth: int) -> DataFrame:
    """Add the key columns for the pair formed by each row's node and its ``partner`` node."""
    return members.select("id", "turn", "path", "partner").withColumns(
        {
            "depth": lit(depth),
            "low": least(_node_prefix(depth), "partner"),
            "high": greatest(_node_prefix(depth), "partner"),
        }
    )


def _expand_to_child_pairs(
    members: DataFrame, depth: int, child_depth: int, budgets: np.ndarray
) -> DataFrame:
    """Pair each row's node at ``child_depth`` with its partner's descendants within budget."""
    branch = explode(sequence(lit(0), lit((1 << child_depth - depth) - 1)))
    errors = bit_count(_node_prefix(child_depth).bitwiseXOR(col("partner")))
    existing_nodes = members.select(
        "turn", _node_prefix(child_depth).alias("partner")
    ).distinct()
    children = (
        members.withColumn("branch", branch)
        .withColumn(
            "partner",
            shiftleft("partner", child_depth - depth).bitwiseOR(col("branch")),
        )
        .filter(errors <= lit(budgets.tolist())[col("turn")])
        .join(existing_nodes, ["turn", "partner"], "semi")
    )
    return _with_node_pair(children, child_depth)


def _link_node_pairs(table: pa.Table, budgets: np.ndarray, distance: int) -> pa.Table:
    """Find spanning edges for a batch of node pairs. Sorting paths makes each node a row range."""
    starts, stops = run_bounds(*(table[name].to_numpy() for name in _NODE_PAIR_KEY))
    paths = table["path"].to_numpy().view(np.uint64)
    order = np.lexsort((paths, np.repeat(starts, stops - starts)))
    splits = stops - np.add.reduceat(
        table["is_high"].to_numpy().astype(np.int64), starts
    )
    is_self_pair = (table["low"].to_numpy() == table["high"].to_numpy())[starts]
    roots = [
        starts,
        splits,
        np.where(is_self_pair, starts, splits),
        stops,
        np.zeros_like(starts),
    ]
    labels = _label_components(
        paths[order], np.stack(roots), budgets[table["turn"].to_numpy()], distance
    )
    ids = table["id"].to_numpy()[order]
    is_non_root = ids != ids[labels]
    return pa.table({"a": ids[labels][is_non_root], "b": ids[is_non_root]})


def _label_components(
    paths: np.ndarray, roots: np.ndarray, budgets: np.ndarray, distance: int
) -> np.ndarray:
    """Label each row with its connected component.

    Each node pair is an array column holding two row ranges and the accumulated error count. The
    frontier is processed depth-first in bounded batches, and pairs whose rows are already in one
    component are also pruned.
    """
    bits = np.unpackbits(paths.astype(">u8").view(np.uint8)).reshape(-1, BITS)
    cumulative_ones = np.zeros((BITS, len(paths) + 1), np.int32)
    np.cumsum(bits.T, axis=1, out=cumulative_ones[:, 1:])
    labels = run_ids = np.arange(len(paths))
    stack = [(0, roots[:, (roots[0] < roots[1]) & (roots[2] < roots[3])])]
    while stack:
        depth, pairs = stack.pop()
        a, a_stop, b, b_stop, _ = pairs
        is_leaf_pair = (a_stop - a == 1) & (b_stop - b == 1)
        is_new_match = (np.bitwise_count(paths[a] ^ paths[b]) <= distance) & (
            labels[a] != labels[b]
        )
        if is_new_match.any():
            labels = union_components(labels, a[is_new_match], b[is_new_match])
            run_ids = np.cumsum(labels != np.roll(labels, 1))
        is_uniform = (run_ids[a] == run_ids[a_stop - 1]) & (
            run_ids[b] == run_ids[b_stop - 1]
        )
        pairs = pairs[:, ~(is_leaf_pair | is_uniform & (labels[a] == labels[b]))]
        if pairs.size:
            children = _expand_frontier(pairs, cumulative_ones[depth])
            children = children[:, children[4] <= budgets[children[0], depth]]
            batch_starts = range(0, children.shape[1], _FRONTIER_BATCH_SIZE)
            stack += [
                (depth + 1, children[:, i : i + _FRONTIER_BATCH_SIZE])
                for i in batch_starts
            ]
    return labels


def _expand_frontier(pairs: np.ndarray, cumulative_ones: np.ndarray) -> np.ndarray:
    """Return the unique pairs of non-empty child nodes.

    ``cumulative_ones`` is the running count of rows with the next bit set.
    """
    a, a_stop, b, b_stop, errors = pairs
    a_split = a_stop - cumulative_ones[a_stop] + cumulative_ones[a]
    b_split = b_stop - cumulative_ones[b_stop] + cumulative_ones[b]
    children = np.hstack(
        [
            (a, a_split, b, b_split, errors),
            (a_split, a_stop, b_split, b_stop, errors),
            (a, a_split, b_split, b_stop, errors + 1),
            (a_split, a_stop, b, b_split, errors + 1),
        ]
    )
    a, a_stop, b, b_stop, _ = children
    return children[:, (a < a_stop) & (b < b_stop) & (a <= b)]
