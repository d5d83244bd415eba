"""Test aggregate_dependents against a reference breadth-first search."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from edgemeter.operators.reach import aggregate_dependents
from edgemeter.workspace import get_shared_folder
from tests.operators.test_graphs import reference_distances
from tests.support.rows import make_df, collect_sorted_rows


def test_matches_bfs_on_trees_cycles_diamonds_and_branching_cycles(spark):
    rng, edges = Random(5), set()
    for first_node in range(0, 1200, 20):
        nodes = range(first_node, first_node + 20)
        for node in nodes:
            num_parents = rng.choices(
                [0, 1, 2, 3], [1, 30, first_node % 7, first_node % 3]
            )[0]
            edges |= {
                (node, parent)
                for parent in rng.sample(nodes, num_parents)
                if parent != node
            }
    expected = []
    reversed_edges = {(target, source) for source, target in edges}
    for node in sorted({target for _, target in edges}):
        distances = reference_distances(reversed_edges, node)
        direct_count = sum(distance == 1 for distance in distances.values())
        expected.append(
            (
                node,
                direct_count,
                len(distances) - 1,
                max(distances.values()),
                sum(distances) - node,
            )
        )

    loads_df = spark.range(1200).selectExpr("id AS node", "id AS load")
    assert (
        collect_sorted_rows(
            aggregate_dependents(
                make_df(spark, "source long, target long", edges), loads_df
            )
        )
        == expected
    )


def test_avoids_transitive_closure_for_long_branched_chain_and_long_cycle(spark):
    n = 20_000
    chain = [(node, node + 1) for node in range(n - 1)] + [(0, 2)]
    cycle = [(n + step, n + (step + 1) % n) for step in range(n)]
    shared_dir = Path(get_shared_folder(spark))
    existing_steps = set(shared_dir.glob("step-*"))

    loads_df = spark.range(2 * n).selectExpr("id AS node", "1 AS load")
    result = collect_sorted_rows(
        aggregate_dependents(
            make_df(spark, "source long, target long", chain + cycle), loads_df
        )
    )

    assert result[:2] == [(1, 1, 1, 1, 1), (2, 2, 2, 1, 2)]
    assert result[2 : n - 1] == [
        (node, 1, node, node - 1, node) for node in range(3, n)
    ]
    assert result[n - 1 :] == [
        (node, 1, n - 1, n - 1, n - 1) for node in range(n, 2 * n)
    ]
    step_files = [
        step.glob("*.parquet")
        for step in set(shared_dir.glob("step-*")) - existing_steps
    ]
    row_counts = [
        sum(pq.read_metadata(file).num_rows for file in files) for files in step_files
    ]
    assert max(row_counts) <= 2 * n and len(row_counts) < 70
