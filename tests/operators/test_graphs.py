"""Test the graph operators against a reference breadth-first search."""

from collections import defaultdict
from random import Random

from edgemeter.operators.graphs import connected_components, find_roots, shortest_paths
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df


def reference_distances(edges: set[tuple], start: int) -> dict[int, int]:
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        hops += 1
    return distances


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain = {node: node - 1 for node in range(1, 150)}
    long_cycle = {200 + step: 200 + (step + 1) % 37 for step in range(37)}
    tail = {300: 200} | {node: node - 1 for node in range(301, 370)}
    parents = chain | long_cycle | tail | {400: 400, 401: 400, 402: 403, 403: 402}
    expected = []
    for node, parent in parents.items():
        distances = reference_distances(set(parents.items()), parent)
        root = next(
            (ancestor for ancestor in distances if ancestor not in parents), None
        )
        hops = None if root is None else distances[root] + 1
        expected.append((node, parent, root, hops, node in distances))

    roots_df = find_roots(make_df(spark, "node int, parent int", parents.items()))

    assert_same_rows(roots_df.collect(), expected)


def test_shortest_paths_handle_shortcuts_and_cycles(spark):
    rng = Random(3)
    edges = {(node, node + 1) for node in range(40)} | {
        (5, 0),
        (10, 30),
        (45, 2),
        (45, 28),
    }
    edges |= {tuple(rng.sample(range(50, 70), 2)) for _ in range(30)}
    paths_df = shortest_paths(make_df(spark, "source int, target int", edges))
    assert_same_rows(
        paths_df.collect(),
        [
            (source, target, hops)
            for source in range(70)
            for target, hops in reference_distances(edges, source).items()
            if hops
        ],
    )


def test_components_span_long_chains_and_large_stars(spark):
    rng = Random(4)
    edges = {(node, node + 1) for node in range(200)} | {
        (300, node) for node in range(301, 400)
    }
    edges |= {tuple(rng.sample(range(500, 600), 2)) for _ in range(50)}
    undirected_edges = edges | {(b, a) for a, b in edges}
    members = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        members[component].append(node)

    assert sum(map(len, members.values())) == len(
        {node for node, _ in undirected_edges}
    )
    for component, nodes in members.items():
        assert sorted(nodes) == sorted(reference_distances(undirected_edges, component))
