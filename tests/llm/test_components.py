import random

import pytest

from edgemeter.llm.components import find_connected_components
from tests.llm.support import components
from tests.support.rows import make_df


@pytest.mark.parametrize("links_per_task", [250, 1_000_000])
def test_labels_chain_star_and_random_components_with_min_id(spark, links_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(500)] + [(1900, n) for n in range(1000, 1500)]
    edges += [
        (rng.randrange(-900, -300), rng.randrange(-900, -300)) for _ in range(400)
    ]
    result_df = find_connected_components(
        make_df(spark, "a long, b long", edges), links_per_task
    )
    assert dict(result_df.collect()) == components(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        find_connected_components(make_df(spark, "a long, b long", [])).collect() == []
    )
