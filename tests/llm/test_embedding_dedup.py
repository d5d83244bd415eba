import math

import numpy as np
import pytest

from edgemeter.llm import embedding_dedup
from edgemeter.llm.embedding_dedup import SearchOptions, find_near_duplicates
from edgemeter.llm.multi_index import MultiIndex, random_vectors_at_cosine, l2_normalize
from tests.llm.support import components
from tests.support.rows import make_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def planted():
    """Return synthetic embedding rows and their ground-truth adjacency matrix.

    Includes pairs just above and below the similarity threshold, exact duplicates,
    and a dense cluster with border points.
    """
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((900, 32)))
    cluster = [
        random_vectors_at_cosine(base[[0] * 150], cosine, rng)
        for cosine in (0.995, 0.99, 0.96)
    ]
    near_threshold = [
        random_vectors_at_cosine(base[:400], 0.931, rng),
        random_vectors_at_cosine(base[400:700], 0.929, rng),
    ]
    vectors = np.vstack([base, *near_threshold, base[:50], *cluster])
    labels = (
        np.concatenate([np.arange(900), np.arange(700), np.arange(50), np.zeros(450)])
        % 2
    )
    labels[::37] = 2
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return (
        list(zip(range(len(labels)), vectors.tolist(), labels.astype(int).tolist())),
        adjacency,
    )


def test_traversal_visits_cells_in_order_of_distance():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((300, 8)))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for probes in (1, 4, 99):
        assert np.array_equal(
            index.nearest_cells(vectors, probes), cells_by_distance[:, :probes]
        )


def test_finds_pairs_near_threshold_without_false_positives(spark, planted):
    rows, adjacency = planted
    result = find_near_duplicates(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), SearchOptions(cell_rows=8)
    )
    _, degrees, groups, _ = map(np.array, zip(*collect_sorted_rows(result.rows)))
    true_degrees = adjacency.sum(axis=1)
    true_groups = components(range(len(rows)), np.argwhere(adjacency))
    assert (degrees <= true_degrees).all() and degrees.sum() % 2 == 0
    assert (
        degrees[true_degrees == 1].mean() > 0.95
        and degrees.sum() > 0.98 * true_degrees.sum()
    )
    assert all(true_groups[n] == true_groups[group] for n, group in enumerate(groups))
    assert result.recall >= 0.98 and result.probes < 30


def test_recall_holds_for_vectors_outside_codebook_training_sample(spark):
    """Train on 16 vectors for each of 32 codewords, then search a table 40 times as large."""
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.standard_normal((10_240, 64)))
    vectors = np.vstack([base, random_vectors_at_cosine(base, 0.931, rng)])
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    options = SearchOptions(cell_rows=20, sample_rows=512)
    result = find_near_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, rows), options)

    actual_recall = result.rows.filter("n_links = 1").count() / len(rows)
    assert actual_recall >= 0.975
    assert result.recall == pytest.approx(actual_recall, abs=0.01)


@pytest.mark.parametrize("count", [0, 8])
def test_recall_is_none_without_duplicate_pairs(spark, count):
    rows = [(n, vector, 0) for n, vector in enumerate(np.eye(count).tolist())]
    assert find_near_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, rows)).recall is None


def test_recall_queries_scale_with_table_size_and_exclude_training_sample(
    spark, monkeypatch
):
    original_fit = MultiIndex.fit
    original_blocked = embedding_dedup._blocked
    captured = {}

    def capture_sample(sample, *args):
        captured["sample"] = sample
        return original_fit(sample, *args)

    def capture_queries(df):
        captured["queries"] = np.array(
            [row.embedding for row in df.filter("asked").collect()]
        )
        return original_blocked(df)

    monkeypatch.setattr(MultiIndex, "fit", capture_sample)
    monkeypatch.setattr(embedding_dedup, "_blocked", capture_queries)
    vectors_df = spark.range(300_000).selectExpr(
        "id",
        "id % 100 AS kind",
        "struct(id AS low, id AS high) AS content",
        "transform(sequence(1, 16), n -> double(xxhash64(id, n))) AS embedding",
    )
    embedding_dedup._fit_search(vectors_df, 300_000, SearchOptions())

    assert len(captured["queries"]) == pytest.approx(3000, rel=0.1)
    assert (l2_normalize(captured["queries"]) @ captured["sample"].T).max() < 0.9999


def test_recall_measured_in_blocks_covers_every_pair_once(spark, planted, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_ROWS", 200)
    rows, adjacency = planted
    vectors = np.array([vector for _, vector, _ in rows])
    index = MultiIndex.fit(vectors, 8, np.random.default_rng(4))
    vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "vec_id AS id",
        "label AS kind",
        "struct(xxhash64(vec_id) AS low, vec_id AS high) AS content",
        "vec_id % 3 = 0 AS asked",
        "embedding",
    )
    search = embedding_dedup._AnnSearch(index, 1, 0.93)
    recall = embedding_dedup._measure_recall(
        embedding_dedup._blocked(vectors_df), search
    )

    cell_ids = index.nearest_cells(vectors, 1)
    relevant = adjacency[::3].sum(axis=1)
    retrieved = (adjacency & (cell_ids == cell_ids.T))[::3].sum(axis=1)
    assert recall == pytest.approx(
        (retrieved[relevant > 0] / relevant[relevant > 0]).mean()
    )


def test_tiles_and_cliques_count_every_edge_once(spark, planted):
    rows, adjacency = planted
    options = SearchOptions(recall=1, cell_rows=400, tile_rows=100)
    groups = components(range(len(rows)), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum(), group, group == n) for n, group in groups.items()
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, rows), options).rows
        )
        == expected
    )


def test_invalid_and_incompatible_rows_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan] * 3,
        [math.inf] * 3,
    ] * 2
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(1, [1e300, 0, 0], 1), (2, [1e-300, 0, 0], 1), (2, [1e-300, 0, 0], 1)]
    rows += [
        (3, [1, 0, 0], 2),
        (4, [1, 0, 0], None),
        (5, [1, 0, 0], None),
        (None, [1, 0, 0], 1),
    ]
    rows += [(6, [1, 0, 0, 0, 0, 0], 1), (7, [1, 0, 0, 0, 0, 0.1], 1), (8, [1], 1)]
    vectors_df = make_df(
        spark,
        f"{EMBEDDINGS_SCHEMA}, kind int, n_links int",
        [(*row, 0, 0) for row in rows],
    )
    assert collect_sorted_rows(find_near_duplicates(vectors_df).rows) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        *[(2, 2, 1, False)] * 2,
        *[(n, 0, n, True) for n in (3, 4, 5)],
        (6, 1, 6, True),
        (7, 1, 6, False),
        *[(n, 0, n, True) for n in (8, *range(10, 22))],
    ]


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    result_df = find_near_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, rows)).rows
    assert collect_sorted_rows(result_df) == [(1, 0, 1, True)] * len(rows)


def test_counts_large_near_duplicate_groups_without_pairwise_comparison(
    spark, monkeypatch
):
    original_tiled = embedding_dedup._tiled
    tiled_dfs = []

    def capture_tiled(*args):
        tiled_dfs.append(original_tiled(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "_tiled", capture_tiled)
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((2000, 32)))
    vectors = np.vstack(
        [base, random_vectors_at_cosine(base[np.arange(9000) % 3], 0.995, rng)]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result = find_near_duplicates(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), SearchOptions(tile_rows=50)
    )

    groups_df = (
        result.rows.filter("n_links > 0").groupBy("component_id", "n_links").count()
    )
    assert collect_sorted_rows(groups_df) == [(n, 3000, 3001) for n in range(3)]
    assert tiled_dfs[0].filter("clique != -1 AND resides").count() < 9000 * 10
