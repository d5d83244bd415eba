"""Near-duplicate embedding detection with an inverted multi-index and exact cosine verification.

Each vector is indexed in its nearest cell (its home cell) and probes as many nearest cells as the
target recall requires. Probing vectors are compared with the vectors indexed in each cell, and
tasks return counts and spanning forests instead of pairs. Three optimizations keep large groups
cheap: identical vectors are deduplicated first, oversized cells are split into tiles of bounded
size, and comparisons within a *clique* are skipped. Clique members lie within half the threshold
angle of a common centroid, so they are guaranteed to match each other.
"""

import logging
import math
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from edgemeter.llm.components import find_connected_components, union_components
from edgemeter.llm.multi_index import MultiIndex, random_vectors_at_cosine, l2_normalize
from edgemeter.operators.joins import join_aggregate
from edgemeter.workspace import materialize, materialize_and_count

logger = logging.getLogger(__name__)

_MIN_SAMPLE_SIZE = 4096
_SAMPLES_PER_CODEWORD = 256
_MIN_SAMPLES_PER_CODEWORD = 16
_TRIAL_PAIRS = 4096
_MIN_QUERIES = 1024
_VECTORS_PER_QUERY = 100
_BLOCK_ROWS = 8192
_QUERY_BATCH_SIZE = 512
_SAMPLES_PER_CELL = 256
_MIN_SAMPLED_CLIQUE_SIZE = 4
_NO_CLIQUE = -1
_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
_CONTENT_HASH = (
    "struct(xxhash64(label, embedding) AS low, xxhash64(1, embedding, label) AS high)"
)
_COSINE_TO_CENTROID = """try_divide(
    aggregate(zip_with(embedding, centre, (x, y) -> x * y), 0D, (total, x) -> total + x),
    aggregate(embedding, 0D, (length, x) -> hypot(length, x)))"""


@dataclass(frozen=True)
class SearchOptions:
    """Search settings: the minimum cosine similarity (``threshold``) and the target ``recall``.

    The index is sized for ``cell_rows`` vectors per cell for the largest label, and trained on at
    most ``sample_rows`` vectors. A task compares about ``tile_rows`` by ``tile_rows`` vectors at a
    time.
    """

    threshold: float = 0.93
    recall: float = 0.98
    cell_rows: int = 64
    sample_rows: int = 65_536
    tile_rows: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall must be above 0 and at most 1")


@dataclass(frozen=True)
class NearDuplicates:
    """The result ``rows``, the number of cells probed per vector, and the measured recall.

    ``recall`` is None (unknown) if none of the evaluation queries has a neighbour.
    """

    rows: DataFrame
    probes: int
    recall: float | None


@dataclass(frozen=True)
class _AnnSearch:
    index: MultiIndex
    probes: int
    threshold: float

    def cells(self, embeddings: pa.Array) -> np.ndarray:
        """Return the cells to probe for each vector, starting with its home cell."""
        return self.index.nearest_cells(
            _normalize_and_resize(embeddings, self.index.width), self.probes
        )


def find_near_duplicates(
    embeddings: DataFrame, options: SearchOptions = SearchOptions()
) -> NearDuplicates:
    """Link ``embedding`` vectors with the same ``label`` and dimension by cosine similarity.

    Each output row has ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). No link is below the threshold. The probe count is calibrated on pairs exactly at the
    threshold, then increased until a sample of queries also meets the target recall, measured
    against a brute-force search of all rows. Both steps use vectors held out from index training.
    One in a hundred distinct vectors is used as a query, or more for small tables.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a null
    or non-finite element. Exact duplicates link to each other. Other columns are ignored.
    """
    hashed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "xxhash64(label, size(embedding)) AS kind",
        f"if({_VALID_VECTOR_FILTER}, {_CONTENT_HASH}, NULL) AS content",
    )
    vectors, count = materialize_and_count(
        hashed.filter("content IS NOT NULL")
        .groupBy("content", "kind", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    if count:
        search, recall = _fit_search(vectors, count, options)
        components = _link(_assign_cells(vectors, search), options)
        probes = search.probes
    else:
        components = vectors.selectExpr(
            "content", "0L AS n_links", "id AS component_id"
        )
        probes, recall = 0, None
    result = hashed.join(components, "content", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )
    return NearDuplicates(result, probes, recall)


def _fit_search(
    vectors: DataFrame, count: int, options: SearchOptions
) -> tuple[_AnnSearch, float | None]:
    """Train the index and tune its probe count on held-out vectors.

    Training uses the vectors with the lowest hashes (at most half), and tuning uses the next ones.
    Codewords are biased towards the training vectors, so tuning on those would underestimate the
    number of probes needed.
    """
    max_group_size = vectors.groupBy("kind").count().agg(F.max("count")).first()[0]
    num_codewords = math.ceil(math.sqrt(max_group_size / options.cell_rows))
    target_train_size = max(_MIN_SAMPLE_SIZE, _SAMPLES_PER_CODEWORD * num_codewords)
    train_size = min(options.sample_rows, target_train_size, math.ceil(count / 2))
    sample_size = train_size + _TRIAL_PAIRS
    sample_key = pmod(xxhash64(lit(options.seed), "content"), lit(count))
    candidates = (
        vectors.filter(sample_key < 2 * sample_size)
        .withColumn("draw", sample_key)
        .orderBy("draw", "content")
    )
    sample = candidates.limit(sample_size).toArrow().combine_chunks().to_batches()[0]
    held_out = sample[train_size:] if count > 1 else sample

    dim = Counter(sample["embedding"].value_lengths().to_pylist()).most_common(1)[0][0]
    train_vectors = _normalize_and_resize(
        sample["embedding"][:train_size], dim + dim % 2
    )
    rng = np.random.default_rng(options.seed)
    index = MultiIndex.fit(
        train_vectors,
        min(num_codewords, math.ceil(train_size / _MIN_SAMPLES_PER_CODEWORD)),
        rng,
    )
    trials = l2_normalize(
        rng.choice(
            _normalize_and_resize(held_out["embedding"], index.width), _TRIAL_PAIRS
        )
    )
    probes = index.probes_for(
        trials, random_vectors_at_cosine(trials, options.threshold, rng), options.recall
    )
    search = _AnnSearch(index, probes, options.threshold)

    last_train_key = sample["draw"][train_size - 1].as_py()
    num_queries = max(_MIN_QUERIES, math.ceil(count / _VECTORS_PER_QUERY))
    is_query = sample_key.between(last_train_key + 1, last_train_key + num_queries)
    blocks = _blocked(vectors.withColumn("asked", is_query))
    while (
        recall := _measure_recall(blocks, search)
    ) is not None and recall < options.recall:
        search = replace(search, probes=min(2 * search.probes, index.cell_count))
    recall_text = "unknown" if recall is None else f"{recall:.3f}"
    logger.info(
        "Visiting %d of %d cells, recall is %s",
        search.probes,
        index.cell_count,
        recall_text,
    )
    return search, recall


def _blocked(vectors: DataFrame) -> DataFrame:
    """Pair every block of queries (``asked``) with every block of vectors of the same ``kind``."""
    block_counts = vectors.groupBy("kind").agg(
        ceil(count_if("asked") / _BLOCK_ROWS).alias("query_blocks"),
        ceil(F.count("*") / _BLOCK_ROWS).alias("row_blocks"),
    )
    with_counts = join_aggregate(
        vectors, block_counts.filter("query_blocks > 0"), ["kind"]
    )
    columns = "kind", "id", "embedding", "content.high AS key"
    queries = with_counts.filter("asked").selectExpr(
        *columns,
        "true AS asks",
        "pmod(content.low, query_blocks) AS query_block",
        "explode(sequence(0, row_blocks - 1)) AS row_block",
    )
    candidates = with_counts.selectExpr(
        *columns,
        "false AS asks",
        "explode(sequence(0, query_blocks - 1)) AS query_block",
        "pmod(content.low, row_blocks) AS row_block",
    )
    return queries.unionByName(candidates)


def _measure_recall(blocks: DataFrame, search: _AnnSearch) -> float | None:
    """Return the mean recall over queries that have true neighbours, or None if none do."""

    def evaluate_block(block: pa.Table) -> pa.Table:
        return _count_neighbours(block, search)

    block_pairs = blocks.groupBy("kind", "query_block", "row_block")
    counts = block_pairs.applyInArrow(
        evaluate_block, "key long, wanted long, found long"
    )
    query_recall = counts.groupBy("key").agg(
        (F.sum("found") / F.sum("wanted")).alias("share")
    )
    return query_recall.agg(avg("share")).first()[0]


def _count_neighbours(block: pa.Table, search: _AnnSearch) -> pa.Table:
    """Count true (``wanted``) and retrieved (``found``) neighbours per query that has any."""
    keys, ids, is_query = (block[name].to_numpy() for name in ("key", "id", "asks"))
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    embeddings = block["embedding"].combine_chunks()
    vectors = _to_unit_matrix(embeddings)
    expected, retrieved = np.zeros((2, len(ids)), np.int64)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        is_match = vectors[batch] @ vectors[candidates].T >= search.threshold
        is_match &= ids[batch, None] != ids[candidates]
        a, b = is_match.any(axis=1), is_match.any(axis=0)
        cells_a, cells_b = (
            search.cells(embeddings.take(side)) for side in (batch[a], candidates[b])
        )
        is_probed = (
            _probe_mask(cells_a, cells_b[:, 0]) | _probe_mask(cells_b, cells_a[:, 0]).T
        )
        expected[batch] = is_match.sum(axis=1)
        retrieved[batch[a]] = (is_match[np.ix_(a, b)] & is_probed).sum(axis=1)
    return pa.table({"key": keys, "wanted": expected, "found": retrieved}).filter(
        expected > 0
    )


def _assign_cells(vectors: DataFrame, search: _AnnSearch) -> DataFrame:
    @arrow_udf("array<long>")
    def get_probe_cells(embeddings: pa.Array) -> pa.Array:
        return _to_list_array(search.cells(embeddings))

    return materialize(vectors.withColumn("cells", get_probe_cells("embedding")))


def _find_clique_members(indexed: DataFrame, options: SearchOptions) -> DataFrame:
    """Return the vectors in a ``clique``, using centroids found in samples of oversized cells.

    A group that spans several cells gets a centroid in each. Its members probe all those cells and
    take the highest clique id, so they still end up in the same clique.
    """

    def find_centroids(sample: pa.Table) -> pa.Table:
        return _find_clique_centroids(sample.sort_by("draw"), options.threshold)

    home_cells = indexed.selectExpr(
        "kind", "cells[0] cell", "content.high >>> 1 AS draw", "embedding"
    )
    cell_sizes = home_cells.groupBy("kind", "cell").count()
    oversized = join_aggregate(
        home_cells,
        cell_sizes.filter(col("count") > options.tile_rows),
        ["kind", "cell"],
    )
    samples = materialize(
        oversized.filter(col("draw") % col("count") < _SAMPLES_PER_CELL)
    )
    schema = "kind long, cell long, clique long, centre array<double>"
    centroids = materialize(
        samples.groupBy("kind", "cell").applyInArrow(find_centroids, schema)
    )
    min_cosine = math.sqrt((1 + options.threshold) / 2) + 1e-9
    return materialize(
        indexed.withColumn("cell", explode("cells"))
        .join(centroids, ["kind", "cell"])
        .filter(expr(_COSINE_TO_CENTROID).between(min_cosine, 2))
        .groupBy("content", "kind", "id", "copies")
        .agg(F.max("clique").alias("clique"))
    )


def _find_clique_centroids(sample: pa.Table, threshold: float) -> pa.Table:
    """Return the unit centroid of each near-duplicate group in a cell's sample, largest first."""
    points = _to_unit_matrix(sample["embedding"].combine_chunks())
    is_match = points @ points.T >= threshold
    representatives = []
    centroids = []
    while (
        group := is_match[is_match.sum(axis=1).argmax()].copy()
    ).sum() >= _MIN_SAMPLED_CLIQUE_SIZE:
        representatives.append(group.argmax())
        centroids.append(points[group].mean(axis=0))
        is_match[:, group] = False
    cliques = sample.select(["kind", "cell", "draw"]).take(
        np.array(representatives, np.int64)
    )
    unit_centroids = l2_normalize(np.array(centroids).reshape(-1, points.shape[1]))
    return cliques.rename_columns({"draw": "clique"}).append_column(
        "centre", _to_list_array(unit_centroids)
    )


def _link(indexed: DataFrame, options: SearchOptions) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each ``content`` hash.

    Tiles and cliques both produce partial results per ``id``: its local link count (``linked``) and
    the ``root`` of its local component.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, options.threshold)

    members = _find_clique_members(indexed, options)
    with_cliques = indexed.join(members.select("content", "clique"), "content", "left")
    tiled = _tiled(with_cliques.fillna(_NO_CLIQUE, "clique"), options.tile_rows)
    tiles = tiled.groupBy("kind", "cell", "visiting", "residing")
    cliques = materialize(
        members.groupBy("kind", "clique").agg(
            F.sum("copies").alias("n"), F.min("id").alias("root")
        )
    )
    clique_links = members.join(cliques, ["kind", "clique"]).selectExpr(
        "id", "n - copies", "root"
    )
    partial_links = materialize(
        tiles.applyInArrow(verify_tile, "id long, linked long, root long").union(
            clique_links
        )
    )
    components = find_connected_components(
        partial_links.filter("id != root").selectExpr("root AS a", "id AS b")
    )
    link_counts = partial_links.groupBy("id").agg(F.sum("linked").alias("linked"))
    return materialize(
        indexed.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(linked, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
    )


def _tiled(indexed: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per vector and tile.

    A tile pairs a slice of the vectors probing a cell with a slice of those indexed in it. Only
    oversized cells have multiple slices. Each clique has its own slices, which are never paired
    with each other.
    """
    assignments = indexed.selectExpr(
        "*",
        "cells[0] AS home",
        "posexplode(array_prepend(cells, cells[0])) AS (visit, cell)",
    ).withColumns(
        {"resides": expr("visit = 0"), "cells": expr("if(visit = 0, cells, NULL)")}
    )
    oversized_cells = materialize(
        assignments.groupBy("kind", "cell", "resides", "clique")
        .agg(ceil(F.count("*") / tile_rows).alias("slices"))
        .groupBy("kind", "cell")
        .agg(collect_list(struct("resides", "clique", "slices")).alias("crowd"))
        .filter("array_max(crowd.slices) > 1")
    )
    num_slices = (
        "filter(crowd, c -> c.resides = resides AND c.clique = clique)[0].slices"
    )
    other_slices = f"""flatten(transform(
        filter(crowd, c -> c.resides != resides AND (c.clique != clique OR clique = {_NO_CLIQUE})),
        c -> transform(sequence(0, c.slices - 1), slice -> xxhash64(c.clique, slice))))"""
    own_slice = f"xxhash64(clique, pmod(content.low, {num_slices}))"
    return (
        assignments.join(oversized_cells, ["kind", "cell"], "left")
        .selectExpr("*", f"if(crowd IS NULL, 0, {own_slice}) AS own")
        .selectExpr("*", f"explode(coalesce({other_slices}, array(0L))) AS other")
        .withColumn("visiting", expr("if(resides, other, own)"))
        .withColumn("residing", expr("if(resides, own, other)"))
        .drop("content", "visit", "crowd", "own", "other")
    )


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's pairs by exact cosine and return link counts and local component roots.

    Each query (probing vector) counts the indexed candidates it matches. To avoid double counting,
    a candidate counts the query only if it does not itself probe the query's home cell.
    """
    ids, copies, home_cells, cliques, is_indexed = (
        tile[name].to_numpy() for name in ("id", "copies", "home", "clique", "resides")
    )
    queries = np.flatnonzero(~is_indexed)
    candidates = np.flatnonzero(is_indexed)
    vectors = _to_unit_matrix(tile["embedding"].combine_chunks())
    is_match = vectors[queries] @ vectors[candidates].T >= threshold
    is_match &= ids[queries, None] != ids[candidates]
    is_match &= ~_same_clique_mask(cliques[queries], cliques[candidates])
    a, b = np.nonzero(is_match)
    link_counts = np.zeros(len(ids), np.int64)
    if len(a):
        cells = (
            tile["cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(candidates), -1)
        )
        link_counts[queries] = is_match @ copies[candidates]
        link_counts[candidates] = (
            is_match.T & ~_probe_mask(cells, home_cells[queries])
        ) @ copies[queries]
    roots = ids[union_components(np.arange(len(ids)), queries[a], candidates[b])]
    matched = np.union1d(queries[a], candidates[b])
    return pa.table(
        {"id": ids[matched], "linked": link_counts[matched], "root": roots[matched]}
    )


def _probe_mask(cells: np.ndarray, home_cells: np.ndarray) -> np.ndarray:
    """Return a mask where entry (i, j) is true if ``cells[i]`` contains ``home_cells[j]``."""
    mask = np.zeros((len(cells), len(home_cells)), bool)
    for probe in cells.T:
        mask |= probe[:, None] == home_cells
    return mask


def _same_clique_mask(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, None] == b) & (b != _NO_CLIQUE)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _to_unit_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix of L2-normalized rows."""
    return l2_normalize(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _normalize_and_resize(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize, then truncate or pad to the index width. Links are verified on full vectors."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), width))
    for length in np.unique(lengths):
        mask = lengths == length
        matrix[mask, :length] = _to_unit_matrix(embeddings.filter(mask))[:, :width]
    return matrix
