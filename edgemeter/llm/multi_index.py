"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and each grid cell is a pair of codewords.
"""

from dataclasses import dataclass

import numpy as np

_KMEANS_STEPS = 12
_ROWS_PER_CHUNK = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first and second halves of a vector, with one codeword per row."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Run k-means on each half of the sample vectors, whose dimension must be even."""
        return cls(
            *(_kmeans(half, num_codewords, rng) for half in np.hsplit(sample, 2))
        )

    @property
    def width(self) -> int:
        return 2 * self.first.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's nearest cells by distance, starting with its own cell.

        Uses multi-sequence traversal: with both codebooks sorted by distance, each grid row is in
        ascending order. The frontier holds each row's next cell, and the nearest is visited next.
        """
        num_probes = min(num_probes, self.cell_count)
        halves = zip(np.hsplit(vectors, 2), (self.first, self.second))
        (rows, row_costs), (columns, column_costs) = (
            _nearest_codewords(*half, num_probes) for half in halves
        )
        column_costs = np.pad(column_costs, [(0, 0), (0, 1)], constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        visit_counts = np.zeros(rows.shape, np.int64)
        frontier = row_costs + column_costs[:, :1]
        cells = np.empty((len(vectors), num_probes), np.int64)
        for step in range(num_probes):
            row = frontier.argmin(axis=1)
            column = visit_counts[vector_idx, row]
            cells[:, step] = (
                rows[vector_idx, row] * len(self.second) + columns[vector_idx, column]
            )
            visit_counts[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_costs[vector_idx, row] + column_costs[vector_idx, column + 1]
            )
        return cells

    def probes_for(self, a: np.ndarray, b: np.ndarray, recall: float) -> int:
        """Return the minimum number of probes that achieves ``recall`` on the given vector pairs.

        A pair counts as a hit when either vector probes the other's cell.
        """
        num_probes = 8
        while True:
            cells_a = self.nearest_cells(a, num_probes)
            cells_b = self.nearest_cells(b, num_probes)
            hits = (cells_a == cells_b[:, :1]) | (cells_b == cells_a[:, :1])
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
            if meets_recall.any():
                return int(meets_recall.argmax()) + 1
            num_probes *= 2


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random one with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _nearest_codewords(
    points: np.ndarray, codebook: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and costs of each point's ``k`` nearest codewords.

    The cost is the squared distance minus the point's squared norm.
    """
    shape = len(points), min(k, len(codebook))
    indices = np.empty(shape, np.int64)
    costs = np.empty(shape)
    for start in range(0, len(points), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        distances = (codebook**2).sum(axis=1) - 2 * points[chunk] @ codebook.T
        top_k = np.argpartition(distances, shape[1] - 1, axis=1)[:, : shape[1]]
        order = np.lexsort((top_k, np.take_along_axis(distances, top_k, axis=1)))
        indices[chunk] = np.take_along_axis(top_k, order, axis=1)
        costs[chunk] = np.take_along_axis(distances, indices[chunk], axis=1)
    return indices, costs


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(np.unique(points, axis=0))[:num_clusters]
    for _ in range(_KMEANS_STEPS):
        assignments = _nearest_codewords(points, centroids, 1)[0][:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
