"""Connected components of an undirected graph, each labelled with its smallest vertex id."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, xxhash64

from edgemeter.workspace import materialize, materialize_and_count


def union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of indices ``a`` and ``b``, labelling each with its smallest index."""
    labels = labels.copy()
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return the ``component_id`` of each vertex ``id`` in the undirected ``edges`` (``a``, ``b``).

    Each task contracts one partition of edges. Vertices that appear in several partitions connect
    the local components in the next iteration. Edges are range-partitioned by a randomly chosen
    endpoint, which co-locates neighbours, so chains shrink by a constant factor per iteration, and
    spreads high-degree vertices across tasks. No task, including the final one, holds much more
    than ``edges_per_task`` edges.
    """
    schema = "id long, component_id long"
    edges, edge_count = materialize_and_count(edges.select("a", "b"))
    mappings = []
    while edge_count > edges_per_task:
        endpoint_hash = least(
            *(xxhash64(lit(len(mappings)), name) for name in ("a", "b"))
        )
        partitioned = edges.repartitionByRange(
            math.ceil(edge_count / edges_per_task), endpoint_hash, "a", "b"
        )
        local_labels = materialize(partitioned.mapInArrow(_contract_edges, schema))
        mapping = materialize(
            local_labels.groupBy("id").agg(F.min("component_id").alias("component_id"))
        )
        mappings.append(mapping)
        cross_edges = (
            local_labels.toDF("id", "a")
            .join(mapping.toDF("id", "b"), "id")
            .filter("a != b")
        )
        edges, edge_count = materialize_and_count(
            cross_edges.select("a", "b").distinct()
        )

    labels = materialize(edges.coalesce(1).mapInArrow(_contract_edges, schema))
    for mapping in reversed(mappings):
        joined = mapping.join(
            labels.toDF("component_id", "final"), "component_id", "left"
        )
        labels = materialize(
            joined.selectExpr("id", "nvl(final, component_id) AS component_id")
        )
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
        ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
        labels = union_components(np.arange(len(ids)), *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"id": ids, "component_id": ids[labels]})
