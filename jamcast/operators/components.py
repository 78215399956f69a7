"""Connected components by iterative graph contraction.

Each pass range-partitions the edges by node into partitions of bounded size. Each task finds the
components within its partition and labels each with the node that has the lowest hash. A node that
appears in several partitions may get several labels, and the edges between those labels form the
next, smaller graph.

A node is retained only if it has the lowest hash in some neighbourhood, so every pass removes a
constant fraction of the nodes. The number of passes therefore grows with the logarithm of a
component's size, not with its diameter. When neighbours have similar IDs, as along a road, nearly
the whole graph is contracted in the first pass.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.parallel import pickle_module_by_value
from jamcast.sources.folders import checkpoint_dataframe

pickle_module_by_value(__name__)

EDGES_PER_TASK = 250_000


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, for nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label every ``node`` in one partition with its local ``component``."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[node_indices] = np.concatenate(
        [edges["node_hash"].to_numpy(), edges["other_hash"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    left, right = np.split(np.argsort(hash_order)[node_indices], 2)
    nodes = endpoints.dictionary.take(hash_order)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes.take(_find_component_roots(left, right, len(nodes))),
        }
    )


def _contract(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    """Contract the graph recursively, salting the node hashes with ``depth`` so they differ on each pass."""
    edges = checkpoint_dataframe(edges.where("node != other").distinct())
    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    partitioned = (
        edges.repartition(1)
        if n_partitions == 1
        else symmetric_edges.repartitionByRange(n_partitions, "node", "other")
    )
    hashed = partitioned.selectExpr(
        "*",
        f"xxhash64({depth}, node) AS node_hash",
        f"xxhash64({depth}, other) AS other_hash",
    )
    local_labels = hashed.mapInArrow(
        _label_local_components, "node STRING, component STRING"
    )
    if n_partitions == 1:
        return local_labels
    local_labels = checkpoint_dataframe(local_labels)
    node_labels = local_labels.groupBy("node").agg(
        F.expr(f"min_by(component, (xxhash64({depth}, component), component)) AS name")
    )
    label_edges = local_labels.join(node_labels, "node").selectExpr(
        "name AS node", "component AS other"
    )
    final_labels = _contract(label_edges, edges_per_task, depth + 1).withColumnRenamed(
        "node", "name"
    )
    return node_labels.join(final_labels, "name", "left").selectExpr(
        "node", "coalesce(component, name) AS component"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of an undirected graph with string edge columns ``node`` and ``other``.

    Returns ``node`` and ``component`` for every node that has an edge to another node. Each
    component is identified by one of its nodes.
    """
    return _contract(edges, edges_per_task, depth=0)
