"""Connected components by iterative graph contraction.

In each iteration, every task computes the components of its local edges, each node takes the
lowest-ranked representative found by any task, and the edges are rewritten between representatives.
Nodes are ranked by a hash that is reseeded per iteration, so the graph shrinks by a constant factor
in expectation and chains of any length need only a logarithmic number of iterations (Boegeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020). Edges can be partitioned
arbitrarily, so the edges of a high-degree node never have to be shuffled to a single task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tramita.operators.joins import lookup_join
from tramita.sources.scratch import materialize

# Maximum edges a task holds in memory at once. A graph that fits in one chunk takes one iteration.
EDGES_PER_CHUNK = 1_000_000

# Pickle the executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of an undirected graph given as non-null string columns ``a`` and ``b``.

    Returns ``node`` and ``component``, a representative member shared by all connected nodes.
    Nodes without an edge to another node are excluded.
    """
    edges = materialize(edges.filter(col("a") != col("b")).select("a", "b").distinct())
    contractions = []
    while num_partitions := math.ceil(edges.count() / EDGES_PER_CHUNK):
        contractions.append(
            materialize(
                _find_representatives(edges.coalesce(num_partitions), len(contractions))
            )
        )
        if num_partitions == 1:
            break
        edges = materialize(_contract(edges, contractions[-1]))

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        merged_labels = labels.toDF("component", "merged")
        joined = lookup_join(contraction, merged_labels, ["component"], "left")
        labels = materialize(
            joined.select("node", coalesce("merged", "component").alias("component"))
        )
    return labels


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranks = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    return (
        edges.withColumns(ranks)
        .mapInArrow(_label_local_components, "node string, component string")
        .groupBy("node")
        .agg(min_by("component", xxhash64(lit(seed), "component")).alias("component"))
    )


def _contract(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        renamed = representatives.toDF(endpoint, f"new_{endpoint}")
        edges = lookup_join(edges, renamed, [endpoint])
    contracted = edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    )
    return contracted.filter(col("a") != col("b")).distinct()


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= EDGES_PER_CHUNK:
            yield _label_components(pa.concat_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _label_components(pa.concat_batches(chunk))


def _label_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node reachable through this batch of edges."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[node_indices] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    roots = find_component_roots(
        len(rank_order), *np.split(np.argsort(rank_order)[node_indices], 2)
    )
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index (0-based) reachable from each node over one task's edges."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
