"""Distributed connected components for graphs of any size and diameter."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
)

from cardwatch.operators.skew import salted_join
from cardwatch.sources.folders import checkpointed

# Arrow batches held in memory per task: one million edges with Spark's defaults.
_BATCHES_PER_CHUNK = 100
# At or below this edge count, finish in a single chunk to avoid several more iterations.
_MAX_FINAL_STEP_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` label, given edges (`a`, `b`) between integer ids.

    Uses iterative graph contraction. Tasks contract each component within a chunk of edges to a
    random leader, so a node gets at most one leader per chunk. Only nodes with multiple leaders
    produce edges for the next iteration, connecting those leaders. The graph shrinks
    geometrically, and no component has to be collected in a single task.
    """
    step_labels = []
    while not step_labels or (edge_count := edges.count()):
        merge_locally = partial(_merge_chunks, seed=len(step_labels))
        if step_labels and edge_count <= _MAX_FINAL_STEP_EDGES:
            partitioned_edges = edges.coalesce(1)
        else:
            # Range partitioning co-locates edges that share a node but still splits skewed nodes.
            partitioned_edges = edges.repartitionByRange("a", "b")
        local_leaders = partitioned_edges.mapInArrow(
            merge_locally, "node BIGINT, leader BIGINT"
        )
        nodes = checkpointed(
            local_leaders.groupBy("node").agg(collect_set("leader").alias("leaders"))
        )
        min_leader = array_min("leaders")
        step_labels.append(nodes.select("node", min_leader.alias("component")))
        other_leaders = explode(array_remove("leaders", min_leader))
        edges = nodes.select(min_leader.alias("a"), other_leaders.alias("b")).distinct()

    labels = step_labels.pop()
    for earlier_labels in reversed(step_labels):
        label_map = labels.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        relabelled = salted_join(
            earlier_labels, label_map, "component", "left", row_id="node"
        )
        labels = relabelled.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        permutation = np.random.default_rng(seed).permutation(len(nodes))
        src, dst = np.split(np.argsort(permutation)[endpoints], 2)
        nodes = nodes[permutation]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[label_components(src, dst, len(nodes))]}
        )


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the lowest node id in their connected component."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
