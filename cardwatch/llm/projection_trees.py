"""Build a forest of random-projection spill trees over any number of vectors.

Each node is split at the median of a random projection, and vectors near the threshold go to both
children. A node that fits in one task is built down to its leaves in that task. A larger node is
hash-partitioned into chunks, with the same bounded sample replicated to each. Every chunk derives
identical splits from the sample and routes its own vectors; nodes with too few sampled vectors are
expanded in a later pass. A task that holds a complete leaf compares its pairs immediately and
emits only the vectors that have a match in that leaf.

Hyperplanes cannot separate a tight cluster. When one makes up half of a node, the vectors within
half the threshold angle of its centre are marked as a clique: by the triangle inequality they are
all linked. They form a leaf with any vectors that could link to them, and are excluded from
further splits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cardwatch.llm.bounded import lookup_join, deterministic_uniform
from cardwatch.sources.folders import checkpointed

NO_CLIQUE = 0

_NODE_ASSIGNMENT_SCHEMA = "key BINARY, node BIGINT, is_leaf BOOLEAN, clique BIGINT"
_NUM_CANDIDATE_DIRECTIONS = 4
_MIN_SAMPLE_SIZE = 32
# Maximum fraction of a node's candidate pairs that may remain after a split. If a node is dense
# enough to exceed this, splitting it would also separate too many linked pairs.
_SPLIT_FRACTION_THRESHOLD = 0.7
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for a random-projection forest.

    `spill` is the half-width of the overlap, as a fraction of the link distance threshold. The
    forest has at least `min_trees` trees, and enough that, for uniformly distributed vectors, a
    pair at the threshold is missed with probability `miss_rate`; closer pairs are missed far less
    often. Each task holds about `chunk_size` vectors, and larger nodes are split using a sample of
    about `sample_size` vectors.
    """

    leaf_size: int = 256
    spill: float = 0.25
    min_trees: int = 8
    miss_rate: float = 0.001
    chunk_size: int = 8_192
    sample_size: int = 2_048
    seed: int = 0

    def n_trees(self, n_vectors: int, min_cosine: float) -> int:
        max_distance = _cosine_to_euclidean(min_cosine)
        width = 2 * self.spill
        expected_excess = (
            _normal_pdf(width) - width * math.erfc(width / math.sqrt(2)) / 2
        )
        split_miss_rate = 2 * max_distance * expected_excess * _normal_pdf(0)
        child_fraction = (1 + math.erf(self.spill * max_distance / math.sqrt(2))) / 2
        depth = max(
            1.0, math.log(self.leaf_size / max(n_vectors, 1)) / math.log(child_fraction)
        )
        tree_miss_rate = max(1 - (1 - split_miss_rate) ** depth, self.miss_rate)
        return max(self.min_trees, math.ceil(math.log(self.miss_rate, tree_miss_rate)))


def assign_leaves(
    points: DataFrame, min_cosine: float, config: ForestConfig
) -> DataFrame:
    """Return `leaves` and `clique` per key for materialised points (`key`, `space`, `vector`).

    Trees are built separately for each space. Leaves in which a point is known to have no links
    are omitted from its list, and points with no remaining leaves are dropped.
    """
    max_space_size = points.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    members = points.select(
        "key", "vector", xxhash64("space", lit(config.seed)).alias("node")
    )
    leaf_dfs = []
    while True:
        # All roots in a space hold the same vectors, so its trees share a single copy.
        n_trees = 1 if leaf_dfs else config.n_trees(max_space_size, min_cosine)
        assignments = checkpointed(
            _build_subtrees(members, n_trees, min_cosine, config)
        )
        leaf_dfs.append(assignments.filter("is_leaf"))
        pending = assignments.filter(~col("is_leaf")).select("key", "node")
        if pending.isEmpty():
            break
        members = pending.join(points.select("key", "vector"), "key")
    grouped = reduce(DataFrame.union, leaf_dfs).groupBy("key")
    return grouped.agg(
        collect_set("node").alias("leaves"), F.max("clique").alias("clique")
    )


def normalise_vectors(vector_column: pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to L2-normalised float64 rows."""
    vectors = (
        vector_column.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(vector_column), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_subtrees(
    members: DataFrame, n_trees: int, min_cosine: float, config: ForestConfig
) -> DataFrame:
    """Build `n_trees` independent subtrees under each `node` and return the node assignments."""
    node_sizes = (
        members.groupBy("node").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    n_chunks = ceil(col("size") / config.chunk_size)
    is_sampled = deterministic_uniform("node", "key") * col("size") < config.sample_size
    chunked_df = lookup_join(members, node_sizes, "node", "inner", "key").withColumns(
        {
            "home": pmod(xxhash64("key"), n_chunks),
            "in_sample": is_sampled | (n_chunks == 1),
        }
    )
    target_chunks = when(col("in_sample"), sequence(lit(0), n_chunks - 1))
    replicated_df = chunked_df.withColumn(
        "chunk", explode(target_chunks.otherwise(array("home")))
    )

    def build_chunk_trees(table: pa.Table) -> pa.Table:
        # Sort so that all chunks of a node see the sample in the same order and split identically.
        table = table.sort_by("key")
        sample = np.flatnonzero(table["in_sample"].to_numpy())
        local_rows = np.flatnonzero(
            table["home"].to_numpy() == table["chunk"].to_numpy()
        )
        weight = table["size"][0].as_py() / max(len(sample), 1)
        builder = _TreeBuilder(
            normalise_vectors(table["vector"]), weight, min_cosine, config
        )
        roots = (
            _node_rng(table["node"][0].as_py()).integers(1, 1 << 63, n_trees).tolist()
        )
        assignments = (
            assignment
            for root in roots
            for assignment in builder.places(root, sample, local_rows)
        )
        columns = zip(*(np.broadcast_arrays(*assignment) for assignment in assignments))
        rows, node, is_leaf, clique = map(np.concatenate, columns)
        keys = table["key"].take(rows)
        return pa.table(
            {"key": keys, "node": node, "is_leaf": is_leaf, "clique": clique}
        )

    return replicated_df.groupBy("node", "chunk").applyInArrow(
        build_chunk_trees, _NODE_ASSIGNMENT_SCHEMA
    )


@dataclass(frozen=True)
class _TreeBuilder:
    """Splits a node using a sample in which each vector represents `weight` members."""

    vectors: np.ndarray
    weight: float
    min_cosine: float
    forest: ForestConfig

    def places(
        self, root: int, sample: np.ndarray, local_rows: np.ndarray
    ) -> Iterator[tuple]:
        """Route `local_rows` down the tree, yielding (rows, node, is_leaf, clique ids)."""
        has_all_members = self.weight == 1 and len(local_rows) == len(sample)
        stack = [(root, sample, local_rows)]
        while stack:
            node, sample, local_rows = stack.pop()
            rng = _node_rng(node)
            left, right = rng.integers(1, 1 << 63, 2).tolist()
            if len(sample) * self.weight <= self.forest.leaf_size:
                yield (
                    self._partnered(local_rows) if has_all_members else local_rows
                ), node, True, NO_CLIQUE
            elif self.weight > 1 and len(sample) < _MIN_SAMPLE_SIZE and node != root:
                yield local_rows, node, False, NO_CLIQUE
            elif (centre := self._cluster_centre(sample)) is not None:
                similarity = self.vectors[local_rows] @ centre
                is_near = similarity >= self._cosine_at(1.5) - _ROUNDING_MARGIN
                is_core = self._is_core(similarity)
                yield local_rows[is_near], left, True, np.where(
                    is_core[is_near], left, NO_CLIQUE
                )
                remaining_sample = sample[~self._is_core(self.vectors[sample] @ centre)]
                if self.weight > 1:
                    yield local_rows[~is_core], right, False, NO_CLIQUE
                else:
                    stack.append((right, remaining_sample, local_rows[~is_core]))
            elif (split := self._best_split(sample, rng)) is not None:
                stack += zip(
                    (left, right),
                    self._sides(sample, *split),
                    self._sides(local_rows, *split),
                )
            else:
                yield local_rows, node, True, NO_CLIQUE

    def _partnered(self, leaf_rows: np.ndarray) -> np.ndarray:
        """Return the rows of a complete leaf that match another of its rows at `min_cosine`."""
        vectors = self.vectors[leaf_rows]
        is_match = vectors @ vectors.T >= self.min_cosine - _ROUNDING_MARGIN
        np.fill_diagonal(is_match, False)
        return leaf_rows[is_match.any(axis=1)]

    def _cluster_centre(self, sample: np.ndarray) -> np.ndarray | None:
        """Return the centre of a tight cluster covering at least half the sample, or None."""
        subsample = self.vectors[sample[:: max(1, len(sample) // 100)]]
        centre = np.median(subsample, axis=0)
        centre /= np.linalg.norm(centre) or 1.0
        return centre if self._is_core(subsample @ centre).mean() >= 0.5 else None

    def _best_split(
        self, sample: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, float] | None:
        """Return the random (direction, median) with the least spill, or None if none qualifies."""
        directions = rng.standard_normal(
            (_NUM_CANDIDATE_DIRECTIONS, self.vectors.shape[1])
        )
        directions /= np.sqrt((directions**2).mean(axis=1, keepdims=True))
        projections = directions @ self.vectors[sample].T
        medians = np.median(projections, axis=1, keepdims=True)
        in_left = projections <= medians + self._overlap
        in_right = projections >= medians - self._overlap
        pair_fractions = in_left.mean(axis=1) ** 2 + in_right.mean(axis=1) ** 2
        best = pair_fractions.argmin()
        return (
            (directions[best], medians[best, 0])
            if pair_fractions[best] <= _SPLIT_FRACTION_THRESHOLD
            else None
        )

    def _sides(
        self, rows: np.ndarray, direction: np.ndarray, threshold: float
    ) -> tuple:
        projections = self.vectors[rows] @ direction
        return (
            rows[projections <= threshold + self._overlap],
            rows[projections >= threshold - self._overlap],
        )

    @property
    def _overlap(self) -> float:
        return self.forest.spill * _cosine_to_euclidean(self.min_cosine)

    def _is_core(self, similarity: np.ndarray) -> np.ndarray:
        return similarity >= self._cosine_at(0.5) + _ROUNDING_MARGIN

    def _cosine_at(self, angle_multiplier: float) -> float:
        return math.cos(min(angle_multiplier * math.acos(self.min_cosine), math.pi))


def _node_rng(node: int) -> np.random.Generator:
    return np.random.default_rng(node % (1 << 64))


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _normal_pdf(z: float) -> float:
    return math.exp(-z * z / 2) / math.sqrt(2 * math.pi)
