"""Vectorised construction and search of multiple BK-trees over 64-bit fingerprints."""

from typing import NamedTuple

import numpy as np

from cardwatch.llm.batches import offsets_to_parent_indices, expand_ranges

_NUM_DISTANCES = 65


class BkForest(NamedTuple):
    """BK-trees stored in flat arrays and delimited by `offsets`, each starting with its root.

    `parents` holds each node's parent index within its tree, and `distances` holds the edge label:
    the Hamming distance to that parent. The node's descendants are at the same distance from it.
    """

    offsets: np.ndarray
    fingerprints: np.ndarray
    parents: np.ndarray
    distances: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, offsets: np.ndarray) -> "BkForest":
        """Build one tree per non-empty segment of fingerprints, as if inserting them in order."""
        roots = offsets[offsets_to_parent_indices(offsets)]
        parents = roots.copy()
        distances = np.zeros(len(fingerprints), np.int64)
        pending = np.flatnonzero(roots != np.arange(len(fingerprints)))
        while len(pending):
            distances[pending] = hamming_distance(
                fingerprints[pending], fingerprints[parents[pending]]
            )
            edge_keys = parents[pending] * _NUM_DISTANCES + distances[pending]
            _, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            # The first node with each edge key becomes the child; the rest descend into its subtree.
            children = pending[first_idx][edge_idx]
            should_descend = children != pending
            pending = pending[should_descend]
            parents[pending] = children[should_descend]
        return cls(offsets, fingerprints, parents - roots, distances)

    def search(
        self, queries: np.ndarray, tree_idx: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each query's tree and return the (query, node) indices of matches within `radius`.

        For a query at distance d from a node, only edges labelled d - radius to d + radius can lead
        to a match.
        """
        roots = self.offsets[offsets_to_parent_indices(self.offsets)]
        children = np.flatnonzero(roots != np.arange(len(roots)))
        edge_keys = ((self.parents + roots) * _NUM_DISTANCES + self.distances)[children]
        order = np.argsort(edge_keys)
        edge_keys = edge_keys[order]
        children = children[order]

        query_idx = np.arange(len(queries))
        node_idx = self.offsets[tree_idx]
        matches = [(query_idx[:0], node_idx[:0])]
        while len(query_idx):
            distance = hamming_distance(queries[query_idx], self.fingerprints[node_idx])
            matches.append(
                (query_idx[distance <= radius], node_idx[distance <= radius])
            )
            min_key = node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_key = node_idx * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            frontier_idx, edge_idx = expand_ranges(
                edge_keys.searchsorted(min_key),
                edge_keys.searchsorted(max_key, "right"),
            )
            query_idx = query_idx[frontier_idx]
            node_idx = children[edge_idx]
        query_idx, node_idx = map(np.concatenate, zip(*matches))
        return query_idx, node_idx


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
