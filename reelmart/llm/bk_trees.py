"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored in flat arrays for serialization.

A node has at most one child for each Hamming distance, and that child's entire subtree lies at that distance from
the node. By the triangle inequality, a query at distance d need only follow the edges from d - radius to d + radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import concat_ranges

# An edge is encoded as parent_index * _EDGE_SLOTS + distance.
_EDGE_SLOTS = 256
# Maximum number of (query, node) pairs expanded in one step.
_FRONTIER_SIZE = 1 << 16


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """A forest with one BK-tree per shard. All arrays are int64; ``shards`` and ``edges`` are sorted."""

    shards: np.ndarray
    roots: np.ndarray
    nodes: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, shards: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Bulk-load the trees level by level. The first fingerprint mapped to a new edge becomes its child node."""
        shards, roots, tree_idx = np.unique(
            shards, return_index=True, return_inverse=True
        )
        pending = np.arange(len(fingerprints))
        parents = roots[tree_idx]
        edges, children = [], []
        while len(pending):
            pending, parents = pending[pending != parents], parents[pending != parents]
            edge_keys = parents * _EDGE_SLOTS + _hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            new_edges, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            parents = children[-1][edge_idx]
        order = np.argsort(np.concatenate(edges))
        return cls(
            shards,
            roots,
            fingerprints,
            np.concatenate(edges)[order],
            np.concatenate(children)[order],
        )

    def search(
        self, shards: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's shard, yielding batches of (query, match) pairs within Hamming distance ``radius``."""
        stack = [(queries, self.roots[np.searchsorted(self.shards, shards)])]
        while stack:
            queries, node_idx = stack.pop()
            distance = _hamming_distance(queries, self.nodes[node_idx])
            yield queries[distance <= radius], self.nodes[node_idx[distance <= radius]]
            starts = np.searchsorted(
                self.edges, node_idx * _EDGE_SLOTS + distance - radius
            )
            counts = (
                np.searchsorted(
                    self.edges, node_idx * _EDGE_SLOTS + distance + radius, "right"
                )
                - starts
            )
            queries, node_idx = (
                np.repeat(queries, counts),
                self.children[concat_ranges(starts, counts)],
            )
            stack += [
                (queries[i : i + _FRONTIER_SIZE], node_idx[i : i + _FRONTIER_SIZE])
                for i in range(0, len(node_idx), _FRONTIER_SIZE)
            ]
