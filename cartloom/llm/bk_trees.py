"""BK-trees (Burkhard and Keller, 1973) over 64-bit values, built and searched level by level with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cartloom.llm.texts import concat_ranges

HASH_BITS = 64
SEARCH_BATCH_SIZE = 2**15


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of signed 64-bit values."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _encode_edge(parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return parent * (HASH_BITS + 1) + np.clip(distance, 0, HASH_BITS)


class BKForest(NamedTuple):
    """One BK-tree per key. Nodes are sorted by key, and each key's first node is the root of its tree.

    ``edges`` holds sorted, encoded (parent, Hamming distance) pairs, and ``children`` holds each edge's child
    node. Every node in the child's subtree is at exactly that distance from the parent.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> BKForest:
        """Insert all values level by level: the first value on each edge becomes its child, and the rest descend."""
        order = np.lexsort((values, keys))
        keys, values = keys[order], values[order]
        parents = np.searchsorted(keys, keys)
        children = pending = np.flatnonzero(parents != np.arange(len(keys)))
        edges = np.zeros(len(keys), np.int64)
        while len(pending):
            edges[pending] = _encode_edge(
                parents[pending],
                hamming_distance(values[pending], values[parents[pending]]),
            )
            _, first_idx, edge_idx = np.unique(
                edges[pending], return_index=True, return_inverse=True
            )
            parents[pending] = pending[first_idx][edge_idx]
            pending = np.delete(pending, first_idx)
        children = children[np.argsort(edges[children])]
        return cls(keys, values, edges[children], children)

    def search(
        self, keys: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, node index) for nodes that share a query's key and are within ``radius``.

        By the triangle inequality, a query at distance ``d`` from a node only needs to follow edges from
        ``d - radius`` to ``d + radius``. Depth-first traversal keeps memory bounded when many values are close.
        """
        queries = np.flatnonzero(np.isin(keys, self.keys))
        stack = [(queries, np.searchsorted(self.keys, keys[queries]))]
        while stack:
            queries, nodes = stack.pop()
            distance = hamming_distance(values[queries], self.values[nodes])
            yield queries[distance <= radius], nodes[distance <= radius]
            first_edge = np.searchsorted(
                self.edges, _encode_edge(nodes, distance - radius)
            )
            n_edges = (
                np.searchsorted(
                    self.edges, _encode_edge(nodes, distance + radius), "right"
                )
                - first_edge
            )
            queries = np.repeat(queries, n_edges)
            nodes = self.children[concat_ranges(first_edge, n_edges)]
            for start in range(0, len(queries), SEARCH_BATCH_SIZE):
                stack.append(
                    (
                        queries[start : start + SEARCH_BATCH_SIZE],
                        nodes[start : start + SEARCH_BATCH_SIZE],
                    )
                )
