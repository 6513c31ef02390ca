"""BK-trees over 64-bit fingerprints, stored as flat arrays that fit in a DataFrame row.

See Burkhard and Keller, "Some Approaches to Best-Match File Searching" (1973). A node's children are
keyed by their Hamming distance to it. By the triangle inequality, a query at distance ``d`` from a node
can only have matches in the subtrees keyed ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gastally.llm.arrays import expand_ranges

_NUM_DISTANCES = 65
_BATCH_SIZE = 1 << 16


class BKForest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and a bucket's first node is its root."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    """Sorted edge keys, each encoded as ``parent_index * 65 + distance``."""
    children: np.ndarray
    """The child node index of each edge."""

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build the forest one level at a time. Fingerprints should be distinct within each bucket."""
        roots = np.searchsorted(buckets, buckets)
        pending = np.flatnonzero(roots != np.arange(len(roots)))
        parents = roots[pending]
        edges, children = [pending[:0]], [pending[:0]]
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + np.bitwise_count(
                fingerprints[pending] ^ fingerprints[parents]
            )
            new_edges, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            inserted = pending[first_idx][edge_idx]
            pending, parents = (
                pending[pending != inserted],
                inserted[pending != inserted],
            )
        order = np.argsort(np.concatenate(edges))
        return cls(
            buckets,
            fingerprints,
            np.concatenate(edges)[order],
            np.concatenate(children)[order],
        )

    def search(
        self, buckets: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, node indices) for same-bucket matches within ``radius`` bits."""
        query_idx = np.flatnonzero(np.isin(buckets, self.buckets))
        stack = [(query_idx, np.searchsorted(self.buckets, buckets[query_idx]))]
        while stack:
            query_idx, nodes = stack.pop()
            distances = np.bitwise_count(
                queries[query_idx] ^ self.fingerprints[nodes]
            ).astype(np.int64)
            yield query_idx[distances <= radius], nodes[distances <= radius]
            min_keys = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_keys = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            range_idx, edge_idx = expand_ranges(
                np.searchsorted(self.edges, min_keys),
                np.searchsorted(self.edges, max_keys, "right"),
            )
            query_idx, nodes = query_idx[range_idx], self.children[edge_idx]
            stack += [
                (query_idx[i : i + _BATCH_SIZE], nodes[i : i + _BATCH_SIZE])
                for i in range(0, len(nodes), _BATCH_SIZE)
            ]
