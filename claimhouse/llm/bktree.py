"""A BK-tree (Burkhard and Keller, 1973) over 64-bit values under Hamming distance."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from claimhouse.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """A BK-tree stored in breadth-first order, each child keyed by its distance to the parent.

    Edge ``i`` leads to node ``i + 1`` and is encoded as ``parent * 65 + distance``. Edges are
    sorted, so a node's children within a range of distances are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> BKTree:
        """Build a tree level by level from a non-empty array of distinct values."""
        nodes, edges = values[:1], np.empty(0, np.int64)
        pending = values[1:]
        parents = np.zeros(len(values) - 1, np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + _distances(pending, nodes[parents])
            new_edges, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + inverse_idx, first_idx)
            nodes = np.append(nodes, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, value) pairs within Hamming distance ``radius`` as parallel arrays.

        By the triangle inequality, only edges within ``radius`` of a query's distance to a node
        can lead to a match, so all other edges are pruned.
        """
        edge_offsets = lengths_to_offsets(
            np.bincount(self.edges, minlength=len(self.values) * _NUM_DISTANCES)
        )
        nodes = np.zeros(len(queries), np.int64)
        matched_queries = [queries[:0]]
        matched_values = [queries[:0]]
        while len(queries):
            values = self.values[nodes]
            distances = _distances(queries, values)
            is_match = distances <= radius
            matched_queries.append(queries[is_match])
            matched_values.append(values[is_match])
            low = edge_offsets[
                nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            ]
            high = edge_offsets[
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES)
            ]
            queries = np.repeat(queries, high - low)
            nodes = concat_ranges(low + 1, high - low)
        return np.concatenate(matched_queries), np.concatenate(matched_values)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int16)
