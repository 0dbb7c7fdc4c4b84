"""An array-backed BK-tree over 64-bit fingerprints, vectorized per tree level with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgergate.llm.batches import concat_ranges

NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKTree:
    """A BK-tree rooted at node 0, where `edges[i]` links node i + 1 to its parent.

    An edge is encoded as parent * NUM_DISTANCES + distance to the parent. Nodes are numbered in
    level order, so `edges` is sorted and a node's children within a distance range are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from one or more distinct int64 fingerprints."""
        values = [fingerprints[:1]]
        edges = [np.empty(0, np.int64)]
        pending, level_start = fingerprints[1:], 0
        parent_idx = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = (level_start + parent_idx) * NUM_DISTANCES + hamming_distance(
                pending, values[-1][parent_idx]
            )
            new_edges, first_idx, parent_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            level_start += len(values[-1])
            values.append(pending[first_idx])
            edges.append(new_edges)
            pending = np.delete(pending, first_idx)
            parent_idx = np.delete(parent_idx, first_idx)
        return cls(np.concatenate(values), np.concatenate(edges))

    def within(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the indices of probe-node pairs within Hamming distance `radius`.

        By the triangle inequality, a subtree can contain a match only if its edge distance is
        within `radius` of the probe's distance to the parent. All other subtrees are pruned.
        """
        probe_idx = np.arange(len(probes))
        node_idx = np.zeros(len(probes), np.int64)
        while len(probe_idx):
            distance = hamming_distance(probes[probe_idx], self.values[node_idx])
            is_match = distance <= radius
            yield probe_idx[is_match], node_idx[is_match]
            min_edge = node_idx * NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_edge = node_idx * NUM_DISTANCES + np.minimum(
                distance + radius, NUM_DISTANCES - 1
            )
            edge_starts = np.searchsorted(self.edges, min_edge)
            edge_counts = np.searchsorted(self.edges, max_edge, "right") - edge_starts
            probe_idx = np.repeat(probe_idx, edge_counts)
            node_idx = concat_ranges(edge_starts + 1, edge_counts)
