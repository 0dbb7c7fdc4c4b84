"""A KD-tree over one shard of vectors, with best-first search for batches of similar queries.

Scores are inner products or negative squared distances, so higher is always better.
Ties go to the smaller id.
"""

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

NO_ID = np.iinfo(np.int64).max
# Floating-point score bounds are widened by this fraction of the score range to cover rounding.
ROUNDING_TOLERANCE = 1e-12


class InnerProduct:
    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bound(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the score of the bounding box corner farthest along each query's direction."""
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low

    @staticmethod
    def reach(query_max_abs: np.ndarray, point_max_abs: np.ndarray) -> float:
        """Return an upper bound on any partial sum of a score, given per-dimension magnitudes."""
        return query_max_abs @ point_max_abs


class Euclidean:
    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return (
            2 * queries @ points.T - (queries**2).sum(1)[:, None] - (points**2).sum(1)
        )

    @staticmethod
    def bound(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the score of the point in the bounding box nearest to each query."""
        return -((queries - np.clip(queries, low, high)) ** 2).sum(1)

    @staticmethod
    def reach(query_max_abs: np.ndarray, point_max_abs: np.ndarray) -> float:
        return ((query_max_abs + point_max_abs) ** 2).sum()


METRICS = {"inner_product": InnerProduct, "euclidean": Euclidean}


@dataclass(frozen=True)
class KDTree:
    """An array-backed KD-tree.

    Node n covers rows `start[n]:stop[n]` and has the tight bounding box `low[n]` to `high[n]`.
    Its children are nodes `child[n]` and `child[n] + 1`; `child[n]` is 0 for a leaf.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least_id: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KDTree":
        """Build a tree by splitting at the median of the widest dimension, breaking ties by id."""
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        nodes = []
        for start, stop in spans:
            rows = order[start:stop]
            low = points[rows].min(axis=0)
            high = points[rows].max(axis=0)
            child = 0
            if stop - start > leaf_size:
                split_dim = np.subtract(high, low, dtype=float).argmax()
                order[start:stop] = rows[
                    np.lexsort((ids[rows], points[rows, split_dim]))
                ]
                child, middle = len(spans), (start + stop) // 2
                spans += [(start, middle), (middle, stop)]
            nodes.append((start, stop, child, low, high, ids[rows].min()))
        return cls(ids[order], points[order], *map(np.array, zip(*nodes)))

    def leaves(self) -> list[slice]:
        return [
            slice(self.start[n], self.stop[n]) for n in np.flatnonzero(self.child == 0)
        ]


class TopKSearch:
    """Running top-k results for a batch of queries, pruned by each query's k-th best result.

    `lower_bound` is a score and id per query that k rows in other shards are known to match or
    beat. It seeds the results, so pruning applies from the first node. Results carry over between
    trees. Integer lower bounds select exact integer scoring.
    """

    def __init__(
        self,
        metric,
        queries,
        query_ids,
        lower_bound: tuple[np.ndarray, np.ndarray],
        k: int,
    ):
        self._metric = metric
        self._queries = queries
        self._own_ids = query_ids
        self.scores, self.ids = (
            np.repeat(values[:, None], k, axis=1) for values in lower_bound
        )
        self.found = np.zeros(self.ids.shape, bool)
        self.scored_pairs = 0

    def run(self, tree: KDTree) -> None:
        """Visit nodes best bound first, skipping queries whose top k the node cannot improve."""
        queries, score_offsets, tolerance = self._fitted_to(tree)
        low = tree.low.astype(queries.dtype)
        high = tree.high.astype(queries.dtype)
        queue = []

        def push_node(node: int, active: np.ndarray) -> None:
            bounds = (
                self._metric.bound(queries[active], low[node], high[node])
                + score_offsets[active]
            )
            bounds = (bounds + tolerance).astype(self.scores.dtype)
            heappush(queue, (-bounds.max(), tree.least_id[node], node, active, bounds))

        push_node(0, np.arange(len(self._queries)))
        while queue:
            _, min_id, node, active, bounds = heappop(queue)
            active = active[self._beats_kth(active, bounds[:, None], min_id)[:, 0]]
            if len(active) and tree.child[node]:
                push_node(tree.child[node], active)
                push_node(tree.child[node] + 1, active)
            elif len(active):
                rows = slice(tree.start[node], tree.stop[node])
                scores = self._metric.scores(
                    queries[active], tree.points[rows].astype(low.dtype)
                )
                scores += score_offsets[active, None]
                self._enter(
                    active, scores.astype(self.scores.dtype, copy=False), tree.ids[rows]
                )

    def _fitted_to(self, tree: KDTree) -> tuple[np.ndarray, np.ndarray, float]:
        """Pad or truncate the queries to the tree's dimensionality.

        Return the resized queries, the score contribution of their truncated dimensions, and the
        rounding tolerance for bounds.
        """
        n_dims = tree.points.shape[1]
        is_exact = self.scores.dtype.kind == "i"
        padded = np.pad(
            self._queries, ((0, 0), (0, max(n_dims - self._queries.shape[1], 0)))
        )
        corners = np.pad(
            [tree.low[0], tree.high[0]], ((0, 0), (0, padded.shape[1] - n_dims))
        )
        magnitudes = [
            np.abs(rows.astype(float)).max(axis=0) for rows in (padded, corners)
        ]
        max_abs_score = self._metric.reach(*magnitudes)
        if is_exact and max_abs_score >= 2**63:
            raise OverflowError(
                f"scores of up to {max_abs_score:.3g} could overflow a long"
            )
        # Doubles are much faster to multiply, and represent integers below 2 ** 53 exactly.
        dtype = np.int64 if is_exact and max_abs_score >= 2**53 else np.float64
        queries, extra_dims = np.hsplit(padded.astype(dtype), [n_dims])
        score_offsets = self._metric.scores(extra_dims, np.zeros_like(extra_dims[:1]))[
            :, 0
        ]
        return (
            queries,
            score_offsets,
            0 if is_exact else ROUNDING_TOLERANCE * max_abs_score,
        )

    def _beats_kth(self, active: np.ndarray, scores: np.ndarray, ids) -> np.ndarray:
        kth_score = self.scores[active, -1:]
        kth_id = self.ids[active, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def _enter(self, active: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.scored_pairs += scores.size
        is_better = self._beats_kth(active, scores, ids)
        if self._own_ids is not None:
            is_better &= ids != self._own_ids[active, None]
        query_idx, row_idx = np.nonzero(is_better)
        if not len(query_idx):
            return
        updated = active[np.unique(query_idx)]
        k = self.ids.shape[1]
        all_query_idx = np.concatenate([np.repeat(updated, k), active[query_idx]])
        all_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[query_idx, row_idx]]
        )
        all_ids = np.concatenate([self.ids[updated].ravel(), ids[row_idx]])
        all_found = np.concatenate(
            [self.found[updated].ravel(), np.ones(len(row_idx), bool)]
        )
        order = np.lexsort((all_ids, -all_scores, all_query_idx))
        top_k = order[
            np.searchsorted(all_query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = all_scores[top_k], all_ids[top_k]
        self.found[updated] = all_found[top_k]
