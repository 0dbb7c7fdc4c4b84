"""Inner product bounds derived from the angles between vectors and a few reference vectors.

Angles satisfy the triangle inequality. If two vectors form angles a and b with a reference, their
cosine similarity lies between cos(a + b) and cos(a - b), i.e. within cos a cos b -+ sin a sin b.
The only unknown is the angle between their components orthogonal to that reference, which the
next reference bounds in the same way. With mutually orthogonal references, the cosine products
therefore add up, and the remaining uncertainty is the product of the sines of the angles to the
references' span.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The arccos of a rounded cosine can be off by the square root of the rounding error, and storing
# angles as float32 adds further error. These margins cover vectors of up to ten million dimensions.
ANGLE_MARGIN, COSINE_MARGIN = 2e-4, 2e-6
REFINEMENT_ITERATIONS = 5
MAX_PRODUCTS_PER_CHUNK = 2**18


class Tile(NamedTuple):
    """A batch of same-dimension integer vectors with their norms and angles to the references."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    norms: np.ndarray
    angles: np.ndarray


def fit_reference_vectors(sample: Sequence[Sequence[int]], count: int) -> np.ndarray:
    """Return orthonormal vectors that span the sample's cluster centroids.

    Bounds are tightest for vectors near that span. Centroids, at most one per dimension, are
    initialized by farthest-point seeding and refined with spherical k-means. The choice of
    references affects only pruning efficiency, not search results.
    """
    nonzero = [vector for vector in sample if any(vector)] or [[1]]
    modal_dim = np.bincount([len(vector) for vector in nonzero]).argmax()
    unit_vectors = np.array(
        [vector for vector in nonzero if len(vector) == modal_dim], float
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    centroids = unit_vectors[:1].copy()
    while len(centroids) < min(count, *unit_vectors.shape):
        centroids = np.vstack(
            [centroids, unit_vectors[(unit_vectors @ centroids.T).max(axis=1).argmin()]]
        )
    for _ in range(REFINEMENT_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0.5)
    return np.linalg.qr(centroids.T)[0].T


def compute_norms_and_angles(
    points: np.ndarray, references: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its angles to each reference and, last, to their span.

    If a vector and a reference differ in dimension, the shorter one is treated as zero-padded.
    """
    points, dim = points.astype(float), min(points.shape[1], references.shape[1])
    norms = np.linalg.norm(points, axis=1)
    # Only the zero vector has a norm below 1, and its bounds are zero regardless of its angles.
    cosines = points[:, :dim] @ references[:, :dim].T / np.maximum(norms, 1)[:, None]
    cosines = np.column_stack([cosines, np.linalg.norm(cosines, axis=1)])
    return norms, np.arccos(cosines.clip(-1, 1)).astype(np.float32)


def compute_score_bounds(
    anchors: Tile, candidates: Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-valued lower and upper bounds on every anchor-candidate inner product."""
    midpoint = np.cos(anchors.angles[:, :-1]) @ np.cos(candidates.angles[:, :-1]).T
    sines = (
        np.sin(tile.angles[:, -1]) + ANGLE_MARGIN for tile in (anchors, candidates)
    )
    radius = np.outer(*sines) + COSINE_MARGIN * candidates.angles.shape[1]
    norm_products = np.outer(anchors.norms, candidates.norms)
    lower = norm_products * (midpoint - radius)
    upper = norm_products * (midpoint + radius)
    return np.floor(lower, out=lower), np.ceil(upper, out=upper)


class WindowSearch:
    """Track the top-k candidates in each anchor's score windows across the tiles visited so far.

    `low` and `high` have one row per anchor and one column per window. Once a window holds k
    candidates, its lower bound is raised to the k-th score so that later tiles are pruned more.
    """

    def __init__(
        self, anchors: Tile, low: np.ndarray, high: np.ndarray, k: int, same_label: bool
    ):
        self.anchors = anchors
        self.low = low.copy()
        self.high = high
        self.k, self.same_label = k, same_label
        self.windows, self.scores, self.ids = np.empty((3, 0), np.int64)
        self.pairs_scored = 0

    def visit(self, candidates: Tile) -> None:
        max_score = self.anchors.norms.max() * candidates.norms.max()
        if max_score * (1 + COSINE_MARGIN) >= 2**63:
            raise OverflowError(
                f"scores of up to {max_score:.3g} could overflow a long"
            )
        anchor_idx, candidate_idx = self._overlapping(candidates)
        scores = self._exact_scores(anchor_idx, candidates, candidate_idx)
        in_window = (self.low[anchor_idx] <= scores[:, None]) & (
            scores[:, None] <= self.high[anchor_idx]
        )
        pair_idx, window_idx = np.nonzero(in_window)
        windows = anchor_idx[pair_idx] * self.low.shape[1] + window_idx
        self._keep_best(
            windows, scores[pair_idx], candidates.ids[candidate_idx[pair_idx]]
        )

    def found(self) -> dict[str, np.ndarray]:
        anchor_idx, window_idx = np.divmod(self.windows, self.low.shape[1])
        anchor_ids = self.anchors.ids[anchor_idx]
        return {
            "anchor_id": anchor_ids,
            "slot": window_idx,
            "id": self.ids,
            "score": self.scores,
        }

    def _overlapping(self, candidates: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor and candidate indices of eligible pairs whose bounds overlap a window."""
        lower, upper = compute_score_bounds(self.anchors, candidates)
        anchor_idx, candidate_idx = np.nonzero(
            upper >= self.low.min(axis=1, keepdims=True)
        )
        eligible = (
            self.anchors.labels[anchor_idx] == candidates.labels[candidate_idx]
        ) == self.same_label
        eligible &= self.anchors.ids[anchor_idx] != candidates.ids[candidate_idx]
        anchor_idx = anchor_idx[eligible]
        candidate_idx = candidate_idx[eligible]
        lower = lower[anchor_idx, candidate_idx]
        upper = upper[anchor_idx, candidate_idx]
        overlaps = np.zeros(len(anchor_idx), bool)
        for low, high in zip(self.low.T, self.high.T):
            overlaps |= (
                (low <= high)[anchor_idx]
                & (upper >= low[anchor_idx])
                & (lower <= high[anchor_idx])
            )
        return anchor_idx[overlaps], candidate_idx[overlaps]

    def _exact_scores(
        self, anchor_idx: np.ndarray, candidates: Tile, candidate_idx: np.ndarray
    ) -> np.ndarray:
        dim = min(self.anchors.points.shape[1], candidates.points.shape[1])
        anchor_points = self.anchors.points[:, :dim]
        candidate_points = candidates.points[:, :dim]
        scores = np.empty(len(anchor_idx), np.int64)
        chunk_size = MAX_PRODUCTS_PER_CHUNK // (dim + 1) + 1
        for start in range(0, len(anchor_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            operands = anchor_points.take(
                anchor_idx[chunk], axis=0
            ), candidate_points.take(candidate_idx[chunk], axis=0)
            scores[chunk] = np.einsum("ij,ij->i", *operands, dtype=np.int64)
        self.pairs_scored += len(anchor_idx)
        return scores

    def _keep_best(self, *new_entries: np.ndarray) -> None:
        entries = np.hstack([(self.windows, self.scores, self.ids), new_entries])
        windows, scores, ids = entries[
            :, np.lexsort((entries[2], -entries[1], entries[0]))
        ]
        rank = np.arange(1, len(windows) + 1) - np.searchsorted(windows, windows)
        self.windows, self.scores, self.ids = np.compress(
            rank <= self.k, (windows, scores, ids), 1
        )
        self.low.flat[windows[rank == self.k]] = scores[rank == self.k]
