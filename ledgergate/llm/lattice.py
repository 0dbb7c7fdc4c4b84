"""Subword segmentation lattices and the forward-backward algorithm over them.

A word of n bytes has n + 1 nodes, and each vocabulary piece it contains is an edge between two of
them. A segmentation is a path from the first node to the last. Many words share one lattice, so
each step of the forward algorithm is a single vectorised numpy operation across all of them.
"""

from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from ledgergate.llm.batches import byte_lengths, flatten_bytes, sizes_to_offsets, runs

# Batch and chunk sizes. These do not affect results.
LATTICE_BYTES = 2**18
STRETCH_BYTES = 512
MODELS_AT_ONCE = 8
NO_PIECE = -1


class PieceTrie:
    """A trie of vocabulary pieces, stored as sorted arrays. All 256 single bytes must be pieces."""

    def __init__(self, pieces: Sequence[bytes]):
        if sum(len(piece) == 1 for piece in pieces) != 256:
            raise ValueError(
                "the vocabulary must have a piece for each of the 256 bytes"
            )
        prefixes = {
            piece[:size] for piece in pieces for size in range(1, len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        self.n_pieces = len(pieces)
        self.longest = max(map(len, pieces))
        # Node b is byte b. `branches[i]` encodes the edge to node 256 + i as parent * 256 + byte.
        self.branches = np.array(
            [
                *(prefix_to_node[p[:-1]] * 256 + p[-1] for p in sorted_prefixes[256:]),
                np.iinfo(np.int32).max,
            ],
            np.int32,
        )
        self.piece_at = np.full(len(sorted_prefixes), -1, np.int32)
        self.piece_at[[prefix_to_node[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def step(self, node: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the nodes that have a child for their byte, and those child nodes."""
        branch_key = node * 256 + byte
        branch = np.searchsorted(self.branches, branch_key).astype(np.int32)
        has_child = self.branches[branch] == branch_key
        return has_child, branch[has_child] + 256

    def pieces_in(
        self, data: np.ndarray, starts: np.ndarray, word_end: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, size and id of each piece that begins at `starts` and fits its word."""
        matches, node = [], data[starts].astype(np.int32)
        for size in count(1):
            piece = self.piece_at[node]
            is_piece = piece >= 0
            matches.append(
                (
                    starts[is_piece],
                    np.full(is_piece.sum(), size, np.int32),
                    piece[is_piece],
                )
            )
            in_bounds = starts + size < word_end[starts]
            has_child, node = self.step(node[in_bounds], data[starts[in_bounds] + size])
            starts = starts[in_bounds][has_child]
            if not len(starts):
                return list(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation lattice for a batch of non-empty words."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = flatten_bytes(words)
        byte_to_word = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        byte_positions = np.arange(len(data), dtype=np.int32)
        starts, sizes, piece = trie.pieces_in(
            data, byte_positions, offsets[1:][byte_to_word]
        )

        # Group edges by size and end offset in the word, so no step updates the same node twice.
        step = (
            (starts + sizes - offsets[byte_to_word[starts]]) * sizes.max(initial=1)
            + sizes
            - 1
        )
        order = np.argsort(
            step.astype(np.min_scalar_type(step.max(initial=0))), kind="stable"
        )
        starts, self._piece = starts[order], piece[order]
        self._word = byte_to_word[starts]
        self._start = starts + self._word
        self._end = self._start + sizes[order]
        step_sizes = np.bincount(step)
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(sizes_to_offsets(step_sizes[step_sizes > 0]))
        ]
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))
        self._n_nodes = len(data) + len(words)
        self._n_pieces = trie.n_pieces

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each model, marginalised over segmentations.

        `log_probs` has one row per piece and one column per model.
        """
        return self._sweep(log_probs, self._first, self._start, self._end, self._steps)[
            self._last
        ]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece in these words under a single model."""
        log_alpha = self._sweep(
            log_probs, self._first, self._start, self._end, self._steps
        )
        log_beta = self._sweep(
            log_probs, self._last, self._end, self._start, self._steps[::-1]
        )
        log_joint = (
            log_alpha[self._start] + log_probs[self._piece] + log_beta[self._end]
        )
        posteriors = np.exp(log_joint - log_alpha[self._last][self._word])
        return np.bincount(
            self._piece, posteriors * word_counts[self._word], self._n_pieces
        )

    def _sweep(self, log_probs, origins, sources, targets, steps) -> np.ndarray:
        """Return the log of the total probability of all paths from `origins` to each node."""
        total = np.full((self._n_nodes, *log_probs.shape[1:]), -np.inf)
        total[origins] = 0
        for edges in steps:
            incoming = total.take(sources[edges], 0) + log_probs.take(
                self._piece[edges], 0
            )
            total[targets[edges]] = np.logaddexp(
                total.take(targets[edges], 0), incoming
            )
        return total


class ChunkedLattice:
    """Computes the same likelihoods and expected counts as `Lattice` for words of any length.

    A long word would need a large lattice and a step per byte, so it is split into chunks. Every
    segmentation crosses a boundary in exactly one way: through a piece that spans it, or with no
    piece (`NO_PIECE`). The chunk between two such crossings is segmented independently, like a
    short word. Chunks are scored in shared lattices, and a second forward pass over the crossings
    combines them into the exact result.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        self._trie = trie
        chunk_size = max(STRETCH_BYTES, 2 * trie.longest)
        words = words.cast(pa.large_binary())
        self._is_short = byte_lengths(words) <= 2 * chunk_size
        short_words = words.filter(self._is_short)
        chunk_to_id = {}

        def build_transitions(word: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
            """Return one transition per pair of adjacent boundaries.

            Each holds the chunk id for every pair of crossings and the later boundary's piece ids.
            """
            transitions = []
            for (_, ends, _), (starts, _, pieces) in pairwise(
                _find_boundary_pieces(trie, word, chunk_size)
            ):
                chunks = [word[end:start] for end in ends for start in starts]
                chunk_ids = [
                    chunk_to_id.setdefault(chunk, len(chunk_to_id)) for chunk in chunks
                ]
                transitions.append(
                    (
                        len(short_words)
                        + np.reshape(chunk_ids, (len(ends), len(starts))),
                        pieces,
                    )
                )
            return transitions

        self._long = {
            n: build_transitions(words[n].as_py())
            for n in np.flatnonzero(~self._is_short)
        }
        self._parts = pa.concat_arrays(
            [short_words, pa.array(list(chunk_to_id), short_words.type)]
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        part_scores = self._part_likelihoods(log_probs)
        result = np.empty((len(self._is_short), log_probs.shape[1]))
        result[self._is_short] = part_scores[: self._is_short.sum()]
        for word_idx, transitions in self._long.items():
            result[word_idx] = _forward_pass(
                [_transition_log_probs(t, part_scores, log_probs) for t in transitions]
            )[-1]
        return result

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros(len(log_probs))
        part_counts = np.zeros(len(self._parts))
        n_short = self._is_short.sum()
        log_probs_2d = log_probs[:, None]
        part_counts[:n_short] = word_counts[self._is_short]
        part_scores = self._part_likelihoods(log_probs_2d, first=n_short)
        for word_idx, transitions in self._long.items():
            steps = [
                _transition_log_probs(t, part_scores, log_probs_2d) for t in transitions
            ]
            log_alphas = _forward_pass(steps)
            log_betas = _forward_pass(
                [step.swapaxes(0, 1) for step in reversed(steps)]
            )[::-1]
            for (chunk_ids, pieces), step, log_alpha, log_beta in zip(
                transitions, steps, log_alphas, log_betas[1:]
            ):
                expected = word_counts[word_idx] * np.exp(
                    log_alpha[:, None] + step + log_beta - log_alphas[-1]
                )
                np.add.at(part_counts, chunk_ids, expected[..., 0])
                np.add.at(
                    counts, pieces, expected.sum(axis=(0, 2)) * (pieces != NO_PIECE)
                )
        for part_slice, lattice in self._lattices():
            counts += lattice.expected_counts(log_probs, part_counts[part_slice])
        return counts

    def _part_likelihoods(self, log_probs: np.ndarray, first: int = 0) -> np.ndarray:
        result = np.zeros((len(self._parts), log_probs.shape[1]))
        for part_slice, lattice in self._lattices(first):
            for model_slice in runs(np.ones(log_probs.shape[1]), MODELS_AT_ONCE):
                result[first:][part_slice, model_slice] = lattice.log_likelihoods(
                    log_probs[:, model_slice].copy()
                )
        return result

    def _lattices(self, first: int = 0) -> Iterator[tuple[slice, Lattice]]:
        parts = self._parts[first:]
        for part_slice in runs(byte_lengths(parts), LATTICE_BYTES):
            yield part_slice, Lattice(self._trie, parts[part_slice])


def _find_boundary_pieces(
    trie: PieceTrie, word: bytes, chunk_size: int
) -> list[np.ndarray]:
    """Return rows of starts, ends and piece ids for each boundary, including both word ends."""
    inner_boundaries = np.arange(chunk_size, len(word) - trie.longest, chunk_size)
    candidate_starts = (inner_boundaries[:, None] - np.arange(1, trie.longest)).ravel()
    word_end = np.broadcast_to(len(word), len(word))
    starts, sizes, pieces = trie.pieces_in(
        np.frombuffer(word, np.uint8), candidate_starts, word_end
    )
    boundaries = np.array([0, *inner_boundaries, len(word)])
    next_boundary = starts // chunk_size + 1
    spanning = np.stack([next_boundary, starts, starts + sizes, pieces])[
        :, starts + sizes > boundaries[next_boundary]
    ]
    crossings = np.hstack(
        [
            (
                np.arange(len(boundaries)),
                boundaries,
                boundaries,
                np.full(len(boundaries), NO_PIECE),
            ),
            spanning,
        ]
    )
    return np.hsplit(
        crossings[1:, np.argsort(crossings[0])],
        np.cumsum(np.bincount(crossings[0]))[:-1],
    )


def _transition_log_probs(
    transition: tuple, part_scores: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return per-model log probabilities between crossings, including the later one's piece."""
    chunk_ids, pieces = transition
    return part_scores[chunk_ids] + np.where(
        pieces[:, None] == NO_PIECE, 0, log_probs[pieces]
    )


def _forward_pass(steps: list[np.ndarray]) -> list[np.ndarray]:
    """Return the forward log probability of all paths up to and including each crossing."""
    log_alphas = [np.zeros((1, 1))]
    for step in steps:
        log_alphas.append(np.logaddexp.reduce(log_alphas[-1][:, None] + step, axis=0))
    return log_alphas
