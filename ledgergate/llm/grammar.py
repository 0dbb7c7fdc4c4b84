"""Vectorised Re-Pair grammar construction for a batch of word sequences.

Texts are concatenated into one array of word ids, and no id is shared between texts. Each gap
between adjacent words of a text is the split point of exactly one node in its derivation tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgergate.llm.batches import sizes_to_offsets, concat_ranges

# Breaks ties between pairs. Must be odd so that multiplication is a bijection on 32-bit integers.
HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class Grammar:
    """Binary rules, each with its left and right lengths in words and occurrence count (`uses`).

    `boundaries` holds the word offset where each occurrence's right child starts, grouped by rule.
    """

    left_words: np.ndarray
    right_words: np.ndarray
    uses: np.ndarray
    boundaries: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, text_offsets: np.ndarray) -> "Grammar":
        """Replace pairs until none repeats, then build a balanced tree over each reduced text."""
        parts = list(_replace_pairs(words))
        is_symbol_start = np.ones(len(words) + 1, bool)
        for part in parts:
            is_symbol_start[part.boundaries] = False
        parts.append(
            _build_balanced_rules(np.flatnonzero(is_symbol_start), text_offsets)
        )
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def first_boundaries(self) -> np.ndarray:
        """Return the boundary of one occurrence per rule, for looking up the rule's words."""
        return self.boundaries[sizes_to_offsets(self.uses)[:-1]]

    def all_boundaries(self, rules: np.ndarray) -> np.ndarray:
        """Return the boundaries of all occurrences of the given rules, grouped by rule."""
        return self.boundaries[
            concat_ranges(sizes_to_offsets(self.uses)[rules], self.uses[rules])
        ]


def _replace_pairs(words: np.ndarray) -> Iterator[Grammar]:
    """Yield the Re-Pair rules created in each iteration.

    Re-Pair repeatedly replaces the most frequent pair with a new symbol. A pair that never overlaps
    a more frequent one is unaffected by earlier replacements, so all such pairs are replaced in a
    single iteration. Gaps whose pair does not repeat are excluded from later iterations.
    """
    left_symbols = np.append(-1, words)
    right_symbols = np.append(words, -1)
    n_symbols = len(words)
    widths = np.ones(2 * n_symbols, np.int64)
    gaps = np.arange(1, len(words))
    while True:
        keys = left_symbols[gaps] << 32 | right_symbols[gaps]
        _, pairs, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[pairs] > 1
        gaps = gaps[is_repeated]
        pairs = pairs[is_repeated]
        replaced = _find_dominant_pairs(
            pairs, overlaps=gaps[:-1] + widths[right_symbols[gaps[:-1]]] == gaps[1:]
        )
        if not replaced.any():
            return
        order = np.argsort(pairs[replaced], kind="stable")
        _, first_idx, uses = np.unique(
            pairs[replaced][order], return_index=True, return_counts=True
        )
        boundaries = gaps[replaced][order]
        gaps = gaps[~replaced]
        left_widths = widths[left_symbols[boundaries]]
        right_widths = widths[right_symbols[boundaries]]
        new_symbols = n_symbols + np.repeat(np.arange(len(uses)), uses)
        right_symbols[boundaries - left_widths] = left_symbols[
            boundaries + right_widths
        ] = new_symbols
        widths[new_symbols] = left_widths + right_widths
        n_symbols += len(uses)
        yield Grammar(left_widths[first_idx], right_widths[first_idx], uses, boundaries)


def _find_dominant_pairs(pairs: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences of repeated pairs that no higher-priority pair overlaps.

    Only non-overlapping occurrences of a pair are counted, so `aaaa` contains `aa` twice.
    """
    indices = np.arange(len(pairs))
    continues_run = np.zeros(len(pairs), bool)
    continues_run[1:] = overlaps & (pairs[1:] == pairs[:-1])
    is_counted = (
        indices - np.maximum.accumulate(np.where(continues_run, 0, indices))
    ) % 2 == 0
    counts = np.bincount(pairs[is_counted])
    priority = counts[pairs] << 32 | pairs * HASH_MULTIPLIER & 0xFFFFFFFF
    is_skipped = counts < 2
    is_skipped[pairs[:-1][overlaps & (priority[:-1] < priority[1:])]] = True
    is_skipped[pairs[1:][overlaps & (priority[1:] < priority[:-1])]] = True
    return is_counted & ~is_skipped[pairs]


def _build_balanced_rules(
    symbol_starts: np.ndarray, text_offsets: np.ndarray
) -> Grammar:
    """Binarise each text's start rule into a balanced tree.

    The rule at the gap before symbol k spans up to `k & -k` symbols on each side.
    """
    symbol_offsets = np.searchsorted(symbol_starts, text_offsets)
    n_gaps = np.maximum(np.diff(symbol_offsets) - 1, 0)
    local_idx = concat_ranges(1, n_gaps)
    symbol_idx = concat_ranges(symbol_offsets[:-1] + 1, n_gaps)
    half_span = local_idx & -local_idx
    boundaries = symbol_starts[symbol_idx]
    ends = symbol_starts[
        np.minimum(symbol_idx + half_span, np.repeat(symbol_offsets[1:], n_gaps))
    ]
    left_widths = boundaries - symbol_starts[symbol_idx - half_span]
    return Grammar(left_widths, ends - boundaries, np.ones_like(boundaries), boundaries)
