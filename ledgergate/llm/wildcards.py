"""A bit-parallel automaton that matches many glob patterns at once.

Implements Shift-And (Baeza-Yates and Gonnet 1992) with wildcards. All patterns are packed into
one bit vector, with a start bit per pattern and one bit per byte to match. A set bit means the
pattern has matched up to that position. Each input byte shifts the vector by one and keeps the
states that the byte can transition into, plus those with a wildcard self-loop.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from ledgergate.llm.batches import byte_lengths, flatten_bytes, runs

WORD_BITS = 64
# Caps an automaton's two mask tables at 2 MiB each. Larger pattern sets use multiple automata.
MAX_STATES = 2**16
WORDS_PER_BATCH = 2**15
ALL_BYTES = np.arange(256)
IS_UTF8_CONTINUATION = (ALL_BYTES & 0xC0) == 0x80


def first_match(patterns: pa.Array, texts: pa.Array, separator: str) -> np.ndarray:
    """Apply `GlobAutomaton.first_match` to any number of patterns, one automaton at a time."""
    match_indices = np.full(len(texts), -1)
    for batch in runs(byte_lengths(patterns) + 1, MAX_STATES):
        automaton = GlobAutomaton(patterns[batch].to_pylist(), separator)
        unmatched = np.flatnonzero(match_indices < 0)
        batch_matches = automaton.first_match(texts.take(unmatched))
        match_indices[unmatched] = np.where(
            batch_matches < 0, -1, batch_matches + batch.start
        )
    return match_indices


class GlobAutomaton:
    """`*` matches any character sequence and `?` any one character; neither matches `separator`."""

    def __init__(self, patterns: Sequence[str], separator: str):
        # The leading space is a placeholder for each pattern's start state, which no byte enters.
        data, offsets = flatten_bytes(
            pa.array([f" {pattern}" for pattern in patterns], pa.string())
        )
        is_star = data == ord("*")
        is_question_mark = data == ord("?")
        is_literal = ~is_star & ~is_question_mark
        state = np.cumsum(~is_star) - 1
        is_literal[offsets[:-1]] = False
        num_words = len(data) // WORD_BITS + 1
        last_positions = offsets[1:] - 1
        word = state // WORD_BITS
        bit = np.uint64(1) << (state % WORD_BITS).astype(np.uint64)

        def build_mask(positions: np.ndarray) -> np.ndarray:
            words = np.zeros(num_words, np.uint64)
            np.bitwise_or.at(words, word[positions], bit[positions])
            return words

        is_non_separator = (ALL_BYTES != ord(separator))[:, None]
        is_continuation = IS_UTF8_CONTINUATION[:, None]
        self._start = build_mask(offsets[:-1])
        self._accept = build_mask(last_positions)
        self._stay = is_non_separator * build_mask(
            is_star
        ) | is_continuation * build_mask(is_question_mark)
        self._enter = (is_non_separator & ~is_continuation) * build_mask(
            is_question_mark
        )
        np.bitwise_or.at(
            self._enter, (data[is_literal], word[is_literal]), bit[is_literal]
        )
        self._pattern_at = np.full(num_words * WORD_BITS, -1)
        self._pattern_at[state[last_positions]] = np.arange(len(patterns))

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1 if none does."""
        data, offsets = flatten_bytes(texts)
        lengths = byte_lengths(texts)
        longest_first = np.argsort(-lengths)
        match_indices = np.full(len(texts), -1)
        for batch in runs(np.full(len(texts), len(self._start)), WORDS_PER_BATCH):
            text_indices = longest_first[batch]
            final_states = self._run(data, offsets[text_indices], lengths[text_indices])
            match_indices[text_indices] = self._lowest_accepted(final_states)
        return match_indices

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Advance all texts in lockstep. They are sorted longest first, so active ones form a prefix."""
        states = np.tile(self._start, (len(starts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            current = states[:num_active]
            byte = data[starts[:num_active] + position]
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> (WORD_BITS - 1)
            states[:num_active] = (shifted & self._enter[byte]) | (
                current & self._stay[byte]
            )
        return states

    def _lowest_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        word = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word]
        trailing_zeros = np.bitwise_count(~bits & (bits - 1)) % WORD_BITS
        return np.where(
            bits != 0, self._pattern_at[word * WORD_BITS + trailing_zeros], -1
        )
