"""Detect and collapse periodic runs (repetition loops) of words in degenerate text.

Each text is compressed into a Re-Pair grammar. Every run crosses the boundary of the lowest
derivation tree node that fully contains it. The runs crossing each rule's boundary are therefore
computed once, copied to every occurrence of the rule, and merged into maximal runs. Repeating a
phrase a thousand times adds only about ten rules. Texts are independent, so no shuffle is needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, arrow_udf, struct, transform

from ledgergate.llm import batches
from ledgergate.llm.columns import to_valid_utf8, with_struct_fields
from ledgergate.llm.grammar import Grammar

FINDINGS = (
    "n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, collapsed_text string"
)
WHITE_SPACE = b" \t\n\v\f\r"
# Chunk size limits. Neither affects the result, and a text is never split across chunks.
BYTES_AT_ONCE, PERIODS_AT_ONCE = 2**19, 2**20


class Runs(NamedTuple):
    """Periodic runs as word index ranges, from `start` (inclusive) to `end` (exclusive)."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, indices: np.ndarray) -> "Runs":
        return Runs(*(values[indices] for values in self))


def find_periodic_runs(
    docs: DataFrame, min_length: int = 12, text: str = "text", keep_layout: bool = False
) -> DataFrame:
    """Add the `n_words`, `runs`, `n_dropped` and `collapsed_text` columns for each text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a `start`,
    a `length` and its smallest `period`. It spans at least `min_length` words and two periods, and
    cannot be extended in either direction. Runs may overlap or nest; all are returned, sorted by
    start and then period. Collapsing drops every word that falls after the first period of any
    run, and joins the rest with single spaces. With `keep_layout`, only the dropped words and the
    whitespace before them are removed. Lines and indentation are preserved, and a text without
    runs is unchanged.

    A null text is treated as empty, and an empty or blank text has no words and no runs. Texts of
    any length are searched in full, for periods of any size, using about 250 bytes of memory per
    word. All rows are kept, including duplicates, and an empty input produces an empty result.
    Existing columns with the four output names are replaced; other columns pass through.
    """
    if min_length < 2:
        raise ValueError("a run is at least two words long")

    @arrow_udf(FINDINGS)
    def detect_runs(texts: pa.Array) -> pa.Array:
        chunks = batches.runs(batches.byte_lengths(texts), BYTES_AT_ONCE)
        results = [
            _analyze_texts(texts[chunk], min_length, keep_layout) for chunk in chunks
        ]
        return pa.concat_arrays(results)

    return with_struct_fields(docs, detect_runs(to_valid_utf8(text)))


def longest_run(runs: Column | str) -> Column:
    """Return the longest run, or null if none. Ties go to the smallest start, then period."""
    keyed_runs = transform(runs, lambda run: struct(-run["length"], run.alias("run")))
    return array_min(keyed_runs)["run"]


def find_maximal_runs(
    words: np.ndarray, text_offsets: np.ndarray, min_length: int
) -> Runs:
    """Return the maximal runs of concatenated texts with disjoint word ids, by start, then period."""
    grammar = Grammar.build(words, text_offsets)
    rules, *relative_runs = np.hstack(
        [np.empty((4, 0), int), *_find_crossing_runs(grammar, words, min_length)]
    )
    occurrences = Runs(*np.repeat(relative_runs, grammar.uses[rules], axis=1))
    boundaries = grammar.all_boundaries(rules)
    merged = _merge_overlapping_runs(
        Runs(
            boundaries + occurrences.start,
            boundaries + occurrences.end,
            occurrences.period,
        ),
        len(words),
    )
    return merged.take(np.lexsort((merged.period, merged.start)))


def _find_crossing_runs(
    grammar: Grammar, words: np.ndarray, min_length: int
) -> Iterator[np.ndarray]:
    """Yield (rule, start, end, period) for runs crossing each rule's boundary, relative to it.

    Such a run has a full period on one side, so the word just across the boundary recurs there.
    Only these recurrences are tested as candidate periods. Runs are clipped to the rule's span.
    """
    rules = np.flatnonzero(grammar.left_words + grammar.right_words >= min_length)
    boundary = grammar.first_boundaries()[rules]
    low = boundary - grammar.left_words[rules]
    high = boundary + grammar.right_words[rules]
    max_period = (high - low) // 2
    lce = LongestCommonExtension(words)
    inverted_index = np.sort(words * len(words) + np.arange(len(words)))
    for anchor, search_start, search_end in (
        (boundary, np.maximum(low, boundary - max_period), boundary),
        (boundary - 1, boundary, np.minimum(high, boundary + max_period)),
    ):
        begins, ends = (
            inverted_index.searchsorted(words[anchor] * len(words) + pos)
            for pos in (search_start, search_end)
        )
        counts = ends - begins
        for chunk in batches.runs(counts, PERIODS_AT_ONCE):
            rule_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            recurrence = inverted_index[
                batches.concat_ranges(begins[chunk], counts[chunk])
            ] % len(words)
            left = np.minimum(recurrence, anchor[rule_idx])
            right = np.maximum(recurrence, anchor[rule_idx])
            start = (
                left
                - lce.backward(left, right, left - low[rule_idx])
                - boundary[rule_idx]
            )
            end = (
                right
                + lce.forward(left, right, high[rule_idx] - right)
                - boundary[rule_idx]
            )
            candidates = np.stack([rules[rule_idx], start, end, right - left])
            yield _keep_min_period(
                candidates[:, end - start >= np.maximum(2 * (right - left), min_length)]
            )


class LongestCommonExtension:
    """Answer exact longest common extension (LCE) queries over words in logarithmic time.

    Uses prefix doubling: level k ranks every span of 2**k words, so that equal spans have equal
    ranks. A span that occurs only once gets a unique negative rank and is skipped at higher levels.
    """

    def __init__(self, words: np.ndarray):
        self.levels = [words.astype(np.int32)]
        positions = np.arange(len(words))
        while len(positions):
            prev_ranks = self.levels[-1]
            half = 1 << (len(self.levels) - 1)
            positions = positions[positions + half < len(words)]
            positions = positions[prev_ranks[positions + half] >= 0]
            keys = (
                prev_ranks[positions].astype(np.int64) << 32
                | prev_ranks[positions + half]
            )
            _, ranks, counts = np.unique(keys, return_inverse=True, return_counts=True)
            next_ranks = ~np.arange(len(words), dtype=np.int32)
            is_repeated = counts[ranks] > 1
            positions = positions[is_repeated]
            next_ranks[positions] = ranks[is_repeated]
            self.levels.append(next_ranks)

    def forward(
        self, one: np.ndarray, other: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the number of matching words starting at each pair of positions, up to `limit`."""
        return self._extend(one, other, limit, lambda matched, step: matched)

    def backward(
        self, one: np.ndarray, other: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the number of matching words just before each pair of positions, up to `limit`."""
        return self._extend(one, other, limit, lambda matched, step: -matched - step)

    def _extend(self, one, other, limit, offset_fn) -> np.ndarray:
        matched = np.zeros_like(one)
        for level, ranks in reversed(list(enumerate(self.levels))):
            step = 1 << level
            offset = offset_fn(matched, step)
            is_equal = ranks.take(one + offset, mode="clip") == ranks.take(
                other + offset, mode="clip"
            )
            matched += step * (is_equal & (matched + step <= limit))
        return matched


def _keep_min_period(candidates: np.ndarray) -> np.ndarray:
    """Deduplicate columns that differ only in the last row (the period), keeping the smallest."""
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    is_first = np.ones(candidates.shape[1], bool)
    is_first[1:] = (candidates[:-1, 1:] != candidates[:-1, :-1]).any(axis=0)
    return candidates[:, is_first]


def _merge_overlapping_runs(partial_runs: Runs, n_words: int) -> Runs:
    """Merge partial runs that have the same period and overlap by at least one period."""
    start, end, period = partial_runs.take(
        np.lexsort((partial_runs.start, partial_runs.period))
    )
    period_offset = period * (n_words + 1)
    max_end = np.maximum.accumulate(period_offset + end)
    group_starts = np.flatnonzero(
        period_offset + start + period > np.append(-1, max_end)[:-1]
    )
    runs = np.stack(
        [
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
            period[group_starts],
        ]
    )
    return Runs(*_keep_min_period(runs))


def _analyze_texts(
    texts: pa.Array, min_length: int, keep_layout: bool
) -> pa.StructArray:
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    words = word_lists.flatten().filter(is_word)
    text_indices = (
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy().astype(np.int64)
    )
    offsets = batches.sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    dictionary_codes = words.dictionary_encode().indices.to_numpy()
    _, word_ids = np.unique(text_indices << 32 | dictionary_codes, return_inverse=True)
    start, end, period = find_maximal_runs(word_ids, offsets, min_length)

    start_counts, end_counts = (
        np.bincount(bound, minlength=len(word_ids) + 1)
        for bound in (start + period, end)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_offsets = batches.sizes_to_offsets(keep_mask)[offsets]
    runs = pa.StructArray.from_arrays(
        [start - offsets[text_indices[start]], end - start, period],
        ["start", "length", "period"],
    )
    if keep_layout:
        collapsed = _filter_words_preserving_layout(texts, keep_mask)
    else:
        collapsed = pc.binary_join(
            _to_list_array(kept_offsets, words.filter(keep_mask)), " "
        )
    fields = {
        "n_words": np.diff(offsets),
        "runs": _to_list_array(np.searchsorted(start, offsets), runs),
        "n_dropped": np.diff(offsets - kept_offsets),
        "collapsed_text": collapsed,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _filter_words_preserving_layout(
    texts: pa.Array, keep_mask: np.ndarray
) -> pa.StringArray:
    """Remove the words not selected by `keep_mask`, along with the whitespace before each.

    A text's first word is always kept, which also preserves the previous text's trailing whitespace.
    """
    data, offsets = batches.flatten_bytes(texts)
    in_word = ~np.isin(data, list(WHITE_SPACE))
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    byte_mask = np.repeat(
        np.append(keep_mask, True), np.diff(word_ends, prepend=0, append=len(data))
    )
    new_offsets = batches.sizes_to_offsets(byte_mask)[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (new_offsets, data[byte_mask]))
    )


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
