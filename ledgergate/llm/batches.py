"""Helpers for converting between Arrow batches and NumPy arrays within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        max_end = limit + (ends[start - 1] if start else 0)
        stop = max(int(np.searchsorted(ends, max_end, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 boundary offsets of `texts`, which must have no nulls."""
    offsets = sizes_to_offsets(byte_lengths(texts))
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    start = np.frombuffer(offsets_buffer, np.int64)[binary.offset]
    return np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]], offsets


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
