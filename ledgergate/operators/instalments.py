"""Split a table into consecutive chunks for sequential processing."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size


def compute_chunk_boundaries(
    df: DataFrame, position: Column, num_chunks: int
) -> list[int]:
    """Return the integer `position` values that split `df` into `num_chunks` of similar size."""
    if num_chunks < 2:
        return []
    probabilities = [index / num_chunks for index in range(1, num_chunks)]
    boundaries = df.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.05 / num_chunks
    )
    return [int(boundary) for boundary in boundaries]


def instalments(
    df: DataFrame, column: str, boundaries: Sequence
) -> Iterator[DataFrame]:
    """Yield half-open ranges of `column`, split at `boundaries`. Nulls go in the first chunk."""
    position = col(column)
    for start, end in pairwise([None, *boundaries, None]):
        remaining_df = df if start is None else df.where(position >= start)
        yield (
            remaining_df
            if end is None
            else remaining_df.where(position.isNull() | (position < end))
        )


def chunk_index(position: Column, boundaries: Sequence[int]) -> Column:
    """Return the zero-based index of the chunk from `instalments` that contains `position`."""
    return size(F.filter(lit(list(boundaries)), lambda boundary: position >= boundary))
