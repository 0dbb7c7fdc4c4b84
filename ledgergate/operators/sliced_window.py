"""Skew-resistant ordered window functions.

Keys too large for one task are detected by sampling and range-partitioned into slices of
consecutive rows. Each slice is its own window partition. Cross-slice state, such as the sum of
preceding slices, comes from one summary row per slice. Rows are shuffled once, and results are
exact regardless of where the slice boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    floor,
    from_json,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    rand,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgergate.functions.times import WIRE_FORMAT
from ledgergate.operators.skew import (
    SAMPLES_PER_SPLIT,
    WEIGHT_COLUMN,
    get_split_count,
    weighted_sample,
)

SLICE_COLUMN = "_slice"
START = Window.unboundedPreceding
END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be evaluated per slice and then combined."""

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Return the running sum per key, including the current row. `value` must not be null."""
    return WindowMeasure(
        lambda window: F.sum(value).over(window.rowsBetween(START, 0)),
        lambda _: F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(START, -1)
        ),
        lambda local_sum, preceding_sum: local_sum + coalesce(preceding_sum, lit(0)),
    )


def position() -> WindowMeasure:
    """Return the 1-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: Column) -> WindowMeasure:
    """Return the running maximum per key, including the current row."""
    return WindowMeasure(
        lambda window: F.max(value).over(window.rowsBetween(START, 0)),
        lambda _: F.max(value),
        lambda summary, slice_window: F.max(summary).over(
            slice_window.rowsBetween(START, -1)
        ),
        greatest,
    )


def aggregate_over_key(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowMeasure:
    """Apply `F.sum`, `F.min` or `F.max` over all rows of each key."""
    return WindowMeasure(
        lambda window: agg_func(value).over(window.rowsBetween(START, END)),
        lambda _: agg_func(value),
        lambda summary, slice_window: agg_func(summary).over(
            slice_window.rowsBetween(START, END)
        ),
        lambda slice_value, key_value: coalesce(key_value, slice_value),
    )


def key_row_count() -> WindowMeasure:
    return aggregate_over_key(F.sum, lit(1))


def previous(*columns: str) -> WindowMeasure:
    """Return the previous row's `columns` as a struct, or null on the key's first row."""
    return _adjacent_row(struct(*columns), lag, max_by)


def lead_row(*columns: str) -> WindowMeasure:
    """Return the next row's `columns` as a struct, or null on the key's last row."""
    return _adjacent_row(struct(*columns), lead, min_by)


def _adjacent_row(row: Column, offset_func, boundary_agg) -> WindowMeasure:
    return WindowMeasure(
        lambda window: offset_func(row).over(window),
        lambda order: boundary_agg(row, order),
        lambda summary, slice_window: offset_func(summary).over(slice_window),
        coalesce,
    )


class SlicedWindow:
    """A window partitioned by `keys` and sorted by `order`, ascending with nulls first.

    `order` must be unique within each key. `like` is only sampled: pass the cheapest DataFrame
    that has these columns and roughly the same skew as the input to `measure`. `min_slice_rows`
    is the approximate minimum slice size; it affects the query plan but not the results.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_slice_rows: int = SAMPLES_PER_SPLIT,
    ):
        self._keys, self._order = list(keys), list(order)
        key_hash = xxhash64(*keys)
        self._place = struct(key_hash.alias("key_hash"), *order)
        sort_keys_df = like.select(self._place.alias("place"))
        boundaries = _sample_slice_boundaries(sort_keys_df, min_slice_rows)
        self._is_cut = (
            key_hash.isin(list({row.key_hash for row in boundaries}))
            if boundaries
            else None
        )
        self._cut_count = len(boundaries)
        boundaries_json = lit("[" + ",".join(row.text for row in boundaries) + "]")
        self._cuts = sort_array(
            from_json(boundaries_json, ArrayType(sort_keys_df.schema["place"].dataType))
        )

    def measure(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. Consecutive calls reuse the same shuffle."""
        if self._is_cut is None:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: m.within_slice(window) for name, m in measures.items()}
            )

        if SLICE_COLUMN not in df.columns:
            df = df.withColumn(
                SLICE_COLUMN, when(self._is_cut, self._cuts_before()).otherwise(0)
            )
        window = Window.partitionBy(*self._keys, SLICE_COLUMN).orderBy(*self._order)
        within_df = df.withColumns(
            {name: m.within_slice(window) for name, m in measures.items()}
        )
        # Safe to broadcast: one row per slice of a hot key, so at most 2 * MAX_SPLITS rows.
        across_df = broadcast(self._across_slices(df, measures))
        same_slice = struct(*self._keys, SLICE_COLUMN) == col("_across.slice")
        combined = {
            name: m.combine(col(name), col("_across")[name])
            for name, m in measures.items()
        }
        return (
            within_df.join(across_df, same_slice, "left")
            .withColumns(combined)
            .drop("_across")
        )

    def _across_slices(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        order = struct(*self._order)
        summaries_df = (
            df.where(self._is_cut)
            .groupBy(*self._keys, SLICE_COLUMN)
            .agg(*[m.summary(order).alias(name) for name, m in measures.items()])
        )
        slice_window = Window.partitionBy(*self._keys).orderBy(SLICE_COLUMN)
        across_columns = [
            m.across_slices(col(name), slice_window).alias(name)
            for name, m in measures.items()
        ]
        slice_key = struct(*self._keys, SLICE_COLUMN).alias("slice")
        return summaries_df.select(struct(slice_key, *across_columns).alias("_across"))

    def _cuts_before(self) -> Column:
        """Count the slice boundaries that precede the row, using binary search."""

        def advance(index: Column, step: Column) -> Column:
            boundary = try_element_at(self._cuts, index + step)
            return when(boundary < self._place, index + step).otherwise(index)

        steps = [lit(1 << bit) for bit in reversed(range(self._cut_count.bit_length()))]
        return aggregate(array(*steps), lit(0), advance)


def _sample_slice_boundaries(sort_keys_df: DataFrame, min_rows: int) -> list:
    """Sample one boundary, as JSON, per split's worth of a key's rows. Small keys have none.

    The input is scanned once. The sample is used to estimate the row count and is then
    downsampled to a bounded size.
    """
    sample_df = weighted_sample(sort_keys_df).persist()
    num_splits = get_split_count(sort_keys_df)
    weight = col(WEIGHT_COLUMN)
    try:
        total_rows = sample_df.agg(F.sum(weight)).first()[0] or 0
        if total_rows < min_rows:
            return []
        rows_per_split = max(total_rows / num_splits, min_rows)
        min_weight = rows_per_split / SAMPLES_PER_SPLIT
        running_window = (
            Window.partitionBy("place.key_hash").orderBy("place").rowsBetween(START, 0)
        )
        cumulative_splits = col("filled")
        boundary_json = to_json("place", {"timestampFormat": WIRE_FORMAT})
        return (
            sample_df.where(rand(1) * min_weight < weight)
            .withColumn(
                WEIGHT_COLUMN, greatest(weight, lit(min_weight)) / rows_per_split
            )
            .withColumn("filled", F.sum(weight).over(running_window))
            .where(floor(cumulative_splits) > floor(cumulative_splits - weight))
            .select("place.key_hash", boundary_json.alias("text"))
            .orderBy(cumulative_splits.desc())
            .take(num_splits)
        )
    finally:
        sample_df.unpersist()
