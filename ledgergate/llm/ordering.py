"""Prefix sums over large groups in pseudo-random order, with each group spread across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from ledgergate.llm.columns import private
from ledgergate.operators.skew import get_split_count
from ledgergate.sources.scratch import ScratchTable


def uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed number in the open range (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    amount: Column,
    group: Sequence[str],
    draw: Column,
    stretches: Column,
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Add the sum of `amount` over the group's preceding rows, ordered by `draw`, then `ties`.

    `draw` is uniformly distributed, so dividing its range into `stretches` equal-width splits
    partitions a group evenly without sampling. Each split is a separate window partition, offset
    by the subtotals of the preceding splits. The result does not depend on the number of splits,
    which must be constant within a group. `df` is read twice but shuffled once, and the columns
    in `group` must not be null.
    """
    split_col = private("stretch")
    subtotal_col = private("subtotal")
    offset_col = private("earlier")
    df = df.withColumn(split_col, floor(draw * stretches))
    preceding_rows = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(*group).orderBy(split_col).rowsBetween(*preceding_rows)
    )
    offsets_df = (
        df.groupBy(*group, split_col)
        .agg(F.sum(amount).alias(subtotal_col))
        .select(
            *group,
            split_col,
            coalesce(F.sum(subtotal_col).over(group_window), lit(0)).alias(offset_col)
        )
    )
    split_window = (
        Window.partitionBy(*group, split_col)
        .orderBy(draw, *ties)
        .rowsBetween(*preceding_rows)
    )
    prefix_sum = col(offset_col) + coalesce(F.sum(amount).over(split_window), lit(0))
    joined_df = df.join(offsets_df, [*group, split_col])
    return joined_df.withColumn(output_column, prefix_sum).drop(split_col, offset_col)


def with_duplicate_index(
    df: DataFrame, output_column: str, content_column: str, row_id_column: str
) -> DataFrame:
    """Add a zero-based index that distinguishes rows with the same `content_column` value.

    `row_id_column` must be unique and materialized, so that it is stable across reads. Only these
    two columns are shuffled to compute the index, and duplicates of one value are spread across
    many tasks.
    """
    indexed_df = with_exclusive_prefix_sum(
        df.select(content_column, row_id_column),
        output_column,
        amount=lit(1),
        group=[content_column],
        draw=uniform(col(row_id_column)),
        stretches=lit(get_split_count(df)),
        ties=[col(row_id_column)],
    )
    duplicates = ScratchTable(
        indexed_df.where(col(output_column) > 0).select(row_id_column, output_column),
        total=count("*"),
    )
    default_index = lit(0).cast("long")
    if not duplicates.measured["total"]:
        return df.withColumn(output_column, default_index)
    return df.join(duplicates.rows, row_id_column, "left").withColumn(
        output_column, coalesce(output_column, default_index)
    )
