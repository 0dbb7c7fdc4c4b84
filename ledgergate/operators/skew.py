"""Skew-resistant per-key operations.

Hot keys are normal in this data: a busy account, a placeholder ID, or one row sent a billion
times. A plain window or join would send all rows of such a key to a single task.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    grouping_id,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgergate.session import get_shuffle_partitions
from ledgergate.sources.scratch import ScratchTable

SPLITS_PER_TASK = 8
MAX_SPLITS = 16_384
SAMPLES_PER_SPLIT = 16
MIN_HOT_KEY_ROWS = 64
SAMPLES_PER_TASK = 1024
WEIGHT_COLUMN = "_weight"
SALT_COLUMN = "_lane"
FINAL_ROUND_SALT = -1
# A cheaper DataFrame with the same skew to sample, or a precomputed `detect_hot_keys` result.
SkewHint = DataFrame | Mapping[int, int]


def get_split_count(df: DataFrame) -> int:
    """Return the number of equal splits that makes each one a fraction of a task's work."""
    return min(SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SPLITS)


def hot_keys_aggregate(
    key_hash: Column, size: Column, total: int, num_splits: int
) -> Column:
    """Build an aggregate that collects the keys larger than one split, given one row per key.

    The sizes sum to `total`, so the result has at most `num_splits` (hash, split count) pairs.
    """
    rows_per_split = max(ceil(total / num_splits), MIN_HOT_KEY_ROWS)
    return collect_list(
        when(size > rows_per_split, array(key_hash, F.ceil(size / rows_per_split)))
    )


def materialize_with_hot_keys(
    aggregated_df: DataFrame, key: str, size: str, total: int
) -> tuple[DataFrame, dict[int, int]]:
    """Materialize an aggregation by `key` and derive its hot keys from `size`, without sampling."""
    hot_keys_expr = hot_keys_aggregate(
        xxhash64(key), col(size), total, get_split_count(aggregated_df)
    )
    scratch_table = ScratchTable(aggregated_df, hot=hot_keys_expr)
    return scratch_table.rows, dict(scratch_table.measured["hot"])


def weighted_sample(df: DataFrame) -> DataFrame:
    """Sample in one pass, without a count. The sample affects only partitioning, never results.

    Each task keeps its first rows and samples later ones with decreasing probability.
    WEIGHT_COLUMN holds the number of rows each sampled row represents, so summed weights
    estimate row counts.
    """
    index_in_partition = monotonically_increasing_id() % 2**33
    weighted_df = df.withColumn(
        WEIGHT_COLUMN, greatest(index_in_partition / SAMPLES_PER_TASK, lit(1.0))
    )
    return weighted_df.where(rand(0) * col(WEIGHT_COLUMN) < 1)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, nulls first. Each task shuffles only one row per key."""
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Each task shuffles only one row per key."""
    return _extreme_per_key(df, keys, order_by, F.max)


def _extreme_per_key(df, keys, order_by, agg_func) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_row")
    )
    return aggregated_df.select(*keys, "_row.*").select(*df.columns)


def flag_first_per_key(
    df: DataFrame,
    keys: Sequence[Column],
    order_by: Sequence[Column],
    flag_column: str,
    competes: Column | None = None,
    like: SkewHint | None = None,
) -> DataFrame:
    """Keep all rows and add `flag_column`, true only on the first row per key, nulls first.

    Regular keys are shuffled once. Hot keys are ranked in two stages: first within each salt
    bucket, then across the first rows of those buckets. Keys for which `competes` is false are
    only salted and never flagged. Rows that tie on `order_by` must be interchangeable, because
    a retried task could pick a different one.
    """
    competes = lit(True) if competes is None else competes
    salt = col(SALT_COLUMN)
    initial_salt = _lane(order_by, get_split_count(df))
    is_first = (
        row_number().over(Window.partitionBy(*keys, salt).orderBy(*order_by)) == 1
    )

    def add_flag(
        input_df: DataFrame, is_candidate: Column, fallback_salt: Column
    ) -> DataFrame:
        salted_df = input_df.withColumn(
            SALT_COLUMN, when(is_candidate, FINAL_ROUND_SALT).otherwise(fallback_salt)
        )
        return salted_df.withColumn(
            flag_column, (salt == FINAL_ROUND_SALT) & is_first
        ).drop(SALT_COLUMN)

    like = df if like is None else like
    hot_hashes = (
        like
        if isinstance(like, Mapping)
        else detect_hot_keys(like, keys, among=competes)
    )
    if not hot_hashes:
        return add_flag(df, competes, initial_salt)
    is_hot = xxhash64(*keys).isin(list(hot_hashes))
    hot_df = df.where(is_hot).withColumn(SALT_COLUMN, initial_salt)
    return add_flag(df.where(~is_hot), competes, initial_salt).union(
        add_flag(hot_df, competes & is_first, salt)
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed `df` to a `lookup_df` of any size with unique join keys.

    Hot keys are salted by `spread_by`, and only their lookup rows are replicated for each salt
    value. Spark still broadcasts a lookup table that is under the broadcast threshold. `like` is
    a cheaper DataFrame with the same skew, used to detect the hot keys.
    """
    hot_key_splits = detect_hot_keys(df if like is None else like, keys)
    return salted_join(df, lookup_df, keys, spread_by, hot_key_splits, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    hot_key_splits: Mapping[int, int],
    how: str = "left",
) -> DataFrame:
    """Join like `skew_join`, given a mapping from each hot key's xxhash64 to its split count."""
    if not hot_key_splits:
        return df.join(lookup_df, list(keys), how)
    is_hot = xxhash64(*keys).isin(list(hot_key_splits))
    num_salts = max(hot_key_splits.values())
    salted_df = df.withColumn(
        SALT_COLUMN, when(is_hot, _lane(spread_by, num_salts)).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), max_salt))
    )
    return salted_df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def _lane(spread_by: Sequence[Column | str], num_salts: int) -> Column:
    """Compute a salt. The partition ID spreads identical rows and is stable across task retries."""
    return pmod(F.hash(*spread_by, spark_partition_id()), lit(num_salts))


def detect_hot_keys(
    df: DataFrame, keys: Sequence[Column | str], among: Column | None = None
) -> dict[int, int]:
    """Map the hash of each key that fills at least one split to its estimated split count.

    There cannot be more hot keys than splits. One pass computes both their weights and the total.
    """
    is_eligible = lit(True) if among is None else among
    num_splits = get_split_count(df)
    sample_df = weighted_sample(
        df.select(xxhash64(*keys).alias("key_hash"), is_eligible.alias("eligible"))
    )
    is_total = grouping_id() == 1
    weights_df = sample_df.rollup("key_hash").agg(
        F.sum(WEIGHT_COLUMN).alias("weight"),
        is_total.alias("is_total"),
        (count_if("eligible") >= SAMPLES_PER_SPLIT).alias("is_frequent"),
    )
    candidates_df = weights_df.where("is_total or is_frequent")
    top_rows = candidates_df.orderBy(desc("is_total"), desc("weight")).take(
        num_splits + 1
    )
    split_counts = {
        row.key_hash: row.weight * num_splits / top_rows[0].weight
        for row in top_rows[1:]
    }
    return {
        key_hash: ceil(count) for key_hash, count in split_counts.items() if count >= 1
    }
