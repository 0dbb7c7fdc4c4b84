"""Rendezvous hashing of record keys over weighted shards.

Each shard gets a score from a hash of the key, scaled by the shard's weight, and the record goes
to the highest-scoring shard (Thaler and Ravishankar 1998; weights as in Schindelhauer and
Schomaker 2005). Scores are independent across shards, so adding a shard or raising its weight
only moves records into it, and removing one only moves its own records. In both cases, no more
than that shard's share of the records moves.
"""

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    count,
    create_map,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
    zip_with,
)

from ledgergate.llm.columns import private
from ledgergate.llm.ordering import (
    with_exclusive_prefix_sum,
    uniform,
    with_duplicate_index,
)
from ledgergate.operators.skew import detect_hot_keys, salted_join
from ledgergate.session import get_shuffle_partitions
from ledgergate.sources.scratch import ScratchTable, materialize

ShardWeights = Mapping[int, float]
RANGES_PER_TASK = 4


def equal_weights(n_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: str | Column, weights: ShardWeights) -> Column:
    """Return the shard for a key.

    Keys are hashed as strings, so 7 maps to the same shard as an int, long or string. Null is a
    valid key. Shards receive keys in proportion to their weight, and none if the weight is 0.
    """
    if not all(0 <= weight < inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_text = (col(key) if isinstance(key, str) else key).cast("string")
    active_weights = {
        shard: float(weight) for shard, weight in weights.items() if weight
    }

    def score_shard(shard: Column, weight: Column) -> Column:
        return struct(log(uniform(key_text, shard)) / weight, shard.alias("shard"))

    scores = zip_with(
        lit(list(active_weights)), lit(list(active_weights.values())), score_shard
    )
    return array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, weights: ShardWeights, key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous 0-based shard index in pseudo-random order.

    The shard depends only on the key and the weights, not on other columns. Rows with equal keys,
    including null, share a shard and are spread across its slots by a salt derived from their
    content and, for identical rows, their duplicate index. Slot numbering therefore stays parallel
    even if one hot key fills a shard, and is deterministic across runs.
    Empty input gives empty output, and input columns named `shard` or `slot` are replaced.
    """
    shard_col = private("shard")
    slot_col = private("slot")
    salt_col = private("salt")
    key_text = col(key).cast("string")
    salted, hot_keys = _salt_hot_keys(df, salt_col, key_text)
    ranges_per_weight = (
        RANGES_PER_TASK
        * get_shuffle_partitions(df.sparkSession)
        / sum(weights.values())
    )
    shard_weight = create_map(*[lit(x) for entry in weights.items() for x in entry])[
        col(shard_col)
    ]
    numbered = with_exclusive_prefix_sum(
        salted.withColumn(shard_col, shard_for_key(key, weights)),
        slot_col,
        amount=lit(1),
        group=[shard_col],
        draw=uniform(lit("slot"), key_text, col(salt_col)),
        stretches=ceil(shard_weight * ranges_per_weight) + sum(hot_keys.values()),
        ties=[col(key), col(salt_col)],
    )
    assigned = numbered.withColumns({"shard": col(shard_col), "slot": col(slot_col)})
    return assigned.drop(shard_col, slot_col, salt_col)


def write_shards(
    df: DataFrame,
    path: str,
    weights: ShardWeights,
    key: str = "doc_id",
    mode: str = "error",
) -> DataFrame:
    """Write the output of `assign_shards` as Parquet partitioned by `shard`, and read it back."""
    assigned = assign_shards(df, weights, key)
    ordered = assigned.sortWithinPartitions("shard", "slot")
    ordered.write.mode(mode).partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(assigned.schema).parquet(path)


def find_moved_rows(
    df: DataFrame,
    old_weights: ShardWeights,
    new_weights: ShardWeights,
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows that change shard under the new weights, with `from_shard` and `to_shard`."""
    assignments = df.withColumns(
        {
            "from_shard": shard_for_key(key, old_weights),
            "to_shard": shard_for_key(key, new_weights),
        }
    )
    return assignments.where(col("from_shard") != col("to_shard"))


def _salt_hot_keys(
    df: DataFrame, salt_col: str, key: Column
) -> tuple[DataFrame, dict[int, int]]:
    """Return the rows with a salt column added, along with the detected hot keys.

    The salt distinguishes rows that share a key, and is null for unique keys.
    """
    key_hash_col, is_duplicate_col, row_id_col, duplicate_index_col = map(
        private, ("key", "repeats", "row", "copy")
    )
    unsalted = df.withColumn(salt_col, lit(None).cast("long"))
    key_flags = df.groupBy(xxhash64(key).alias(key_hash_col)).agg(
        (count("*") > 1).alias(is_duplicate_col)
    )
    duplicate_keys = ScratchTable(
        key_flags.where(col(is_duplicate_col)), keys=count("*")
    )
    if not duplicate_keys.measured["keys"]:
        return unsalted, {}
    hot_keys = detect_hot_keys(df, [xxhash64(key)])
    keyed = unsalted.withColumn(key_hash_col, xxhash64(key))
    flagged = salted_join(
        keyed, duplicate_keys.rows, [key_hash_col], [key_hash_col], hot_keys
    ).drop(key_hash_col)
    identity_cols = {
        salt_col: xxhash64(to_json(struct("*"))),
        row_id_col: monotonically_increasing_id(),
    }
    duplicates = materialize(
        flagged.where(col(is_duplicate_col))
        .drop(is_duplicate_col)
        .withColumns(identity_cols)
    )
    salted = with_duplicate_index(
        duplicates, duplicate_index_col, salt_col, row_id_col
    ).withColumn(salt_col, xxhash64(salt_col, duplicate_index_col))
    return (
        flagged.where(isnull(is_duplicate_col))
        .drop(is_duplicate_col)
        .union(salted.drop(row_id_col, duplicate_index_col)),
        hot_keys,
    )
