"""Reports on a topic's partition skew, message keys and producer retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    spark_partition_id,
    struct,
    to_date,
    unhex,
    when,
)

from ledgergate.functions.cleaning import trimmed
from ledgergate.functions.times import MICROS_PER_SECOND, floor_div, micros_between
from ledgergate.model import MESSAGE_POSITION_COLUMNS
from ledgergate.operators.decode import decode_text
from ledgergate.operators.skew import skew_join

# A frequent-items sketch of this size has an error below 0.1% of the total row count.
MAX_TRACKED_KEYS = 4096
# Per-task sketches are first merged into this many groups, so that no task reads them all.
MERGE_GROUPS = 256


def partition_skew(messages: DataFrame) -> DataFrame:
    """Report each partition's load relative to the mean, and its most frequent key."""
    key, count = col("msg_key"), col("messages")
    per_key = messages.groupBy("msg_partition", key).agg(
        F.count("*").alias("messages"), F.sum(length("msg_value")).alias("value_bytes")
    )
    most_frequent = F.min(when(key.isNotNull(), struct((-count).alias("rarity"), key)))
    partitions = per_key.groupBy("msg_partition").agg(
        F.sum(count).alias("messages"),
        coalesce(F.sum("value_bytes"), lit(0)).alias("value_bytes"),
        F.sum(when(key.isNull(), count).otherwise(0)).alias("null_keys"),
        F.count(key).alias("distinct_keys"),
        _as_text(most_frequent["msg_key"]).alias("top_key"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_key_messages"),
    )
    # The unpartitioned window is safe: it holds only one row per topic partition.
    load_ratio = count / avg(count).over(Window.partitionBy())
    columns = partitions.columns
    return partitions.select(*columns[:3], load_ratio.alias("load_ratio"), *columns[3:])


def find_misrouted_messages(messages: DataFrame) -> DataFrame:
    """Return messages that break per-account ordering: missing key, wrong key or wrong partition.

    A key's expected partition (`home_partition`) is the one that holds most of its messages.
    """
    key = col("msg_key")
    expected_partition = col("home_partition")
    top_partition = F.min(struct(-col("count"), "msg_partition"))["msg_partition"]
    partition_by_key = (
        messages.where(key.isNotNull())
        .groupBy(key, "msg_partition")
        .count()
        .groupBy(key)
        .agg(top_partition.alias("home_partition"))
    )
    expected_key = nullif(trimmed(col("account_id")), lit("")).cast("binary")
    is_key_missing = key.isNull() & expected_key.isNotNull()
    key_problem = when(is_key_missing, "no_key").when(key != expected_key, "wrong_key")
    checked = decode_text(messages).select(
        *MESSAGE_POSITION_COLUMNS, key, key_problem.alias("problem")
    )
    problem = coalesce(
        "problem", when(col("msg_partition") != expected_partition, "stray_partition")
    )
    return (
        skew_join(
            checked,
            partition_by_key,
            ["msg_key"],
            MESSAGE_POSITION_COLUMNS,
            like=messages,
        )
        .select(*MESSAGE_POSITION_COLUMNS, problem.alias("problem"), expected_partition)
        .dropna(subset=["problem"])
    )


def retries(messages: DataFrame) -> DataFrame:
    """Summarize retry counts and delays by the day each message was first sent.

    A retry has the same key and payload as an earlier message. Payloads are hashed before the
    shuffle, so only the key and a digest are shuffled.
    """
    copies = col("copies")
    first_sent = col("first")
    last_sent = col("last")
    return (
        messages.where(length("msg_value") > 0)
        .groupBy("msg_key", unhex(sha2("msg_value", 256)))
        .agg(
            F.count("*").alias("copies"),
            F.min("msg_timestamp").alias("first"),
            F.max("msg_timestamp").alias("last"),
        )
        .groupBy(to_date(first_sent).alias("sent_day"))
        .agg(
            F.count("*").alias("originals"),
            count_if(copies > 1).alias("retried"),
            F.sum(copies - 1).alias("retries"),
            F.max(copies).alias("most_copies"),
            F.max(
                floor_div(micros_between(first_sent, last_sent), MICROS_PER_SECOND)
            ).alias("longest_seconds"),
        )
    )


def estimate_heavy_keys(messages: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Estimate the keys with at least `min_share` of keyed messages, using a fixed-size sketch."""
    keys = messages.select(F.hex("msg_key").alias("key")).dropna()
    sketch = expr(f"approx_top_k_accumulate(key, {MAX_TRACKED_KEYS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})")
    top_keys = expr(
        f"approx_top_k_estimate(sketch, {min(MAX_TRACKED_KEYS, int(2 / min_share))})"
    )
    return (
        keys.groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("keyed_messages"))
        # Unlike a global aggregation, grouping by a constant returns no row for empty input.
        .groupBy(lit("all"))
        .agg(
            merged_sketch.alias("sketch"),
            F.sum("keyed_messages").alias("keyed_messages"),
        )
        .select(inline(top_keys), "keyed_messages")
        .where(col("count") >= min_share * col("keyed_messages"))
        .select(
            _as_text(unhex("item")).alias("account_key"),
            col("count").alias("messages"),
            "keyed_messages",
        )
    )


def _as_text(key: Column) -> Column:
    return make_valid_utf8(key.cast("string"))
