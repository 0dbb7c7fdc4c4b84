"""Reports on the completeness, latency and ordering of events in the raw table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, unix_micros, when

from ledgergate.functions.cleaning import clean_field, source_or_other
from ledgergate.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    slot,
)
from ledgergate.model import LANDED_POSITION_COLUMNS, SOURCES
from ledgergate.operators import sliced_window as sliced
from ledgergate.operators.sliced_window import SlicedWindow

LAG_PERCENTILES = (50, 95, 99)


def offset_gaps(landed_df: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive landed offsets in each partition."""
    offsets_df = landed_df.select(*LANDED_POSITION_COLUMNS, "kafka_timestamp")
    window = SlicedWindow(offsets_df, ["kafka_partition"], ["kafka_offset"])
    previous_row = sliced.previous("kafka_offset", "kafka_timestamp")
    with_previous_df = window.measure(offsets_df.distinct(), before=previous_row)
    previous_offset = col("before.kafka_offset")
    current_offset = col("kafka_offset")
    return with_previous_df.where(current_offset - previous_offset > 1).select(
        "kafka_partition",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_offsets"),
        col("before.kafka_timestamp").alias("time_before"),
        col("kafka_timestamp").alias("time_after"),
    )


def ingest_lag(landed_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-broker latency in microseconds, per source and day."""
    lag, keys = col("lag"), ["source", "landed_day"]
    lags_df = landed_df.where(col("event_ts").isNotNull()).select(
        *LANDED_POSITION_COLUMNS,
        source_or_other(clean_field("source")).alias("source"),
        to_date("kafka_timestamp").alias("landed_day"),
        micros_between("event_ts", "kafka_timestamp").alias("lag"),
    )
    window = SlicedWindow(lags_df, keys, ["lag", *LANDED_POSITION_COLUMNS])
    ranked_df = window.measure(
        lags_df.distinct(), place=sliced.position(), size=sliced.key_row_count()
    )
    percentiles = [
        F.min(when(col("place") * 100 >= col("size") * percent, lag)).alias(
            f"p{percent}_us"
        )
        for percent in LAG_PERCENTILES
    ]
    return ranked_df.groupBy(*keys).agg(
        count("*").alias("messages"),
        count_if(lag < 0).alias("negative_lags"),
        *percentiles,
        F.max(lag).alias("max_us"),
    )


def find_out_of_order_events(landed_df: DataFrame) -> DataFrame:
    """Find events that reached the broker after a newer event for the same account.

    Events timestamped after their own arrival are excluded, because a producer clock running
    ahead would make subsequent events appear out of order.
    """
    event_ts = col("event_ts")
    arrival_order = ["kafka_timestamp", *LANDED_POSITION_COLUMNS]
    is_eligible = col("account_id").isNotNull() & (event_ts <= col("kafka_timestamp"))
    events_df = landed_df.where(is_eligible).select(
        "account_id", event_ts, *arrival_order
    )
    window = SlicedWindow(events_df, ["account_id"], arrival_order)
    return (
        window.measure(events_df.distinct(), newest_before=sliced.running_max(event_ts))
        .where(event_ts < col("newest_before"))
        .select(
            *LANDED_POSITION_COLUMNS,
            "account_id",
            event_ts,
            "newest_before",
            micros_between(event_ts, "newest_before").alias("behind_us"),
        )
    )


def source_silences(
    landed_df: DataFrame,
    threshold_micros: int = MICROS_PER_HOUR,
    max_skew_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Find gaps longer than `threshold_micros` in which a source produced no events.

    Events more than `max_skew_micros` from their broker timestamp are ignored as unreliable.
    A qualifying gap cannot fit inside a time bucket of `threshold_micros`, so only each bucket's
    first and last timestamps need to be sorted.
    """
    broker_micros = unix_micros("kafka_timestamp")
    is_within_skew = unix_micros("event_ts").between(
        broker_micros - max_skew_micros, broker_micros + max_skew_micros
    )
    buckets_df = (
        landed_df.withColumn("source", clean_field("source"))
        .where(col("source").isin(*SOURCES) & is_within_skew)
        .groupBy("source", slot("event_ts", threshold_micros).alias("slot"))
        .agg(F.min("event_ts").alias("silent_until"), F.max("event_ts").alias("last"))
    )
    gap_micros = micros_between("silent_from", "silent_until")
    gap_seconds = floor_div(gap_micros, MICROS_PER_SECOND).alias("silent_seconds")
    source_window = Window.partitionBy("source").orderBy("slot")
    return (
        buckets_df.withColumn("silent_from", F.lag("last").over(source_window))
        .where(gap_micros > threshold_micros)
        .select("source", "silent_from", "silent_until", gap_seconds)
    )
