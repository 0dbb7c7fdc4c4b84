"""Stateful stream deduplication that separates first occurrences from duplicates.

`dropDuplicates` would shuffle every duplicate to the task that holds its state. An aggregation is
used instead, so duplicates are combined before the shuffle. There is no watermark: a duplicate is
detected however late it arrives, and the state store keeps two timestamps per distinct row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, timestamp_seconds


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives."""
    return _flag_first_arrivals(stream_df).where("first_time").drop("first_time")


def find_repeat_arrivals(
    stream_df: DataFrame, known_df: DataFrame | None = None
) -> DataFrame:
    """Emit the distinct rows of each micro-batch that also appeared in an earlier micro-batch.

    Rows of the optional `known_df` stream are treated as seen before the first micro-batch.
    """
    return (
        _flag_first_arrivals(stream_df, known_df)
        .where("not first_time")
        .drop("first_time")
    )


def read_dedup_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the state store keys as of a query's last micro-batch.

    The `was_known` column flags keys that appeared in the `known_df` stream.
    """
    state_df = spark.read.format("statestore").load(str(checkpoint))
    return state_df.select(
        "key.*", (col("value.min") == _epoch_timestamp()).alias("was_known")
    )


def _flag_first_arrivals(
    stream_df: DataFrame, known_df: DataFrame | None = None
) -> DataFrame:
    # On a stream this is the micro-batch timestamp, which is checkpointed and so stable on replay.
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    if known_df is not None:
        timestamped_df = timestamped_df.unionByName(
            known_df.withColumn("_batch_time", _epoch_timestamp())
        )
    is_first_arrival = F.min("_batch_time") == F.max("_batch_time")
    return timestamped_df.groupBy(*stream_df.columns).agg(
        is_first_arrival.alias("first_time")
    )


def _epoch_timestamp() -> Column:
    return timestamp_seconds(lit(0))
