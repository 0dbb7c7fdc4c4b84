"""Ingest a message stream into the raw table with exactly-once semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgergate import model
from ledgergate.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from ledgergate.operators.decode import to_raw_rows
from ledgergate.operators.upgrade import to_stored_rows
from ledgergate.sources.tables import read_parquet
from ledgergate.streaming.runner import configure_writer

MAX_LEAD = 5 * MICROS_PER_MINUTE
MAX_DELAY = MICROS_PER_HOUR
ROUTED_SCHEMA = StructType([*model.LANDED_SCHEMA]).add("lane", "string")


def append_to_parquet(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet directory.

    The file sink records committed files in a metadata log. Spark reads the directory through
    that log, so files left by an interrupted write are ignored.
    """
    writer = configure_writer(stream, checkpoint, every).format("parquet")
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(
        str(path)
    )


def start_ingest(
    messages: DataFrame, raw_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Decode each message to typed columns and append it with its lineage. Nothing is dropped."""
    return append_to_parquet(to_raw_rows(messages), raw_path, checkpoint, every)


def start_message_archive(
    messages: DataFrame, archive_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each message with its lineage and all keys, including undeclared and nested ones."""
    return append_to_parquet(to_stored_rows(messages), archive_path, checkpoint, every)


def lane() -> Column:
    """Classify a raw row's lateness by comparing its event time with its broker timestamp."""
    event_micros = unix_micros("event_ts")
    broker_micros = unix_micros("kafka_timestamp")
    return (
        when(event_micros.isNull(), "undated")
        .when(event_micros > broker_micros + MAX_LEAD, "future")
        .when(event_micros < broker_micros - MAX_DELAY, "late")
        .otherwise("on_time")
    )


def start_late_routing(
    messages: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Ingest messages partitioned by `lane`. A single commit covers all four partitions."""
    routed = to_raw_rows(messages).withColumn("lane", lane())
    return append_to_parquet(routed, path, checkpoint, every, partition_by=["lane"])


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read the routed table. Filtering on `lane` prunes the other partitions."""
    return read_parquet(spark, path, ROUTED_SCHEMA)
