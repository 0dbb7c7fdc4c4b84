"""Topics of keyed messages, backed by a Kafka broker or by a Parquet directory that emulates one.

Both implementations return messages with the columns of `model.MESSAGES_SCHEMA`. Both publish rows
with `msg_key`, `msg_value` and a sequence column, and route messages with the same key to the same
partition, in sequence order.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    date_trunc,
    lit,
    map_from_arrays,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from ledgergate import model
from ledgergate.operators.instalments import compute_chunk_boundaries, chunk_index
from ledgergate.operators.sliced_window import SlicedWindow, position
from ledgergate.session import require_utc, get_shuffle_partitions
from ledgergate.sources import files
from ledgergate.sources.outputs import computed_once
from ledgergate.sources.scratch import create_scratch_folder
from ledgergate.sources.tables import MAX_BYTES_PER_BATCH, read_parquet, stream_parquet

# Maps the columns of Spark's Kafka source to their names in this library.
KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "topic": "topic",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}
CREATE_TIME_TYPE = 0
SEQUENCE_COLUMN = "msg_sequence"
SEQUENCED_SCHEMA = StructType([*model.MESSAGES_SCHEMA]).add(SEQUENCE_COLUMN, "long")
START_POSITIONS_FILE = "start-positions.json"


@dataclass(frozen=True)
class Subscription:
    """A stream of `messages` and the exclusive starting offset of each partition."""

    messages: DataFrame
    joined_after: Mapping[int, int] = field(default_factory=dict)

    def start_of(self, partition: Column) -> Column:
        """Return the exclusive starting offset of a partition, or null if it is unknown."""
        partitions = lit(list(self.joined_after)).cast("array<int>")
        offsets = lit(list(self.joined_after.values())).cast("array<long>")
        return map_from_arrays(partitions, offsets)[partition]


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files.

    As in Kafka, publishing assigns contiguous offsets within each partition and never reuses one.
    Offsets define the order, so many tasks can write to one partition, even for a hot account key.
    Each task handles at least roughly `least_task_messages` messages. Concurrent publishing is
    not supported.
    """

    path: str
    name: str = "transactions"
    partitions: int = 12
    max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH
    least_task_messages: int = 100_000

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.path, model.MESSAGES_SCHEMA)

    def read_sequenced(self, spark: SparkSession) -> DataFrame:
        """Read the messages with SEQUENCE_COLUMN, the sequence number each was published with."""
        return read_parquet(spark, self.path, SEQUENCED_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark, self.path, model.MESSAGES_SCHEMA, self.max_bytes_per_batch
        )

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        latest: bool = True,
        since: datetime | None = None,
    ) -> Subscription:
        """Subscribe from the timestamp `since`, from the `latest` offsets, or from the earliest.

        As in Kafka, a timestamp resolves to each partition's first message at or after that time.
        All subsequent messages are consumed, regardless of their own timestamps.

        The starting offsets are saved under `checkpoint` immediately. A restart reuses them,
        regardless of its arguments and even if nothing has been ingested yet, so messages that
        arrive during downtime are not skipped.
        """
        offsets_path = files.child(checkpoint, START_POSITIONS_FILE)
        if not files.exists(spark, offsets_path):
            is_new_query = not files.exists(spark, files.child(checkpoint, "offsets"))
            offsets = (
                self.last_offsets(spark, since)
                if is_new_query and (latest or since)
                else {}
            )
            files.write_text(spark, offsets_path, json.dumps(sorted(offsets.items())))
        start_offsets = dict(json.loads(files.read_text(spark, offsets_path)))
        # This form allows predicate pushdown, so the Parquet reader skips the backlog.
        predicates = [
            f"(msg_partition != {p} or msg_offset > {o})"
            for p, o in start_offsets.items()
        ]
        messages_df = self.stream(spark).where(" and ".join(predicates) or "true")
        return Subscription(messages_df, start_offsets)

    def create(self, spark: SparkSession) -> "FolderTopic":
        """Create the topic directory, so that a consumer can subscribe before the first message."""
        files.make_folder(spark, self.path)
        return self

    def next_sequence(self, spark: SparkSession) -> int:
        """Return a sequence number greater than any published so far."""
        if not files.list_names(spark, self.path):
            return 0
        return (
            self.read_sequenced(spark).agg(F.max(SEQUENCE_COLUMN) + 1).first()[0] or 0
        )

    def publish(self, messages_df: DataFrame, sequence_col: str) -> None:
        key = col("msg_key").cast("binary")
        # As in Kafka, messages with a null key are spread across all partitions.
        partition_hash = when(key.isNull(), F.hash(sequence_col)).otherwise(F.hash(key))
        records_df = messages_df.select(
            col(sequence_col).cast("long").alias(SEQUENCE_COLUMN),
            pmod(partition_hash, lit(self.partitions)).alias("msg_partition"),
            key.alias("msg_key"),
            col("msg_value").cast("binary").alias("msg_value"),
        )
        max_offsets = self.last_offsets(messages_df.sparkSession)
        partition = col("msg_partition")
        last_offset = lit([max_offsets.get(p, -1) for p in range(self.partitions)])[
            partition
        ]
        window = SlicedWindow(
            records_df, ["msg_partition"], [SEQUENCE_COLUMN], self.least_task_messages
        )
        numbered_df = window.measure(records_df, number=position()).withColumns(
            {
                "msg_offset": last_offset + col("number"),
                "topic": lit(self.name),
                "msg_timestamp": date_trunc("millisecond", current_timestamp()),
                "timestamp_type": lit(CREATE_TIME_TYPE),
            }
        )
        self.append(numbered_df.select(*SEQUENCED_SCHEMA.names))

    def append(self, messages_df: DataFrame) -> None:
        """Append messages that already have their Kafka metadata columns, such as archived ones."""
        messages_df.write.mode("append").parquet(str(self.path))

    def last_offsets(
        self, spark: SparkSession, cutoff: datetime | None = None
    ) -> dict[int, int]:
        """Return each partition's highest offset.

        If a partition has messages at or after `cutoff`, return the offset before the first of them.
        """
        if not files.list_names(spark, self.path):
            return {}
        offset = col("msg_offset")
        is_since_cutoff = col("msg_timestamp") >= lit(cutoff)
        last_offset = coalesce(F.min(when(is_since_cutoff, offset)) - 1, F.max(offset))
        return dict(
            self.read(spark).groupBy("msg_partition").agg(last_offset).collect()
        )


@dataclass(frozen=True)
class BrokerTopic:
    """A topic on a Kafka broker. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    `options`, such as `startingOffsets` or `maxOffsetsPerTrigger`, are passed to the connector. A
    new stream starts at the latest offsets by default. `connector` can name another data source
    that has the same options and columns.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    messages_per_instalment: int = 50_000_000

    def read(self, spark: SparkSession) -> DataFrame:
        return self._subscribed(spark, require_utc(spark).read)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._subscribed(spark, require_utc(spark).readStream)

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        latest: bool = True,
        since: datetime | None = None,
    ) -> Subscription:
        """Subscribe to the topic. The connector resolves and checkpoints the starting offsets."""
        start_options = {"startingOffsets": "latest" if latest else "earliest"}
        if since:
            start_options = {
                "startingTimestamp": str(ceil(round(since.timestamp() * 1000, 3))),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return Subscription(
            replace(self, options={**start_options, **self.options}).stream(spark)
        )

    def next_sequence(self, spark: SparkSession) -> int:
        """Return 0. The broker assigns its own offsets, so any sequence number works."""
        return 0

    def publish(self, messages_df: DataFrame, sequence_col: str) -> None:
        """Publish the messages with at-least-once delivery.

        The broker assigns offsets in arrival order, so only one task at a time may send a given
        key. Messages are sent in sequential chunks, which bounds how much the task with the hottest
        key has to sort, and to resend if its executor is lost.
        """
        with computed_once(
            messages_df.select(sequence_col, "msg_key", "msg_value")
        ) as cached_df:
            num_chunks = ceil(cached_df.count() / self.messages_per_instalment)
            if num_chunks < 2:
                self._send(cached_df, sequence_col)
                return
            # Partition by chunk, so that each send reads only its own files.
            spark = cached_df.sparkSession
            bounds = compute_chunk_boundaries(cached_df, col(sequence_col), num_chunks)
            staging_dir = files.child(
                create_scratch_folder(spark, "instalments"), "messages"
            )
            chunked_df = cached_df.withColumn(
                "instalment", chunk_index(col(sequence_col), bounds)
            )
            chunked_df.write.partitionBy("instalment").parquet(staging_dir)
        staged_df = spark.read.schema(chunked_df.schema).parquet(staging_dir)
        for chunk_id in range(num_chunks):
            self._send(staged_df.where(col("instalment") == chunk_id), sequence_col)

    def _send(self, messages_df: DataFrame, sequence_col: str) -> None:
        null_key_salt = when(col("msg_key").isNull(), col(sequence_col))
        sorted_df = messages_df.repartition(
            "msg_key", null_key_salt
        ).sortWithinPartitions(sequence_col)
        records_df = sorted_df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        self._connected(records_df.write, topic=self.name).mode("append").save()

    def _subscribed(self, spark: SparkSession, reader) -> DataFrame:
        # Without minPartitions, the connector would read even a skewed partition in a single task.
        min_partitions = get_shuffle_partitions(spark)
        records_df = self._connected(
            reader, subscribe=self.name, minPartitions=min_partitions
        ).load()
        return records_df.select(
            *[col(old).alias(new) for old, new in KAFKA_COLUMNS.items()]
        )

    def _connected(self, reader_or_writer, **defaults):
        options = {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}
        return reader_or_writer.format(self.connector).options(**options)


Topic = FolderTopic | BrokerTopic
