"""Ingest messages and write an audit record (receipt) for each micro-batch and partition."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType

from ledgergate import model
from ledgergate.operators.decode import to_raw_rows
from ledgergate.sources.batches import BATCH_COLUMN, BatchTable
from ledgergate.sources.outputs import computed_once
from ledgergate.sources.topics import Subscription
from ledgergate.streaming.runner import start_foreach_batch

RECEIPT_SCHEMA = model.schema(
    kafka_partition=IntegerType(),
    joined_after=LongType(),
    first_offset=LongType(),
    last_offset=LongType(),
    messages=LongType(),
    empty_rows=LongType(),
    value_bytes=LongType(),
)


@dataclass(frozen=True)
class ReceiptedIngest:
    """Ingests each message exactly once, like `start_ingest`, and records per-batch metrics.

    A receipt holds the partition's starting position, the offset range, the message count, the
    count of rows whose event fields are all null, and the payload size in bytes. Rows and receipts
    are written under the batch id before the checkpoint commits, so a failure loses neither and a
    replay duplicates neither. Spark's progress events are unsuitable: they fire after the commit.
    """

    raw_path: str
    receipts_path: str

    def start(
        self, subscription: Subscription, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        payload_bytes = coalesce(length("msg_value"), lit(0)).alias("value_bytes")
        start_position = subscription.start_of(col("kafka_partition")).alias(
            "joined_after"
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with computed_once(batch_df) as cached_df:
                self._raw.write(cached_df, batch_id)
                metrics = (
                    *_row_aggregates(),
                    F.sum("value_bytes").alias("value_bytes"),
                    start_position,
                )
                self._receipts.write(
                    cached_df.groupBy("kafka_partition").agg(*metrics), batch_id
                )

        raw_stream = to_raw_rows(subscription.messages, payload_bytes)
        return start_foreach_batch(raw_stream, write_batch, checkpoint, every)

    def raw(self, spark: SparkSession) -> DataFrame:
        return self._raw.read(spark)

    def receipts(self, spark: SparkSession) -> DataFrame:
        """Return all receipts, with the micro-batch id in the `batch` column."""
        return self._receipts.read_numbered(spark)

    def next_batch(self, spark: SparkSession) -> int:
        return self._receipts.next_number(spark)

    def discrepancies(self, spark: SparkSession) -> DataFrame:
        """Reconcile the raw table with the receipts and return mismatches by batch and partition.

        `stated` is null if the receipt is missing, and `found` is null if all raw rows are missing.
        """
        keys = [BATCH_COLUMN, "kafka_partition"]
        actual = self._raw.read_numbered(spark).groupBy(*keys).agg(*_row_aggregates())
        metrics = struct(*actual.drop(*keys).columns)
        expected = self.receipts(spark).select(*keys, metrics.alias("stated"))
        joined = expected.join(
            actual.select(*keys, metrics.alias("found")), keys, "full"
        )
        return joined.where(~col("stated").eqNullSafe(col("found")))

    @property
    def _raw(self) -> BatchTable:
        return BatchTable(self.raw_path, model.LANDED_SCHEMA)

    @property
    def _receipts(self) -> BatchTable:
        return BatchTable(self.receipts_path, RECEIPT_SCHEMA)


def aggregate_receipts(receipts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up receipts by `keys` and partition."""
    return receipts.groupBy(*keys, "kafka_partition", "joined_after").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        *[
            F.sum(name).alias(name)
            for name in ("messages", "empty_rows", "value_bytes")
        ],
    )


def _row_aggregates() -> list[Column]:
    """Return the receipt metrics that can be recomputed from the raw table."""
    is_empty = coalesce(
        *[col(key).cast("string") for key in model.PAYLOAD_KEYS]
    ).isNull()
    return [
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        count("*").alias("messages"),
        count_if(is_empty).alias("empty_rows"),
    ]
