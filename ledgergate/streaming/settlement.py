"""Match each pending event on the raw stream with the message that settles it."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgergate.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
)
from ledgergate.operators.skew import skew_join
from ledgergate.sources.batches import BatchTable
from ledgergate.streaming.arrivals import deduplicate_stream
from ledgergate.streaming.runner import start_foreach_batch

# Listed in sort order, which breaks ties between settlements with the same timestamp.
SETTLED_STATUSES = ("FAILED", "POSTED")
STATUS_EVENT_SCHEMA = "event_id string, event_ts timestamp, status string"


@dataclass(frozen=True)
class SettlementTimes:
    """Finds each pending event's first settlement within a timeout of `patience` microseconds.

    A settlement can arrive before its pending row, and a late pending row with an earlier timestamp
    can change which settlement matches, so no match is ever final. The stream therefore stores
    deduplicated status events and matches them on read. Each status event has its own state key,
    so a hot placeholder id is distributed across all tasks.
    """

    path: str
    patience: int = 72 * MICROS_PER_HOUR

    def start(
        self, raw_stream: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        filtered = raw_stream.where(col("status").isin("PENDING", *SETTLED_STATUSES))
        status_events = deduplicate_stream(
            filtered.select(*self._moments.schema.names).dropna()
        )
        return start_foreach_batch(
            status_events, self._moments.write, checkpoint, every
        )

    def read(self, spark: SparkSession) -> DataFrame:
        status_events = self._moments.read(spark)
        is_pending = col("status") == "PENDING"
        first_pending_ts = F.min("event_ts").alias("pending_ts")
        pending = (
            status_events.where(is_pending).groupBy("event_id").agg(first_pending_ts)
        )
        wait_micros = micros_between("pending_ts", "event_ts")
        settlement = struct(
            col("event_ts").alias("settled_ts"),
            col("status").alias("settled_status"),
            floor_div(wait_micros, MICROS_PER_SECOND).alias("wait_seconds"),
        )
        first_settlement = F.min(
            when(~is_pending & wait_micros.between(0, self.patience), settlement)
        )
        return (
            skew_join(status_events, pending, ["event_id"], ["event_ts"], "inner")
            .groupBy("event_id", "pending_ts")
            .agg(first_settlement.alias("first"))
            .select("event_id", "pending_ts", "first.*")
        )

    @cached_property
    def _moments(self) -> BatchTable:
        return BatchTable(self.path, StructType.fromDDL(STATUS_EVENT_SCHEMA))
