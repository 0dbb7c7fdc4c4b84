"""Materialized time-window aggregates, updated incrementally as rows arrive.

No watermark is used. A single bad timestamp could advance it by decades and cause every other row
to be dropped as late, and the state per window is only a few numbers.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_trunc, lit, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgergate.functions.money import total
from ledgergate.operators import gate
from ledgergate.operators.decode import decode_text
from ledgergate.sources.batches import KeyedTable
from ledgergate.sources.outputs import computed_once
from ledgergate.streaming.arrivals import deduplicate_stream
from ledgergate.streaming.runner import start_foreach_batch

TOTALS_KEYS = ("hour_start", "event_type", "status")
TOTALS_SCHEMA = (
    "hour_start timestamp, event_type string, status string,"
    " entries bigint, total_amount decimal(20,2), max_amount decimal(10,2)"
)
ALERTS_SCHEMA = "window_start timestamp, messages bigint, faulty bigint, fault_rate double, alert boolean"


@dataclass(frozen=True)
class HourlyTotals:
    """Aggregates deduplicated accepted entries by hour of `event_ts`, event type and status."""

    path: str

    def start(
        self, history: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        hour_start = date_trunc("hour", "event_ts").alias("hour_start")
        entries = deduplicate_stream(
            history.select("entry_id", hour_start, "event_type", "status", "amount")
        )
        return start_foreach_batch(entries, self.add_batch, checkpoint, every)

    def add_batch(self, entries: DataFrame, batch_id: int) -> None:
        amount_cols = [
            col("amount").alias(name) for name in ("total_amount", "max_amount")
        ]
        partial_totals = entries.select(
            *TOTALS_KEYS, lit(1).alias("entries"), *amount_cols
        )
        with computed_once(_merge_totals(partial_totals)) as batch_totals:
            existing = self._table.read(
                entries.sparkSession, batch_id, batch_totals.select(*TOTALS_KEYS)
            )
            self._table.upsert(
                _merge_totals(batch_totals.unionByName(existing)), batch_id
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.path, StructType.fromDDL(TOTALS_SCHEMA), TOTALS_KEYS)


@dataclass(frozen=True)
class RejectAlerts:
    """Alerts on the field validation failure rate over sliding windows of `msg_timestamp`."""

    path: str
    length: str = "1 hour"
    slide: str = "15 minutes"
    tolerated: Fraction = Fraction(3, 10)
    min_messages: int = 10

    def start(
        self, messages: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        events = gate.clean_events(decode_text(messages))
        is_valid = reduce(and_, gate.field_validity_checks(events).values())
        message_count = col("messages")
        invalid_count = col("faulty")
        exceeds_threshold = (
            invalid_count * self.tolerated.denominator
            > message_count * self.tolerated.numerator
        )
        windows = (
            events.select("msg_timestamp", is_valid.alias("passes"))
            .groupBy(window("msg_timestamp", self.length, self.slide))
            .agg(count("*").alias("messages"), count_if(~col("passes")).alias("faulty"))
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "fault_rate": invalid_count / message_count,
                    "alert": (message_count >= self.min_messages) & exceeds_threshold,
                }
            )
        )
        return start_foreach_batch(windows, self._table.upsert, checkpoint, every)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.path, StructType.fromDDL(ALERTS_SCHEMA), ["window_start"]
        )


def _merge_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*TOTALS_KEYS).agg(
        F.sum("entries").alias("entries"),
        total("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
    )
