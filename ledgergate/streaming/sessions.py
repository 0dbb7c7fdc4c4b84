"""Sessionize account activity incrementally from raw rows that may arrive out of order."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgergate.functions.money import total
from ledgergate.functions.times import MICROS_PER_MINUTE, micros_between, slot
from ledgergate.model import LANDED_POSITION_COLUMNS
from ledgergate.sources.batches import KeyedTable
from ledgergate.streaming.runner import start_foreach_batch

PARTIAL_SESSION_KEY = ("account_id", "slot")
PARTIAL_SESSION_SCHEMA = (
    "account_id string, slot bigint, session_start timestamp, session_last timestamp,"
    " messages bigint, total_amount decimal(20,2)"
)


@dataclass(frozen=True)
class AccountSessions:
    """Maintains per-account sessions, which end after more than `gap` microseconds of inactivity.

    Event time is bucketed into slots of length `gap`, so an account's rows in one slot always share
    a session. The state and the output table hold four aggregates per account and slot (a partial
    session). A row updates only its own partial session, regardless of lateness or account volume.
    Partial sessions within `gap` of each other are merged on read.
    """

    path: str
    gap: int = 30 * MICROS_PER_MINUTE

    def start(
        self, raw_stream: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        events = raw_stream.dropna(subset=["account_id", "event_ts"]).select(
            *LANDED_POSITION_COLUMNS,
            "account_id",
            "event_ts",
            col("amount").alias("total_amount")
        )
        event_ts = col("event_ts")
        initial_values = {
            "session_start": event_ts,
            "session_last": event_ts,
            "messages": lit(1),
        }
        partial_sessions = (
            events.dropDuplicates(list(LANDED_POSITION_COLUMNS))
            .withColumns({"slot": slot(event_ts, max(self.gap, 1)), **initial_values})
            .groupBy(*PARTIAL_SESSION_KEY)
            .agg(*_session_aggregates())
        )
        return start_foreach_batch(
            partial_sessions, self._stretches.upsert, checkpoint, every
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Merge partial sessions into complete sessions.

        An account has at most one row per slot, so even a hot account fits in a single task.
        """
        account_window = Window.partitionBy("account_id").orderBy("slot")
        idle_micros = micros_between(
            lag("session_last").over(account_window), "session_start"
        )
        return (
            self._stretches.read(spark)
            .withColumn("opens", idle_micros > self.gap)
            .withColumn("session", count_if("opens").over(account_window))
            .groupBy("account_id", "session")
            .agg(*_session_aggregates())
            .drop("session")
        )

    @cached_property
    def _stretches(self) -> KeyedTable:
        return KeyedTable(
            self.path, StructType.fromDDL(PARTIAL_SESSION_SCHEMA), PARTIAL_SESSION_KEY
        )


def _session_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_last").alias("session_last"),
        F.sum("messages").alias("messages"),
        total("total_amount").alias("total_amount"),
    ]
