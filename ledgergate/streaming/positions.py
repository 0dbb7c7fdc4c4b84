"""Maintain per-account positions, where an event's latest status supersedes its earlier ones."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgergate.functions.checks import holds
from ledgergate.functions.money import signed_amount, total
from ledgergate.operators.history import ENTRY_ORDER
from ledgergate.operators.skew import skew_join
from ledgergate.sources import files
from ledgergate.sources.batches import BatchTable, KeyedTable
from ledgergate.sources.outputs import computed_once
from ledgergate.streaming.runner import start_foreach_batch

ENTRY_COLUMNS = (*ENTRY_ORDER, "account_id", "event_type", "amount", "status")
JOURNAL_SCHEMA = (
    "event_id string, event_ts timestamp, entry_id bigint, account_id string,"
    " event_type string, amount decimal(10,2), status string, sign int"
)
POSITIONS_SCHEMA = (
    "account_id string, events bigint, last_event_ts timestamp, posted_net decimal(20,2),"
    " pending_events bigint, pending_amount decimal(20,2)"
)


@dataclass(frozen=True)
class AccountPositions:
    """Maintains a journal of signed entries and the account positions aggregated from it.

    The state store holds each event's entries. There are few per event, since a gate run accepts
    an id at most once and duplicates are merged before the shuffle. When an entry becomes current,
    the journal records it with sign 1 and retracts the previous one with sign -1, even if that
    belongs to another account. Positions are updated incrementally from each micro-batch's deltas.
    Older journal entries are read only if an account's latest event moves to another account.
    """

    folder: str

    def start(
        self, history: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            _build_journal_entries(history), self.add_batch, checkpoint, every
        )

    def add_batch(self, journal_entries: DataFrame, batch_id: int) -> None:
        spark = journal_entries.sparkSession
        self._journal.write(journal_entries, batch_id)
        deltas = _to_position_deltas(self._journal.read_batches(spark, [batch_id]))
        existing = self._positions.read(spark, batch_id, deltas.select("account_id"))
        with computed_once(_apply_position_deltas(existing, deltas)) as positions:
            positions = self._with_true_last_events(positions, batch_id)
            self._positions.upsert(
                positions.withColumn("removed", col("events") == 0), batch_id
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._positions.read(spark)

    def _with_true_last_events(self, positions: DataFrame, batch_id: int) -> DataFrame:
        """Recompute `last_event_ts` from the journal where an account lost its latest event.

        Unlike a sum, a maximum cannot be retracted incrementally.
        """
        stale_accounts = positions.where("lost_last_event").select("account_id")
        if batch_id == 0 or stale_accounts.isEmpty():
            return positions
        journal = self._journal.read(positions.sparkSession, batch_id + 1)
        latest = (
            skew_join(journal, stale_accounts, ["account_id"], ["event_id"], "inner")
            .groupBy("account_id", "event_id", *ENTRY_ORDER)
            .agg(F.sum("sign").alias("standing"))
            .where("standing > 0")
            .groupBy("account_id")
            .agg(F.max("event_ts").alias("true_last"))
        )
        corrected_ts = coalesce("true_last", "last_event_ts")
        return positions.join(latest, "account_id", "left").withColumn(
            "last_event_ts", corrected_ts
        )

    @property
    def _journal(self) -> BatchTable:
        return BatchTable(
            files.child(self.folder, "journal"), StructType.fromDDL(JOURNAL_SCHEMA)
        )

    @cached_property
    def _positions(self) -> KeyedTable:
        path = files.child(self.folder, "positions")
        return KeyedTable(path, StructType.fromDDL(POSITIONS_SCHEMA), ["account_id"])


def _build_journal_entries(history: DataFrame) -> DataFrame:
    # On a stream this is the micro-batch timestamp, which is checkpointed and reused on replay.
    batch_time = current_timestamp()
    arrival = struct(
        struct(*ENTRY_COLUMNS).alias("entry"), batch_time.alias("batch_time")
    )
    timestamped = history.select("event_id", arrival.alias("arrival"))
    events = timestamped.groupBy("event_id").agg(
        collect_set("arrival").alias("arrivals")
    )
    events = events.withColumn("now", batch_time)
    prior_arrivals = F.filter("arrivals", lambda x: x["batch_time"] != col("now"))
    current, previous = (
        array_max(arrivals)["entry"] for arrivals in ("arrivals", prior_arrivals)
    )

    def with_sign(entry: Column, sign: int) -> Column:
        return entry.withField("sign", lit(sign))

    journal_entries = array_compact(
        array(with_sign(previous, -1), with_sign(current, 1))
    )
    return events.select(
        "event_id", inline(when(~current.eqNullSafe(previous), journal_entries))
    )


def _to_position_deltas(journal_entries: DataFrame) -> DataFrame:
    """Convert journal entries to position deltas. An event has at most two entries per batch."""
    sign, status = col("sign"), col("status")
    moved_out = F.sum(sign).over(Window.partitionBy("event_id", "account_id")) < 0
    return journal_entries.select(
        "account_id",
        sign.alias("events"),
        when(sign > 0, col("event_ts")).alias("last_event_ts"),
        when(status == "POSTED", sign * signed_amount()).alias("posted_net"),
        when(status == "PENDING", sign).otherwise(0).alias("pending_events"),
        when(status == "PENDING", sign * col("amount")).alias("pending_amount"),
        when(moved_out, col("event_ts")).alias("taken_back_ts"),
    )


def _apply_position_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    return (
        deltas.unionByName(existing, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            F.sum("events").alias("events"),
            F.max("last_event_ts").alias("last_event_ts"),
            total("posted_net").alias("posted_net"),
            F.sum("pending_events").alias("pending_events"),
            total("pending_amount").alias("pending_amount"),
            holds(F.max("taken_back_ts") >= F.max("last_event_ts")).alias(
                "lost_last_event"
            ),
        )
    )
