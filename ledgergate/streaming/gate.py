"""Streaming quality gate that deduplicates event ids across micro-batches and restarts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from ledgergate.functions.checks import is_event_id
from ledgergate.functions.cleaning import trimmed
from ledgergate.model import MESSAGE_POSITION_COLUMNS, schema
from ledgergate.operators import gate
from ledgergate.operators.decode import decode_for_gate, parse_payloads
from ledgergate.operators.gate import DEFAULT_RULES, GateRules
from ledgergate.sources import files
from ledgergate.sources.batches import BATCH_COLUMN, BatchTable
from ledgergate.sources.outputs import computed_once
from ledgergate.sources.tables import stream_parquet
from ledgergate.streaming.arrivals import read_dedup_state, find_repeat_arrivals
from ledgergate.streaming.runner import start_foreach_batch

DELIVERY_ORDER = ("msg_timestamp", *MESSAGE_POSITION_COLUMNS)
ID_SCHEMA = schema(event_id=StringType())
# Marker file indicating that a checkpoint's state stores lowercased ids.
IGNORE_CASE_MARKER = "ids-in-any-case"


@dataclass(frozen=True)
class StreamGate:
    """Validates messages on their original text and keeps the first arrival of each id.

    Seen ids live in Spark's state store, so the cost of a micro-batch does not grow with history.
    An id-only marker row is emitted for each previously seen id. Its ordering columns are null, so
    it sorts before that id's messages and the standard duplicate rule rejects all of them.

    `known_path` points to a table of existing `event_id`s, such as the batch gate's accepted table.
    The first micro-batch loads all of them into the state, and later ones load newly appended ids.
    Whether this table is used must not change between restarts from the same checkpoint.

    `rules` can restrict deduplication to messages that pass field validation, so a producer can
    correct and resend a rejected one. It can also make ids case-insensitive. That setting is fixed
    per checkpoint; to change it, seed a new checkpoint from `read_seen_ids`.
    """

    valid_path: str
    rejected_path: str
    known_path: str | None = None
    rules: GateRules = DEFAULT_RULES

    def __post_init__(self):
        if self.rules.order_by_instant:
            raise ValueError(
                "on a stream, the first arrival of an id wins, whatever its time"
            )

    def start(
        self, messages: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        spark = messages.sparkSession
        dedup_key = gate.dedup_key(self.rules).alias("event_id")
        validated = gate.validate_fields(
            gate.clean_events(decode_for_gate(messages)), self.rules
        )
        self._fix_comparison(spark, checkpoint)
        ids = self._claimed_ids(messages, validated).select(dedup_key)
        known_ids = None
        if self.known_path:
            known_ids = stream_parquet(
                spark, self.known_path, ID_SCHEMA, max_bytes=None
            ).select(dedup_key)
        with_markers = validated.unionByName(
            find_repeat_arrivals(ids, known_ids), allowMissingColumns=True
        )
        return start_foreach_batch(with_markers, self.write_batch, checkpoint, every)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df) as cached_df:
            flagged_df = gate.reject_duplicate_ids(
                cached_df, list(map(col, DELIVERY_ORDER)), self.rules
            )
            with computed_once(
                flagged_df.where(col("msg_offset").isNotNull())
            ) as messages_df:
                valid_df = gate.valid_rows(messages_df, self.rules).drop(
                    "msg_key", "msg_value"
                )
                rejected_df = gate.rejected_rows(messages_df)
                BatchTable(self.valid_path, valid_df.schema).write(valid_df, batch_id)
                BatchTable(self.rejected_path, rejected_df.schema).write(
                    rejected_df, batch_id
                )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the valid and rejected rows as one table; see `gate.union_valid_and_rejected`."""
        paths = (self.valid_path, self.rejected_path)
        return gate.union_valid_and_rejected(
            *(spark.read.parquet(path).drop(BATCH_COLUMN) for path in paths)
        )

    def _claimed_ids(self, messages: DataFrame, validated: DataFrame) -> DataFrame:
        """Return each message's id for deduplication, or null. Malformed ids need no state."""
        if not self.rules.invalid_rows_compete:
            return validated.select(
                when(~gate.is_rejected(), col("event_id")).alias("event_id")
            )
        event_id = trimmed(col("entries")["event_id"])
        valid_id = when(is_event_id(event_id), event_id)
        return parse_payloads(messages).select(valid_id.alias("event_id"))

    def _fix_comparison(self, spark: SparkSession, checkpoint: str) -> None:
        marker_path = files.child(checkpoint, IGNORE_CASE_MARKER)
        offsets_path = files.child(checkpoint, "offsets")
        if self.rules.ignore_id_case and not files.list_names(spark, offsets_path):
            files.touch(spark, marker_path)
        if files.exists(spark, marker_path) != self.rules.ignore_id_case:
            raise ValueError(
                f"{checkpoint} was begun with another setting of ignore_id_case"
            )


def read_seen_ids(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read from the state store every `event_id` that a stream gate will reject as a duplicate.

    `was_known` flags the ids from the known-ids table. To change the number of state partitions,
    write the result out and use it as the `known_path` for a new checkpoint.
    """
    return read_dedup_state(spark, checkpoint).where(col("event_id").isNotNull())
