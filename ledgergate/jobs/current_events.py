"""Maintain a current-state table of events by upserting feeds into it."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from ledgergate import model
from ledgergate.model import EVENT_FIELDS
from ledgergate.operators import gate
from ledgergate.operators.history import get_latest_entries
from ledgergate.sources.batches import KeyedTable
from ledgergate.sources.outputs import ERROR_IF_EXISTS, write_table
from ledgergate.sources.scratch import materialize

VALUE_FIELDS = [
    field for field in EVENT_FIELDS if field not in ("event_id", "event_ts")
]


def merge_events(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge changes into the target, adding a `merge_action` of inserted, updated or kept.

    The latest row for each id wins. Ties go to the target row, then to the change with the highest
    `row_id`. The merge is a single aggregation, so heavily duplicated ids add no extra cost.
    """
    existing_df = target_df.select(
        *EVENT_FIELDS, lit(True).alias("stored"), lit(None).alias("row_id")
    )
    incoming_df = changes_df.select(*EVENT_FIELDS, lit(False).alias("stored"), "row_id")
    merge_action = (
        when(col("latest.stored"), "kept")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    return (
        existing_df.unionByName(incoming_df)
        .groupBy("event_id")
        .agg(
            F.max(struct("event_ts", "stored", "row_id", *VALUE_FIELDS)).alias(
                "latest"
            ),
            F.max("stored").alias("existed"),
        )
        .select("event_id", "latest.*", merge_action.alias("merge_action"))
        .select(*EVENT_FIELDS, "merge_action")
    )


@dataclass(frozen=True)
class CurrentEvents:
    """Current-state table with one row per event id. Each merge writes only the changed rows."""

    path: str

    def load(self, history: DataFrame) -> None:
        """Initialize the table with the latest accepted entry for each event."""
        if self._table.next_number(history.sparkSession):
            raise ValueError(f"{self.path} holds a table already")
        self._table.upsert(get_latest_entries(history, *VALUE_FIELDS), 0)

    def merge(
        self, feed_df: DataFrame, rejected_path: str, mode: str = ERROR_IF_EXISTS
    ) -> DataFrame:
        """Upsert the feed's valid rows and write the rejected rows with their reason codes.

        Duplicate ids are treated as updates rather than rejected. `mode` is the save mode for the
        rejected rows. Returns the full table with each row's `merge_action`.
        """
        spark = feed_df.sparkSession
        validated_df = gate.validate_fields(gate.clean_events(feed_df))
        write_table(gate.rejected_rows(validated_df), rejected_path, mode)
        batch_number = self._table.next_number(spark)
        changes_df = gate.with_parsed_timestamps(gate.valid_rows(validated_df))
        merged_df = materialize(
            merge_events(self._table.read(spark, batch_number), changes_df)
        )
        self._table.upsert(merged_df.where(col("merge_action") != "kept"), batch_number)
        return merged_df

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.path, model.EVENT_SCHEMA, ["event_id"])
