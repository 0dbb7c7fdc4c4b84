"""Deduplicate producer retries in the raw stream while keeping genuine event updates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgergate import model
from ledgergate.model import EVENT_FIELDS
from ledgergate.sources import files
from ledgergate.sources.batches import BatchTable
from ledgergate.streaming.arrivals import deduplicate_stream
from ledgergate.streaming.ingest import append_to_parquet
from ledgergate.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class RetryFilter:
    """Deduplicates on all seven event fields and appends the first occurrence of each row.

    Rows with a null id or timestamp cannot be distinguished from their retries. A separate query
    writes them unchanged to `side_path`.
    """

    path: str
    side_path: str

    def start(
        self, raw_stream: DataFrame, checkpoint: str, every: str | None = None
    ) -> tuple[StreamingQuery, StreamingQuery]:
        has_id_and_ts = col("event_id").isNotNull() & col("event_ts").isNotNull()
        events = deduplicate_stream(
            raw_stream.where(has_id_and_ts).select(*EVENT_FIELDS)
        )
        return (
            start_foreach_batch(
                events, self._table.write, files.child(checkpoint, "events"), every
            ),
            append_to_parquet(
                raw_stream.where(~has_id_and_ts),
                self.side_path,
                files.child(checkpoint, "side"),
                every,
            ),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.path, model.EVENT_SCHEMA)
