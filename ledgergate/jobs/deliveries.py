"""Validate each delivery in a feed independently, in runs that are safe to interrupt."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from ledgergate import model
from ledgergate.functions.money import total
from ledgergate.operators import gate
from ledgergate.operators.gate import DEFAULT_RULES, GateRules
from ledgergate.operators.skew import skew_join
from ledgergate.sources import files
from ledgergate.sources.batches import BATCH_COLUMN, BatchTable
from ledgergate.sources.outputs import computed_once

COMMIT_MARKERS_DIR = "finished"


@dataclass(frozen=True)
class GateRun:
    """The validated rows of one run, with methods to write them under its run number."""

    folder: str
    number: int
    judged: DataFrame
    rules: GateRules = DEFAULT_RULES

    def write_valid(self) -> None:
        self._write("valid", gate.valid_rows(self.judged, self.rules))

    def write_rejected(self) -> None:
        self._write("rejected", gate.rejected_rows(self.judged))

    def finish(self) -> None:
        """Record the deliveries as processed, then commit the run by creating its marker file."""
        self._write("done", self.judged.select("batch_id").distinct())
        files.touch(
            self.judged.sparkSession,
            files.child(self.folder, f"{COMMIT_MARKERS_DIR}/{self.number}"),
        )

    def _write(self, table_name: str, df: DataFrame) -> None:
        BatchTable(files.child(self.folder, table_name), df.schema).write(
            df, self.number
        )


@dataclass(frozen=True)
class DeliveryGate:
    """Validates deliveries incrementally, storing outputs and commit markers in one directory.

    Each run handles all unprocessed deliveries in a single pass. Readers ignore an uncommitted
    run, and the next run reuses its number and overwrites its output. Only one run may be active
    at a time.
    """

    folder: str
    rules: GateRules = DEFAULT_RULES

    def run(self, feed: DataFrame) -> None:
        with self.begin(feed) as run:
            run.write_valid()
            run.write_rejected()
            run.finish()

    @contextmanager
    def begin(self, feed: DataFrame) -> Iterator[GateRun]:
        validated_df = gate.judge(
            self.unfinished(feed), ["row_id"], self.rules, within=["batch_id"]
        )
        with computed_once(validated_df) as materialized_df:
            yield GateRun(
                self.folder,
                self.finished_runs(feed.sparkSession),
                materialized_df,
                self.rules,
            )

    def unfinished(self, feed: DataFrame) -> DataFrame:
        """Return the feed rows from deliveries that no committed run has processed."""
        if not self.finished_runs(feed.sparkSession):
            return feed
        processed_df = self.read(feed.sparkSession, "done").withColumn(
            "_done", lit(True)
        )
        flagged_df = skew_join(feed, processed_df, ["batch_id"], ["row_id"])
        return flagged_df.where(col("_done").isNull()).select(*feed.columns)

    def finished_runs(self, spark: SparkSession) -> int:
        return len(
            files.list_names(spark, files.child(self.folder, COMMIT_MARKERS_DIR))
        )

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the `valid` rows, `rejected` rows or `done` deliveries of all committed runs."""
        df = spark.read.parquet(files.child(self.folder, table_name))
        return df.where(col(BATCH_COLUMN) < self.finished_runs(spark)).drop(
            BATCH_COLUMN
        )

    def control_totals(self, spark: SparkSession) -> DataFrame:
        """Compute row counts and the total valid amount per delivery from the written outputs."""
        df = gate.union_valid_and_rejected(
            self.read(spark, "valid"), self.read(spark, "rejected")
        )
        return df.groupBy("batch_id").agg(
            count_if(~gate.is_rejected()).alias("valid_rows"),
            count_if(gate.is_rejected()).alias("rejected_rows"),
            count_if(col("reason_code") == model.DUPLICATE_ID_CODE).alias(
                "duplicate_rows"
            ),
            total("amount").alias("valid_amount"),
        )
