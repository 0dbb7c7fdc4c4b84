"""Parquet tables that are written incrementally, partitioned by batch number.

Batch `n` is stored in the partition `batch=n`. Rewriting a batch overwrites that partition, so
retrying a step after a failure is idempotent.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgergate.operators.skew import last_per_key
from ledgergate.sources import files

BATCH_COLUMN = "batch"
REMOVED_COLUMN = "removed"
SNAPSHOTS_DIR = "_snapshots"
SNAPSHOT_EVERY = 32
# Up to this size, rewriting a table is cheaper than reading it from many partitions.
SMALL_TABLE_BYTES = 16 * 2**20


@dataclass(frozen=True)
class BatchTable:
    """An append-only table consisting of the union of all its batches."""

    path: str
    schema: StructType

    def write(self, df: DataFrame, number: int) -> None:
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self.folder(number)
        )

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch number less than `before`."""
        has_batches = before != 0 and files.exists(spark, self.path)
        df = self._read_folders(spark, [str(self.path)] if has_batches else [])
        return (df if before is None else df.where(col(BATCH_COLUMN) < before)).drop(
            BATCH_COLUMN
        )

    def read_numbered(self, spark: SparkSession) -> DataFrame:
        """Read all batches, including the `batch` partition column."""
        return self._read_folders(
            spark, [str(self.path)] if files.exists(spark, self.path) else []
        )

    def read_batches(
        self, spark: SparkSession, batch_numbers: Iterable[int]
    ) -> DataFrame:
        """Read the given batches with their `batch` column, without listing other partitions."""
        folders = map(self.folder, batch_numbers)
        return self._read_folders(
            spark, [path for path in folders if files.exists(spark, path)]
        )

    def is_finished(self, spark: SparkSession, number: int) -> bool:
        return files.exists(spark, files.child(self.folder(number), "_SUCCESS"))

    def next_number(self, spark: SparkSession) -> int:
        """Return the batch number following all existing batches, including incomplete ones."""
        prefix = f"{BATCH_COLUMN}="
        names = [
            name
            for name in files.list_names(spark, self.path)
            if name.startswith(prefix)
        ]
        return 1 + max((int(name.removeprefix(prefix)) for name in names), default=-1)

    def folder(self, number: int) -> str:
        return files.child(self.path, f"{BATCH_COLUMN}={number}")

    def _read_folders(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema]).add(BATCH_COLUMN, "long")
        if folders:
            return (
                spark.read.schema(schema)
                .option("basePath", str(self.path))
                .parquet(*folders)
            )
        # Unlike an empty list, limit(0) tells the optimizer the result is empty, so it skips joins.
        null_columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of changed rows.

    The table is periodically compacted into a full snapshot, and reads start from the latest one.
    A snapshot is written every SNAPSHOT_EVERY batches if the accumulated changes are at least as
    large as the previous snapshot, or if that snapshot is small. This keeps amortized write
    amplification constant and limits reads to about twice the table size.

    Writing a snapshot also deletes the batches superseded by the previous snapshot; the delay
    gives slow readers time to finish. Only batches written by this instance are deleted.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    _written: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def upsert(self, df: DataFrame, number: int) -> None:
        """Upsert rows by key. A row with `removed` set to true is a tombstone that deletes its key."""
        if REMOVED_COLUMN not in df.columns:
            df = df.withColumn(REMOVED_COLUMN, lit(False))
        if self._snapshot_is_due(df.sparkSession, number):
            self._write_snapshot(df, number)
        else:
            self._changes.write(df, number)
        self._written.add(number)

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current state of the table, or its state prior to batch `before`.

        `matching` holds a subset of the key columns and is applied as a semi join before
        deduplication, so that a small batch does not shuffle the whole table.
        """
        end = self.next_number(spark) if before is None else before
        changes_df = self._changes.read_batches(
            spark, range(self._last_snapshot(spark, end), end)
        )
        if matching is not None:
            changes_df = changes_df.join(
                matching.distinct(), matching.columns, "left_semi"
            )
        latest_df = last_per_key(changes_df, self.keys, [BATCH_COLUMN])
        return latest_df.where(~col(REMOVED_COLUMN)).select(*self.schema.names)

    def next_number(self, spark: SparkSession) -> int:
        return self._changes.next_number(spark)

    def _snapshot_is_due(self, spark: SparkSession, number: int) -> bool:
        if number == 0 or number % SNAPSHOT_EVERY:
            return False
        batches = range(self._last_snapshot(spark, number), number)
        snapshot_size, *delta_sizes = (
            files.size(spark, self._changes.folder(n)) for n in batches
        )
        return snapshot_size <= max(sum(delta_sizes), SMALL_TABLE_BYTES)

    def _write_snapshot(self, df: DataFrame, number: int) -> None:
        spark = df.sparkSession
        stored_df = self.read(spark, number)
        base_df = stored_df.withColumns(
            {REMOVED_COLUMN: lit(False), BATCH_COLUMN: lit(number - 1)}
        )
        updates_df = df.withColumn(BATCH_COLUMN, lit(number)).select(*base_df.columns)
        snapshot_df = last_per_key(
            updates_df.unionByName(base_df), self.keys, [BATCH_COLUMN]
        )
        self._changes.write(snapshot_df, number)
        files.touch(spark, files.child(self.path, f"{SNAPSHOTS_DIR}/{number}"))

        previous_snapshot = self._last_snapshot(spark, number)
        for stale_batch in [n for n in self._written if n < previous_snapshot]:
            fs, hadoop_path = files.resolve_hadoop_path(
                spark, self._changes.folder(stale_batch)
            )
            fs.delete(hadoop_path, True)
            self._written.remove(stale_batch)

    def _last_snapshot(self, spark: SparkSession, before: int) -> int:
        snapshots = map(
            int, files.list_names(spark, files.child(self.path, SNAPSHOTS_DIR))
        )
        latest_first = sorted(
            (number for number in snapshots if number < before), reverse=True
        )
        return next((n for n in latest_first if self._changes.is_finished(spark, n)), 0)

    @property
    def _changes(self) -> BatchTable:
        return BatchTable(
            self.path, StructType([*self.schema]).add(REMOVED_COLUMN, "boolean")
        )
