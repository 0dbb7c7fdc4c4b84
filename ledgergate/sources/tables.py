"""Source tables in a data directory, read with their declared schemas."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType

from ledgergate import model
from ledgergate.session import require_utc, use_utc
from ledgergate.sources import files

# Caps the micro-batch size, which limits how much is reprocessed after a stream is interrupted.
MAX_BYTES_PER_BATCH = 256 * 2**30
ROW_GROUP_BYTES = 128 * 2**20


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return require_utc(spark).read.schema(schema).parquet(str(path))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a streaming source."""
    path = str(path)
    if files.is_file(spark, path):
        # Spark streams only from directories and globs, so turn the file name into a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = require_utc(spark).readStream.schema(schema)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path)


def create_values_df(
    spark: SparkSession, column_name: str, values: Sequence
) -> DataFrame:
    """Create a DataFrame with one row per value, such as the rows a report must always include."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column_name)
    )


@dataclass(frozen=True)
class Table:
    """A table stored in a data directory as `<name>.parquet`, either a file or a directory.

    A single file can have fewer row groups than there are cores and still be expensive to process.
    If `task_bytes` (the target input size per task) is set, such a file is repartitioned across cores.

    These tables are the entry point for named queries, so reading one sets the session time zone
    to UTC. Jobs and operators only validate the time zone.
    """

    name: str
    schema: StructType
    task_bytes: int | None = None

    def path(self, data_dir: str) -> str:
        return files.child(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        df = read_parquet(use_utc(spark), self.path(data_dir), self.schema)
        return self._on_all_cores(df, data_dir)

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read with the files' own schema, so missing columns are detected and extra ones are kept."""
        return self._on_all_cores(
            use_utc(spark).read.parquet(self.path(data_dir)), data_dir
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        df = stream_parquet(use_utc(spark), self.path(data_dir), self.schema)
        return self._on_all_cores(df, data_dir)

    def _on_all_cores(self, df: DataFrame, data_dir: str) -> DataFrame:
        spark, path = df.sparkSession, self.path(data_dir)
        if not self.task_bytes or not files.is_file(spark, path):
            return df
        num_cores = spark.sparkContext.defaultParallelism
        file_size = files.size(spark, path)
        num_partitions = min(num_cores, file_size // self.task_bytes)
        if num_partitions < 2 or file_size >= num_cores * ROW_GROUP_BYTES:
            return df
        return df.repartition(num_partitions, self.schema.names[0])


MESSAGES = Table("txn_messages", model.MESSAGES_SCHEMA)
LANDED = Table("txn_landed", model.LANDED_SCHEMA)
FEED = Table("txn_feed", model.FEED_SCHEMA, task_bytes=2**21)
CORRECTIONS = Table("txn_corrections", model.CORRECTIONS_SCHEMA)
HISTORY = Table("txn_history", model.HISTORY_SCHEMA)
OUTBOX = Table("txn_outbox", model.OUTBOX_SCHEMA)
ACCOUNTS = Table("bank_accounts", model.ACCOUNTS_SCHEMA)
ALL = (MESSAGES, LANDED, FEED, CORRECTIONS, HISTORY, OUTBOX, ACCOUNTS)

# MESSAGES with higher parallelism, for queries that parse JSON payloads rather than just metadata.
PAYLOADS = replace(MESSAGES, task_bytes=2**19)
