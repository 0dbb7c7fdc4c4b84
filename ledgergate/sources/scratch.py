"""Scratch space in the folder that the cluster shares, named by `spark.checkpoint.dir`."""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgergate.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory accessible to all executors. It is deleted when Spark exits."""
    scratch_dir = files.child(_get_checkpoint_dir(spark), f"{prefix}-{uuid4().hex}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table, which survives executor loss, and read it back."""
    return ScratchTable(df).rows


class ScratchTable:
    """A materialized table that an iterative job can release once a later iteration replaces it.

    The aggregates in `metrics` are observed during the write, without an extra pass, and their
    values are stored in `measured`.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        self._spark = df.sparkSession
        self._folder = create_scratch_folder(self._spark, "table")
        path = files.child(self._folder, "rows")
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        (
            df.observe(observation, *metric_columns) if metric_columns else df
        ).write.parquet(path)
        self.measured = observation.get if metric_columns else {}
        self.rows = self._spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the table. Any DataFrame derived from `rows` must already be materialized."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgergate-"))
    return sc.getCheckpointDir()
