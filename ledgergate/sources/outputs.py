"""The valid and rejected output tables, written to round-trip losslessly in any file format."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgergate.model import REASON_COLUMNS
from ledgergate.operators.gate import (
    DEFAULT_RULES,
    GateRules,
    union_valid_and_rejected,
    valid_rows,
)
from ledgergate.session import using_defaults
from ledgergate.sources import files
from ledgergate.sources.revisions import RevisionLog

# Save mode for jobs that must not append to an earlier result. It also prevents them from
# replacing existing output unless the caller explicitly passes "overwrite".
ERROR_IF_EXISTS = "errorifexists"
# Subdirectory of the rejected table that holds withdrawn rows, hidden from that table's readers.
QUARANTINE_DIR = "_withdrawn/rows"
# Subdirectory of the valid table that records each rule set used to validate its rows.
RULES_DIR = "_rules"

# Spark's defaults truncate timestamps to milliseconds, and its CSV defaults also trim whitespace
# and mishandle quotes and line breaks.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FORMAT_OPTIONS = {
    "json": TIMESTAMP_OPTIONS,
    "csv": {
        **TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
CACHE_SETTINGS = {
    # Rows are mostly high-cardinality IDs and timestamps, so compression is slow and saves little.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Coalesce small partitions, so that a small input is not written as many tiny files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def write_table(
    rows: DataFrame,
    path: str,
    mode: str = "append",
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    writer = rows.write.mode(mode).format(file_format).partitionBy(*partition_by)
    writer.options(**FORMAT_OPTIONS.get(file_format.lower(), {})).save(str(path))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
    file_names: Sequence[str] = (),
) -> DataFrame:
    """Read a table, or only the given `file_names` in it. The schema is inferred if omitted."""
    options = dict(FORMAT_OPTIONS.get(file_format.lower(), {}))
    if file_format.lower() == "csv":
        # Null is written as an empty field and the empty string as "". The reader distinguishes
        # them only if nullValue is a sentinel that never occurs in the data.
        options["nullValue"] = uuid4().hex
    if file_names:
        options["basePath"] = str(path)
    paths = [files.child(path, name) for name in file_names] or str(path)
    return spark.read.load(paths, file_format, schema, **options)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame while several outputs are written from it, then unpersist it.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    with using_defaults(rows.sparkSession, CACHE_SETTINGS):
        cached_df = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield cached_df
        finally:
            cached_df.unpersist()


@dataclass(frozen=True)
class GateOutputs:
    """Output paths for valid and rejected rows, which share a file format and partitioning."""

    valid_path: str
    rejected_path: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    @classmethod
    def under(cls, base_dir: str, file_format: str = "parquet") -> "GateOutputs":
        return cls(
            files.child(base_dir, "valid"),
            files.child(base_dir, "rejected"),
            file_format,
        )

    def write(
        self,
        valid_df: DataFrame,
        rejected_df: DataFrame,
        mode: str = "append",
        rules: GateRules | None = None,
    ) -> "StoredOutputs":
        """Write the valid rows, then the `rules` that they passed, then the rejected rows.

        The two table writes are not one transaction. To rerun after a failure, use overwrite mode
        or `jobs.deliveries.DeliveryGate`.
        """
        spark = valid_df.sparkSession
        files.require_disjoint_paths(spark, self.valid_path, self.rejected_path)
        self.revisions(spark).finish()
        is_ignored = mode.lower() == "ignore" and files.exists(spark, self.valid_path)
        self.write_like(valid_df, self.valid_path, mode)
        if rules and not is_ignored:
            self._record(spark, rules)
        self.write_like(rejected_df, self.rejected_path, mode)
        return StoredOutputs(spark, self, valid_df.schema, rejected_df.schema)

    def rules(self, spark: SparkSession) -> GateRules:
        """Return the validation rules recorded for these outputs, or the defaults if there are none.

        Raises ValueError if runs with different rules have appended; the caller must then choose.
        """
        rules_dir = files.child(self.valid_path, RULES_DIR)
        names = [
            name
            for name in files.list_names(spark, rules_dir)
            if not files.is_hidden(name)
        ]
        if len(names) > 1:
            raise ValueError(
                f"the outputs were gated by different rules; choose one from {rules_dir}"
            )
        if not names:
            return DEFAULT_RULES
        return GateRules.parse(files.read_text(spark, files.child(rules_dir, names[0])))

    def open(
        self, spark: SparkSession, rules: GateRules | None = None
    ) -> "StoredOutputs":
        """Open the outputs of an earlier run, in a self-describing format such as Parquet or ORC.

        An empty partitioned table has no files to infer a schema from. Its schema is then derived
        from the other tables, and the type of valid amounts from `rules` (default: the recorded ones).
        """
        self.revisions(spark).finish()
        table_dfs = {
            table: read_table(spark, folder, file_format=self.file_format)
            for table, folder in self.folders.items()
            if files.list_data_files(spark, folder)
        }
        paths = (self.valid_path, self.rejected_path)
        if not table_dfs or not all(files.exists(spark, path) for path in paths):
            raise FileNotFoundError(
                f"no outputs in {self.valid_path} and {self.rejected_path}"
            )
        rejected_df = table_dfs.get("rejected") or table_dfs.get("withdrawn")
        if rejected_df is None:
            string_columns = dict.fromkeys(
                ("amount", *REASON_COLUMNS), lit(None).cast("string")
            )
            rejected_df = table_dfs["valid"].withColumns(string_columns)
        valid_df = table_dfs.get("valid") or valid_rows(
            rejected_df, rules or self.rules(spark)
        )
        return StoredOutputs(spark, self, valid_df.schema, rejected_df.schema)

    def write_like(self, rows: DataFrame, path: str, mode: str) -> None:
        """Write rows to any path using the file format and partitioning of these outputs."""
        write_table(rows, path, mode, self.file_format, self.partition_by)

    @property
    def folders(self) -> dict[str, str]:
        quarantine_path = files.child(self.rejected_path, QUARANTINE_DIR)
        return {
            "valid": self.valid_path,
            "rejected": self.rejected_path,
            "withdrawn": quarantine_path,
        }

    def revisions(self, spark: SparkSession) -> RevisionLog:
        return RevisionLog(spark, self.folders)

    def _record(self, spark: SparkSession, rules: GateRules) -> None:
        rules_json = rules.as_json()
        path = files.child(
            self.valid_path, f"{RULES_DIR}/{sha256(rules_json.encode()).hexdigest()}"
        )
        if not files.exists(spark, path):
            files.write_text(spark, path, rules_json)


class ChangeSet(NamedTuple):
    """Changes to one table: the keys of rows to delete (`removed`) and rows to insert (`added`)."""

    removed: DataFrame | None = None
    added: DataFrame | None = None


@dataclass(frozen=True)
class StoredOutputs:
    """Written output tables and the schemas used to read them.

    Every read first recovers any revision that was committed but not fully published.
    """

    spark: SparkSession
    outputs: GateOutputs
    valid_schema: StructType
    rejected_schema: StructType

    def valid(self) -> DataFrame:
        return self._read("valid")

    def rejected(self) -> DataFrame:
        return self._read("rejected")

    def withdrawn(self) -> DataFrame:
        """Read the quarantined rows of withdrawn deliveries, with their prior validation results."""
        return self._read("withdrawn")

    def verdicts(self) -> DataFrame:
        return union_valid_and_rejected(self.valid(), self.rejected())

    def version(self) -> int:
        return self.outputs.revisions(self.spark).version()

    def revise(self, expected_version: int | None = None, **changes: ChangeSet) -> None:
        """Update the `valid`, `rejected` and `withdrawn` tables in one commit; see `RevisionLog`.

        Only files that contain a deleted row are rewritten; they are found by scanning the key
        columns. If the changes are derived from stored rows, pass the version that was read as
        `expected_version`. RevisionConflict is raised if another job has committed since.
        """
        rewrites = {
            table: partial(self._rewrite, table, *change)
            for table, change in changes.items()
        }
        self.outputs.revisions(self.spark).revise(rewrites, expected_version)

    def _rewrite(
        self,
        table: str,
        delete_keys: DataFrame | None,
        inserts_df: DataFrame | None,
        staging_dir: str,
    ) -> list[str]:
        affected_files = (
            [] if delete_keys is None else self._files_holding(table, delete_keys)
        )
        columns = [col(f"`{name}`") for name in self._schema(table).names]
        if affected_files:
            retained_df = self._read(table, affected_files).join(
                delete_keys, delete_keys.columns, "left_anti"
            )
            self.outputs.write_like(retained_df.select(*columns), staging_dir, "append")
        if inserts_df is not None:
            self.outputs.write_like(inserts_df.select(*columns), staging_dir, "append")
        return affected_files

    def _files_holding(self, table: str, keys_df: DataFrame) -> list[str]:
        """Return the relative paths of the files that contain any of the given keys.

        Collecting is safe: the result is bounded by the file listing that the driver already holds.
        """
        key_files_df = self._read(table).select(*keys_df.columns, "_metadata.file_path")
        paths_df = (
            key_files_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file_path")
            .distinct()
        )
        uris = [row.file_path for row in paths_df.collect()]
        file_names = files.to_relative_paths(
            self.spark, self.outputs.folders[table], uris
        )
        if any(
            name.count("/") != len(self.outputs.partition_by) for name in file_names
        ):
            raise ValueError(
                f"the {table} rows are not partitioned by {self.outputs.partition_by}"
            )
        return file_names

    def _schema(self, table: str) -> StructType:
        return self.valid_schema if table == "valid" else self.rejected_schema

    def _read(self, table: str, file_names: Sequence[str] = ()) -> DataFrame:
        self.outputs.revisions(self.spark).finish()
        folder = self.outputs.folders[table]
        schema = self._schema(table)
        if table == "withdrawn" and not files.exists(self.spark, folder):
            return self.rejected().limit(0)
        return read_table(
            self.spark, folder, schema, self.outputs.file_format, file_names
        )
