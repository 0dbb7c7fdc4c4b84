"""Crash-recoverable writes that span multiple tables.

New files are written to hidden staging directories, committed by a small manifest file, and then
moved into place. A failure before the commit changes nothing; after it, recovery replays the moves.
The tables remain plain directories that any reader can use. No file is overwritten or deleted.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from ledgergate.sources import files

REVISIONS, JOB = "_revisions", "_JOB"
# Suffixes of a revision's two log files: its manifest, and the marker written once it is published.
COMMITTED, PUBLISHED = ".committed", ".published"
# Writes a table's new files to the given staging directory and returns the superseded file names.
Rewrite = Callable[[str], Sequence[str]]


class RevisionConflict(RuntimeError):
    """Another job committed a revision first. This job changed nothing and is safe to retry."""


@dataclass(frozen=True)
class RevisionLog:
    """A commit log for swapping data files across multiple tables.

    `folders` maps table names to directories, and the log is stored under the first one.
    Superseded files are archived under REVISIONS in their table's directory as an audit trail.

    Commits use optimistic concurrency control: a revision commits by creating the manifest named
    after the next version number, so of two jobs that start from the same `version`, only one succeeds.
    """

    spark: SparkSession
    folders: Mapping[str, str]

    def version(self) -> int:
        """Return the number of committed revisions. Call this before reading the rows to change."""
        return len(self.committed())

    def revise(
        self, rewrites: Mapping[str, Rewrite], expected_version: int | None = None
    ) -> None:
        """Commit and publish a revision, or raise RevisionConflict if `expected_version` is stale."""
        version = self.version() if expected_version is None else expected_version
        self.finish()
        if (current_version := self.version()) != version:
            raise RevisionConflict(
                f"{self._log} went from {version} to {current_version} revisions"
            )
        attempt_id = f"{version:08}-{uuid4().hex}"
        table_files = {}
        for table, rewrite in rewrites.items():
            staging_dir = self._hidden(table, attempt_id, "new")
            superseded = sorted(rewrite(staging_dir))
            table_files[table] = {
                "superseded": superseded,
                "new": files.list_data_files(self.spark, staging_dir),
            }
        manifest = json.dumps({"attempt": attempt_id, "tables": table_files}, indent=1)
        try:
            files.write_text(self.spark, self._entry(version, COMMITTED), manifest)
        except FileExistsError as error:
            raise RevisionConflict(
                f"another job took number {version} in {self._log}"
            ) from error
        self._publish(version)

    def finish(self) -> None:
        """Publish the latest revision if an interrupted job committed it but did not publish it."""
        latest = self.version() - 1
        if latest >= 0 and not files.exists(self.spark, self._entry(latest, PUBLISHED)):
            self._publish(latest)

    def committed(self) -> list[str]:
        """Return the file names of the committed manifests, oldest first."""
        names = files.list_names(self.spark, self._log)
        return sorted(name for name in names if name.endswith(COMMITTED))

    def _publish(self, version: int) -> None:
        """Archive superseded files before moving new ones in, so that readers never see duplicates.

        Any move may already have been made by an interrupted job or a reader recovering this revision.
        """
        manifest = json.loads(
            files.read_text(self.spark, self._entry(version, COMMITTED))
        )
        for table, file_names in manifest["tables"].items():
            # Object stores rename by copying, so an interrupted attempt may have left a target behind.
            archive_dir = self._hidden(
                table, manifest["attempt"], f"superseded-{uuid4().hex}"
            )
            for name in file_names["superseded"]:
                with suppress(FileNotFoundError):
                    self._move(name, self.folders[table], archive_dir)
        for table, file_names in manifest["tables"].items():
            staging_dir = self._hidden(table, manifest["attempt"], "new")
            for name in file_names["new"]:
                with suppress(FileExistsError):
                    self._move(name, staging_dir, self.folders[table])
        files.touch(self.spark, self._entry(version, PUBLISHED))

    def _move(self, name: str, source_dir: str, target_dir: str) -> None:
        files.move(
            self.spark, files.child(source_dir, name), files.child(target_dir, name)
        )

    @property
    def _log(self) -> str:
        return files.child(next(iter(self.folders.values())), REVISIONS)

    def _entry(self, version: int, suffix: str) -> str:
        return files.child(self._log, f"{version:08}{suffix}")

    def _hidden(self, table: str, attempt_id: str, name: str) -> str:
        return files.child(self.folders[table], f"{REVISIONS}/{attempt_id}/{name}")


def write_once(
    target_dir: str,
    inputs: Sequence[DataFrame],
    settings: object,
    write_fn: Callable[[str], None],
) -> None:
    """Call `write_fn` to write tables to a staging directory, then move them into `target_dir`.

    Idempotent: a rerun with the same input files and `settings` completes an interrupted write and
    is otherwise a no-op. Raises FileExistsError if `target_dir` contains any other output.
    """
    spark = inputs[0].sparkSession
    manifest_path = files.child(target_dir, JOB)
    job_hash = sha256(repr([*map(_fingerprint, inputs), settings]).encode()).hexdigest()
    if not files.exists(spark, manifest_path):
        if not all(map(files.is_hidden, files.list_names(spark, target_dir))):
            raise FileExistsError(f"{target_dir} is not empty")
        attempt_id = f"_attempt-{uuid4().hex}"
        write_fn(files.child(target_dir, attempt_id))
        files.write_text(
            spark, manifest_path, json.dumps({"job": job_hash, "attempt": attempt_id})
        )
    manifest = json.loads(files.read_text(spark, manifest_path))
    if manifest["job"] != job_hash:
        raise FileExistsError(
            f"{target_dir} was written from other input or with other settings"
        )
    staging_dir = files.child(target_dir, manifest["attempt"])
    for table in files.list_names(spark, staging_dir):
        files.move(
            spark, files.child(staging_dir, table), files.child(target_dir, table)
        )


def _fingerprint(rows: DataFrame) -> int:
    """Hash each input file's path, size and modification time, or the query plan if there are none."""
    paths = list(map(unquote, rows.inputFiles()))
    if not paths:
        return rows.semanticHash()
    files_df = rows.sparkSession.read.format("binaryFile").load(paths)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
