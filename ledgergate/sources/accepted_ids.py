"""An index of the accepted table's ids, so that looking up new ids never shuffles the history.

The index is a bucketed table in a hidden folder of the accepted table. A manifest lists the files
that it covers. Each use first indexes any files added since the last update, by any writer.
As elsewhere in Spark, data files are assumed to be immutable.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, lower, struct

from ledgergate import model
from ledgergate.session import using_defaults, get_shuffle_partitions
from ledgergate.sources import files

INDEX, ANY_CASE_INDEX = "_ids", "_ids_any_case"
# Each append adds one file to every bucket. Beyond this many appends, the index is compacted.
MAX_ADDITIONS = 64
# Each bucket is read by one task. Beyond this average size, the bucket count is doubled.
MAX_BUCKET_BYTES = 2**28
# AQE measures the size of each bucket's lookup ids. Up to this threshold it uses a shuffled hash
# join, which streams the index without sorting it; above it, it uses a sort-merge join.
LOOKUP_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


@dataclass(frozen=True)
class AcceptedIds:
    """The `event_id` and `entry_id` of accepted rows, and their maximum entry id."""

    rows: DataFrame
    buckets: int
    last_entry_id: int | None
    key: Column

    def first_entries(self, events: DataFrame) -> DataFrame:
        """Return one row per previously accepted id in `events`, with its first `known_entry_id`.

        Only the distinct lookup ids are shuffled, to match the index's bucketing. A
        case-insensitive index returns them in lower case.
        """
        # AQE only uses statistics from a shuffle that feeds the join directly. Grouping by a struct
        # stops Spark from collapsing the two shuffles into one before the aggregation.
        distinct_ids = events.select(struct(self.key).alias("asked")).distinct()
        lookup_ids = distinct_ids.select("asked.*").repartition(
            self.buckets, "event_id"
        )
        matched = self.rows.join(lookup_ids, "event_id", "left_semi")
        return matched.groupBy("event_id").agg(
            F.min("entry_id").alias("known_entry_id")
        )


@dataclass(frozen=True)
class _Manifest:
    buckets: int
    generation: str = field(default_factory=lambda: uuid4().hex)
    covered: list[str] = field(default_factory=list)
    additions: int = 0
    last_entry_id: int | None = None


@contextmanager
def accepted_ids(
    spark: SparkSession,
    accepted_path: str,
    buckets: int | None = None,
    ignore_case: bool = False,
) -> Iterator[AcceptedIds]:
    """Update and yield the index of an accepted table. Only one job may use it at a time.

    The index is rebuilt if an indexed file is missing, for example after an erasure, or if
    `buckets` differs from the stored count. By default the bucket count starts at the number of
    shuffle partitions and grows with the index. Retrying an interrupted append only duplicates
    rows, which does not affect lookups. Case-insensitive lookups use a separate index.
    """
    index_folder = files.child(accepted_path, ANY_CASE_INDEX if ignore_case else INDEX)
    key = (lower if ignore_case else col)("event_id").alias("event_id")
    manifest_folder = files.child(index_folder, "manifests")
    versions = sorted(
        name
        for name in files.list_names(spark, manifest_folder)
        if not files.is_hidden(name)
    )
    data_files = files.list_data_files(spark, accepted_path)
    manifest = _Manifest(buckets or get_shuffle_partitions(spark))
    if versions:
        stored = _Manifest(
            **json.loads(
                files.read_text(spark, files.child(manifest_folder, versions[-1]))
            )
        )
        if buckets in (None, stored.buckets) and set(stored.covered) <= set(data_files):
            manifest = stored

    if new_files := sorted(set(data_files) - set(manifest.covered)):
        paths = [files.child(accepted_path, name) for name in new_files]
        entries = (
            spark.read.schema(model.HISTORY_SCHEMA)
            .parquet(*paths)
            .select(key, "entry_id")
        )
        manifest = _append_entries(entries, index_folder, manifest)
        target_buckets = buckets or _required_bucket_count(
            spark, index_folder, manifest
        )
        if manifest.additions > MAX_ADDITIONS or target_buckets > manifest.buckets:
            manifest = _compact_index(spark, index_folder, manifest, target_buckets)
        manifest_path = files.child(manifest_folder, f"{len(versions):08}.json")
        files.write_text(
            spark,
            manifest_path,
            json.dumps(asdict(replace(manifest, covered=data_files))),
        )
    with (
        _bucketed_table(spark, index_folder, manifest) as table,
        using_defaults(spark, LOOKUP_SETTINGS),
    ):
        yield AcceptedIds(
            spark.table(table), manifest.buckets, manifest.last_entry_id, key
        )


def _append_entries(
    entries: DataFrame, index_folder: str, manifest: _Manifest
) -> _Manifest:
    with _bucketed_table(entries.sparkSession, index_folder, manifest) as table:
        _min_entry_per_event(entries).repartition(
            manifest.buckets, "event_id"
        ).write.insertInto(table)
    [max_entry_id] = entries.agg(
        greatest(F.max("entry_id"), lit(manifest.last_entry_id))
    ).first()
    return replace(
        manifest, additions=manifest.additions + 1, last_entry_id=max_entry_id
    )


def _required_bucket_count(
    spark: SparkSession, index_folder: str, manifest: _Manifest
) -> int:
    size_bytes = files.size(spark, files.child(index_folder, manifest.generation))
    buckets = manifest.buckets
    while size_bytes > buckets * MAX_BUCKET_BYTES:
        buckets *= 2
    return buckets


def _compact_index(
    spark: SparkSession, index_folder: str, manifest: _Manifest, buckets: int
) -> _Manifest:
    """Rewrite the index as a new generation with one file per bucket.

    `buckets` must be a multiple of the current count, so that each new bucket comes from a single
    old one. One task reads each old bucket, and no shuffle is needed.
    """
    compacted = replace(manifest, buckets=buckets, generation=uuid4().hex, additions=1)
    with (
        _bucketed_table(spark, index_folder, manifest) as old_table,
        _bucketed_table(spark, index_folder, compacted) as new_table,
    ):
        _min_entry_per_event(spark.table(old_table)).write.insertInto(new_table)
    return compacted


def _min_entry_per_event(entries: DataFrame) -> DataFrame:
    return entries.groupBy("event_id").agg(F.min("entry_id"))


@contextmanager
def _bucketed_table(
    spark: SparkSession, index_folder: str, manifest: _Manifest
) -> Iterator[str]:
    """Register the index as an external table and yield its name.

    Spark only reads bucketing metadata from its catalog. The table is dropped on exit, but its
    files are kept.
    """
    name = f"accepted_ids_{uuid4().hex}"
    buckets = manifest.buckets
    folder = files.child(index_folder, manifest.generation)
    files.make_folder(spark, folder)
    location = files.resolve_hadoop_path(spark, folder)[1].toString()
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} (event_id string, entry_id long) USING parquet "
        f"CLUSTERED BY (event_id) SORTED BY (event_id) INTO {buckets} BUCKETS LOCATION '{escaped_location}'"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")
