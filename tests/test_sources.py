"""Tests for output directories, topics, keyed tables and scratch space."""

import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, spark_partition_id, struct, to_json, when
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from ledgergate import BrokerTopic, FolderTopic, GateOutputs, model, split_events
from ledgergate.jobs.publishing import produce
from ledgergate.operators.decode import to_raw_rows
from ledgergate.plans import publishing
from ledgergate.reports.arrival import offset_gaps
from ledgergate.session import using
from ledgergate.sources import scratch
from ledgergate.sources.batches import KeyedTable
from ledgergate.sources.tables import OUTBOX
from ledgergate.streaming.ingest import start_ingest
from ledgergate.streaming.runner import run_until_idle
from tests.builders import START, at, to_multiset, event, feed, make_df, collect_records

# Synthetic edge-case strings that file formats often fail to round-trip.
MEMOS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a,"b"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "\\N",
    "null",
    "#a",
    "🧾",
]


@pytest.fixture(scope="module")
def split(spark):
    statuses = ("POSTED", 'ON "HOLD",\nSEE NOTE')
    events = [
        event(2 * n + m, status=status, memo=memo, received_at=at(microseconds=1))
        for n, memo in enumerate(MEMOS)
        for m, status in enumerate(statuses)
    ]
    return [
        scratch.materialize(df) for df in split_events(feed(spark, events), ["row_id"])
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_outputs_round_trip_unchanged(split, tmp_path, file_format):
    stored = GateOutputs.under(tmp_path, file_format).write(*split)
    assert [to_multiset(stored.valid()), to_multiset(stored.rejected())] == [
        to_multiset(df) for df in split
    ]


def test_save_mode_applies_to_both_outputs(split, tmp_path):
    outputs = GateOutputs.under(tmp_path)
    for mode, expected_copies in (
        ("append", 1),
        ("append", 2),
        ("ignore", 2),
        ("overwrite", 1),
    ):
        stored = outputs.write(*split, mode)
        assert (
            stored.valid().count()
            == stored.rejected().count()
            == expected_copies * len(MEMOS)
        )
    with pytest.raises(AnalysisException):
        outputs.write(*split, "errorifexists")


def test_outputs_can_be_partitioned_but_not_nested(split, tmp_path):
    GateOutputs(
        tmp_path / "valid", tmp_path / "rejected", partition_by=["source"]
    ).write(*split)
    assert (tmp_path / "valid" / "source=atm").is_dir()
    with pytest.raises(ValueError, match="separate"):
        GateOutputs(tmp_path / "all", tmp_path / "all" / "rejected").write(*split)


def test_folder_topic_assigns_each_key_to_one_partition(spark, awkward_dir):
    partitions_by_key = defaultdict(set)
    for row in collect_records(publishing.keyed_publish(spark, awkward_dir)):
        partitions_by_key[row["msg_key"]].add(row["msg_partition"])
    assert len(partitions_by_key.pop(None, {0, 1})) > 1
    assert {len(partitions) for partitions in partitions_by_key.values()} == {1}
    assert len(set.union(*partitions_by_key.values())) > 1


def test_single_large_file_is_repartitioned_across_cores(spark, data_dir):
    repartitioned_df = replace(OUTBOX, task_bytes=1024).read(spark, data_dir)
    assert (
        repartitioned_df.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert to_multiset(repartitioned_df) == to_multiset(OUTBOX.read(spark, data_dir))


def test_produce_resumes_folder_topic_sequence(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for count in (0, 3, 2):
        produce(spark, topic, count)
    published = collect_records(topic.read_sequenced(spark), "msg_sequence")
    assert [row["msg_sequence"] for row in published] == [0, 1, 2, 3, 4]
    assert len({row["msg_value"] for row in published}) == 5


@pytest.mark.parametrize("least_task_messages", [16, 100_000], ids=["sliced", "whole"])
def test_publishing_twice_keeps_partition_offsets_contiguous(
    spark, tmp_path, least_task_messages
):
    topic = FolderTopic(
        str(tmp_path / "topic"), least_task_messages=least_task_messages
    )
    row_id = col("id")
    key = when(row_id % 2 == 0, "busy").when(row_id % 3 == 0, row_id.cast("string"))
    for payload in "ab":
        messages_df = spark.range(0, 1000, 5).withColumns(
            {"msg_key": key, "msg_value": lit(payload)}
        )
        topic.publish(messages_df.repartition(3), "id")

    offsets_by_partition = defaultdict(list)
    for row in collect_records(
        topic.read_sequenced(spark), "msg_value", "msg_sequence"
    ):
        offsets_by_partition[row["msg_partition"]].append(row["msg_offset"])
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert sum(map(len, offsets_by_partition.values())) == 400
    assert offset_gaps(to_raw_rows(topic.read(spark))).count() == 0


class KeyValueTable:
    """Test wrapper around a KeyedTable with string keys and integer values."""

    def __init__(self, spark, path: Path):
        self.spark = spark
        self.table = KeyedTable(
            str(path), StructType.fromDDL("key string, value int"), ["key"]
        )

    def upsert(self, number: int, **values) -> None:
        rows = [
            {"key": key, "value": value, "removed": value is None}
            for key, value in values.items()
        ]
        self.table.upsert(
            make_df(self.spark, rows, "key string, value int, removed boolean"), number
        )

    def content(self, **options) -> dict:
        return {
            row["key"]: row["value"]
            for row in collect_records(self.table.read(self.spark, **options))
        }


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path):
    kv_table = KeyValueTable(spark, tmp_path / "table")
    assert kv_table.content() == {}
    kv_table.upsert(0, a=1, b=2, c=3)
    kv_table.upsert(1, c=9)
    kv_table.upsert(1, a=5, b=None)
    assert kv_table.content() == {"a": 5, "c": 3}
    assert kv_table.content(before=1) == {"a": 1, "b": 2, "c": 3}
    assert kv_table.content(
        matching=make_df(spark, [{"key": "c"}] * 2, "key string")
    ) == {"c": 3}


def test_keyed_table_reads_from_latest_complete_snapshot(
    spark, frequent_snapshots, tmp_path
):
    kv_table = KeyValueTable(spark, tmp_path)
    kv_table.upsert(0, a=1, b=2, c=3, d=4)
    kv_table.upsert(1, a=None)
    for _ in ("first try", "replay"):
        kv_table.upsert(2, b=None, c=5)
    kv_table.upsert(3, e=6)
    expected = {"c": 5, "d": 4, "e": 6}
    assert kv_table.content() == expected
    assert {
        Path(file).parent.name for file in kv_table.table.read(spark).inputFiles()
    } == {"batch=2", "batch=3"}

    # Simulate a crash that leaves an empty directory for the next snapshot.
    (tmp_path / "batch=4").mkdir()
    assert kv_table.content() == expected


def test_keyed_table_cleans_up_only_batches_it_wrote(
    spark, frequent_snapshots, tmp_path
):
    KeyValueTable(spark, tmp_path).upsert(0, a=0)
    kv_table = KeyValueTable(spark, tmp_path)
    for batch_id in range(1, 7):
        kv_table.upsert(batch_id, b=batch_id)
    assert sorted(path.name for path in tmp_path.glob("batch=*")) == [
        f"batch={n}" for n in (0, 4, 5, 6)
    ]
    assert kv_table.content() == {"a": 0, "b": 6}


def test_large_keyed_table_is_not_rewritten_for_small_upserts(
    spark, frequent_snapshots, monkeypatch, tmp_path
):
    monkeypatch.setattr("ledgergate.sources.batches.SMALL_TABLE_BYTES", 0)
    kv_table = KeyValueTable(spark, tmp_path)
    kv_table.upsert(0, **{f"key {n}": n for n in range(20_000)})
    for batch_id in (1, 2):
        kv_table.upsert(batch_id, a=batch_id)
    assert spark.read.parquet(str(tmp_path / "batch=2")).count() == 1
    assert len(kv_table.content()) == 20_001


def test_jobs_reject_non_utc_session_time_zone(spark, tmp_path):
    with using(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        with pytest.raises(ValueError, match="UTC"):
            FolderTopic(str(tmp_path)).read(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    scratch_dir = scratch.create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_session = SimpleNamespace(sparkContext=fake_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(fake_session, "test")


def fake_connector():
    """Return a fake Kafka data source that treats the bootstrap servers as a directory of JSON Lines files."""

    def get_log_path(options) -> Path:
        return Path(options["kafka.bootstrap.servers"]) / (
            options.get("topic") or options["subscribe"]
        )

    class Writer(DataSourceWriter):
        def __init__(self, log_path: Path):
            self.log = log_path

        def write(self, rows):
            with self.log.open("a") as log_file:
                log_file.write(
                    "".join(json.dumps([row.key, row.value]) + "\n" for row in rows)
                )
            return WriterCommitMessage()

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, log_path: Path, sent_at):
            self.log, self.sent = log_path, sent_at

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": len(self.log.read_text().splitlines())}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            lines = list(enumerate(map(json.loads, self.log.read_text().splitlines())))
            return iter(
                [
                    (
                        key.encode(),
                        value.encode(),
                        self.log.name,
                        0,
                        offset,
                        self.sent,
                        0,
                    )
                    for offset, (key, value) in lines[start["offset"] : end["offset"]]
                ]
            )

    sent_at = START

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "fake_broker"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def writer(self, schema, overwrite):
            return Writer(get_log_path(self.options))

        def simpleStreamReader(self, schema):
            return Reader(get_log_path(self.options), sent_at)

    return Connector


def test_broker_topic_is_published_in_order_and_ingested_exactly_once(spark, tmp_path):
    spark.dataSource.register(fake_connector())
    topic = BrokerTopic(
        str(tmp_path), "payments", connector="fake_broker", messages_per_instalment=12
    )
    raw_path = str(tmp_path / "raw")
    checkpoint = str(tmp_path / "checkpoint")
    for start_id in (0, 20):
        ids_df = spark.range(start_id, start_id + 20).repartition(3)
        payload = to_json(struct(col("id").cast("string").alias("amount")))
        topic.publish(
            ids_df.select(
                "id", lit("acct-1").alias("msg_key"), payload.alias("msg_value")
            ),
            "id",
        )
        messages_df = topic.subscribe(spark, checkpoint, latest=False).messages
        run_until_idle(
            start_ingest(messages_df, raw_path, checkpoint, every="100 milliseconds")
        )
    landed_rows = collect_records(
        spark.read.schema(model.LANDED_SCHEMA).parquet(raw_path), "kafka_offset"
    )
    assert [(row["kafka_offset"], row["amount"]) for row in landed_rows] == [
        (n, n) for n in range(40)
    ]
