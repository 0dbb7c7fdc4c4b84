"""Tests that streaming jobs match a single batch run across micro-batches, restarts and crashes."""

import shutil
from decimal import Decimal
from itertools import pairwise
from time import monotonic, sleep

import pytest

from ledgergate import FolderTopic, model
from ledgergate.jobs.publishing import produce
from ledgergate.operators.synth import Damage, Traffic, produce_messages
from ledgergate.sources import tables
from ledgergate.sources.tables import read_parquet, stream_parquet
from ledgergate.streaming.gate import StreamGate
from ledgergate.streaming.ingest import start_ingest
from ledgergate.streaming.positions import AccountPositions
from ledgergate.streaming.producer import start_producer
from ledgergate.streaming.retries import RetryFilter
from ledgergate.streaming.runner import await_all
from ledgergate.streaming.sessions import AccountSessions
from ledgergate.streaming.settlement import SettlementTimes
from ledgergate.streaming.windows import HourlyTotals, RejectAlerts
from tests.awkward import generate_edge_case_rows
from tests.builders import (
    at,
    to_multiset,
    column,
    event,
    message,
    collect_records,
    typed_event,
    write_file,
)
from tests.definitions import assert_matches_reference
from tests.stops import run_with_restarts

JOBS = {
    "stream_window_totals": (HourlyTotals, tables.HISTORY),
    "stream_account_state": (AccountPositions, tables.HISTORY),
    "stream_account_sessions": (AccountSessions, tables.LANDED),
    "stream_settlement_times": (SettlementTimes, tables.LANDED),
    "stream_reject_alerts": (RejectAlerts, tables.MESSAGES),
}


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    return [
        rows[start:end] for start, end in pairwise(len(rows) * n // 3 for n in range(4))
    ]


@pytest.mark.usefixtures("no_broadcast", "frequent_snapshots")
@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_arrival_order_and_batching(
    spark, awkward_dir, tmp_path, name
):
    job_class, table = JOBS[name]
    job = job_class(str(tmp_path / "result"))
    run_with_restarts(
        spark,
        job.start,
        split_into_thirds(generate_edge_case_rows()[table.name]),
        table.schema,
        tmp_path,
        crash_after=1,
    )
    assert_matches_reference(job.read(spark), name, awkward_dir)


def test_stream_gate_deduplicates_across_restarts(spark, awkward_dir, tmp_path):
    messages = generate_edge_case_rows()[tables.MESSAGES.name]
    messages.sort(
        key=lambda row: (row["msg_timestamp"], row["msg_partition"], row["msg_offset"])
    )
    job = StreamGate(str(tmp_path / "valid"), str(tmp_path / "rejected"))
    run_with_restarts(
        spark,
        job.start,
        split_into_thirds(messages),
        model.MESSAGES_SCHEMA,
        tmp_path,
        crash_after=1,
    )
    result_df = job.read(spark).select(
        "msg_partition", "msg_offset", "event_id", "amount", *model.REASON_COLUMNS
    )
    assert_matches_reference(result_df, "stream_quality_gate", awkward_dir)


def test_stream_gate_rejects_duplicate_id_from_older_message(spark, tmp_path):
    job = StreamGate(str(tmp_path / "valid"), str(tmp_path / "rejected"))
    run_with_restarts(
        spark,
        job.start,
        [[message(9, event())], [message(1, event())]],
        model.MESSAGES_SCHEMA,
        tmp_path,
    )
    assert column(job.read(spark), "reason_code", "msg_offset") == [
        "DUPLICATE_EVENT_ID",
        None,
    ]


def test_retries_are_dropped_regardless_of_lateness(spark, awkward_dir, tmp_path):
    landed_rows = generate_edge_case_rows()[tables.LANDED.name]
    job = RetryFilter(str(tmp_path / "events"), str(tmp_path / "side"))
    run_with_restarts(
        spark,
        job.start,
        [landed_rows[::2], landed_rows],
        model.LANDED_SCHEMA,
        tmp_path,
        crash_after=0,
    )
    assert_matches_reference(job.read(spark), "stream_drop_retries", awkward_dir)
    null_key_rows = [
        row
        for row in landed_rows[::2] + landed_rows
        if None in (row["event_id"], row["event_ts"])
    ]
    assert spark.read.parquet(job.side_path).count() == len(null_key_rows) > 0


def test_late_event_merges_two_sessions(spark, tmp_path):
    def make_landed_row(minute: int) -> dict:
        return typed_event(
            event_ts=at(minutes=minute),
            kafka_partition=0,
            kafka_offset=minute,
            kafka_timestamp=at(),
        )

    job = AccountSessions(str(tmp_path / "sessions"))
    run_with_restarts(
        spark,
        job.start,
        [
            [make_landed_row(0), make_landed_row(60), make_landed_row(91)],
            [make_landed_row(30)],
        ],
        model.LANDED_SCHEMA,
        tmp_path,
    )
    sessions = collect_records(job.read(spark), "session_start")
    assert [(row["session_last"], row["messages"]) for row in sessions] == [
        (at(minutes=60), 3),
        (at(minutes=91), 1),
    ]


def test_reassigned_event_is_retracted_from_previous_account(spark, tmp_path):
    def make_entry(entry_id: int, event_number: int, account_id: str) -> dict:
        return typed_event(
            event_number,
            entry_id=entry_id,
            event_ts=at(hours=entry_id),
            account_id=account_id,
            loaded_at=at(),
        )

    first_batch = [make_entry(1, 1, "a"), make_entry(2, 2, "a"), make_entry(3, 3, "b")]
    job = AccountPositions(str(tmp_path / "positions"))
    run_with_restarts(
        spark,
        job.start,
        [first_batch, [make_entry(4, 2, "c"), make_entry(5, 3, "c"), *first_batch]],
        model.HISTORY_SCHEMA,
        tmp_path,
    )
    positions = collect_records(job.read(spark), "account_id")
    actual = [
        (row["account_id"], row["last_event_ts"], row["posted_net"])
        for row in positions
    ]
    assert actual == [("a", at(hours=1), Decimal(10)), ("c", at(hours=5), Decimal(20))]


def test_ingest_is_exactly_once_after_crash(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    messages = [message(offset, event()) for offset in range(9)]

    def start_query(stream, checkpoint):
        return start_ingest(stream, raw_dir, checkpoint)

    run_with_restarts(
        spark,
        start_query,
        split_into_thirds(messages),
        model.MESSAGES_SCHEMA,
        tmp_path,
        crash_after=1,
    )
    # Simulate an uncommitted file left behind by a task of an interrupted write.
    shutil.copy(next(raw_dir.glob("*.parquet")), raw_dir / "part-unfinished.parquet")
    assert column(
        read_parquet(spark, raw_dir, model.LANDED_SCHEMA),
        "kafka_offset",
        "kafka_offset",
    ) == list(range(9))


def test_streaming_producer_resumes_after_batch_producer(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    produce(spark, topic, 3)
    query = start_producer(spark, topic, tmp_path / "checkpoint")
    deadline = monotonic() + 60
    while len(query.recentProgress) < 2 and query.isActive and monotonic() < deadline:
        sleep(0.1)
    query.stop()
    published_df = topic.read_sequenced(spark).where("msg_sequence < 7")
    expected_df = produce_messages(
        spark.range(7).toDF("seq"), Traffic(), Damage()
    ).select("msg_value")
    assert to_multiset(
        published_df.selectExpr("string(msg_value) as msg_value")
    ) == to_multiset(expected_df)
    assert published_df.select(*model.MESSAGE_POSITION_COLUMNS).distinct().count() == 7


def test_late_arriving_earlier_pending_event_changes_matched_settlement(
    spark, tmp_path
):
    def make_landed_row(event_number: int, status: str, **time_offset) -> dict:
        return typed_event(
            event_number,
            status=status,
            event_ts=at(**time_offset),
            kafka_partition=0,
            kafka_offset=0,
        )

    first_batch = [
        make_landed_row(1, "POSTED", hours=1),
        make_landed_row(1, "POSTED", hours=5),
        make_landed_row(1, "PENDING", hours=2),
    ]
    first_batch += [
        make_landed_row(2, "POSTED", hours=72),
        make_landed_row(2, "FAILED", hours=72),
        make_landed_row(3, "POSTED", hours=72, seconds=1),
    ]
    second_batch = [
        make_landed_row(event_number, "PENDING") for event_number in (1, 2, 3)
    ]
    job = SettlementTimes(str(tmp_path / "waits"))
    run_with_restarts(
        spark, job.start, [first_batch, second_batch], model.LANDED_SCHEMA, tmp_path
    )
    settlements = [
        (row["settled_status"], row["wait_seconds"])
        for row in collect_records(job.read(spark), "event_id")
    ]
    assert settlements == [("POSTED", 3600), ("FAILED", 72 * 3600), (None, None)]


@pytest.mark.parametrize(
    "name",
    ["stream_account_state", "stream_account_sessions", "stream_settlement_times"],
)
def test_micro_batch_does_not_rescan_stored_events(spark, tmp_path, name):
    job_class, table = JOBS[name]

    def make_row(seq: int, status: str) -> dict:
        position_fields = {"entry_id": seq, "kafka_partition": 0, "kafka_offset": seq}
        return typed_event(status=status, event_ts=at(minutes=seq), **position_fields)

    def start_query(stream, checkpoint):
        return job_class(str(tmp_path / "result")).start(stream, checkpoint)

    run_with_restarts(
        spark, start_query, [[make_row(0, "PENDING")]], table.schema, tmp_path
    )
    # Only the positions table (one row per account) may be reread, so corrupt all other data files.
    stored_files = [
        path
        for path in (tmp_path / "result").rglob("*.parquet")
        if "positions" not in path.parts
    ]
    for path in stored_files:
        path.write_bytes(b"made unreadable for the test")
    write_file(tmp_path / "inbox", "later", [make_row(1, "POSTED")], table.schema)
    await_all(
        start_query(
            stream_parquet(spark, tmp_path / "inbox", table.schema),
            str(tmp_path / "checkpoint"),
        )
    )
    assert stored_files and list((tmp_path / "result").rglob("batch=1/_SUCCESS"))
