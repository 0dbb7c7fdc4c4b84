"""Tests for topic subscriptions, ingest receipts, and seeding the stream gate with known IDs."""

import pytest

from ledgergate import FolderTopic, GateRules, model
from ledgergate.session import using
from ledgergate.sources.topics import BrokerTopic
from ledgergate.streaming.gate import StreamGate, read_seen_ids
from ledgergate.streaming.ingest import start_ingest
from ledgergate.streaming.receipts import ReceiptedIngest, aggregate_receipts
from ledgergate.streaming.runner import await_all
from tests.builders import at, column, event, message, typed_event, uuid, write_file
from tests.stops import run_with_restarts, delete_last_commit


def send_messages(
    topic: FolderTopic, *positions: tuple[int, int], payload: str | None = "{}"
) -> None:
    rows = [
        message(offset, payload, msg_partition=partition)
        for partition, offset in positions
    ]
    write_file(
        topic.path, "-".join(map(str, positions[0])), rows, model.MESSAGES_SCHEMA
    )


def positions(raw_df) -> list[tuple[int, int]]:
    return sorted(map(tuple, raw_df.select(*model.LANDED_POSITION_COLUMNS).collect()))


def test_starting_offsets_are_persisted_before_first_run(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    raw_path = tmp_path / "raw"
    checkpoint = tmp_path / "checkpoint"
    send_messages(topic, (0, 3), (0, 7), (1, 2))
    assert topic.subscribe(spark, checkpoint).joined_after == {0: 7, 1: 2}
    send_messages(topic, (0, 8), (2, 0))
    subscription = topic.subscribe(spark, checkpoint, latest=False)
    await_all(start_ingest(subscription.messages, raw_path, checkpoint))
    assert positions(spark.read.parquet(str(raw_path))) == [(0, 8), (2, 0)]


def test_subscribing_with_existing_checkpoint_skips_no_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    raw_path = tmp_path / "raw"
    checkpoint = tmp_path / "checkpoint"
    send_messages(topic, (0, 0))
    await_all(start_ingest(topic.stream(spark), raw_path, checkpoint))
    send_messages(topic, (0, 1))
    await_all(
        start_ingest(topic.subscribe(spark, checkpoint).messages, raw_path, checkpoint)
    )
    assert positions(spark.read.parquet(str(raw_path))) == [(0, 0), (0, 1)]


def test_each_partition_starts_at_first_offset_at_or_after_timestamp(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    raw_path = tmp_path / "raw"
    checkpoint = tmp_path / "checkpoint"
    hours = {(0, 1): 0, (0, 4): 2, (0, 5): 1, (1, 7): 1, (2, 0): 3}
    backlog = [
        message(o, "{}", msg_partition=p, msg_timestamp=at(hours=hour))
        for (p, o), hour in hours.items()
    ]
    write_file(topic.path, "backlog", backlog, model.MESSAGES_SCHEMA)
    assert topic.subscribe(
        spark, checkpoint, latest=False, since=at(hours=2)
    ).joined_after == {0: 3, 1: 7, 2: -1}
    send_messages(topic, (1, 8))
    await_all(
        start_ingest(
            topic.subscribe(spark, checkpoint, since=at()).messages,
            raw_path,
            checkpoint,
        )
    )
    assert positions(spark.read.parquet(str(raw_path))) == [
        (0, 4),
        (0, 5),
        (1, 8),
        (2, 0),
    ]


def test_broker_topic_sets_starting_timestamp_options(monkeypatch):
    monkeypatch.setattr(BrokerTopic, "stream", lambda topic, _: topic.options)
    options = (
        BrokerTopic("nowhere:9092", "transactions")
        .subscribe(None, "", since=at(microseconds=1))
        .messages
    )
    assert options == {
        "startingTimestamp": "1772323200001",
        "startingOffsetsByTimestampStrategy": "latest",
    }


def test_receipts_reconcile_with_raw_table_after_crashes_and_replays(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    checkpoint = tmp_path / "checkpoint"
    job = ReceiptedIngest(str(tmp_path / "raw"), str(tmp_path / "receipts"))

    def run_ingest() -> None:
        await_all(job.start(topic.subscribe(spark, checkpoint), checkpoint))

    send_messages(topic, (0, 4))
    run_ingest()
    send_messages(topic, (0, 5), (0, 9), (1, 0), payload='{"amount":1}')
    run_ingest()
    # Simulate a crash after writing the micro-batch's rows but before writing its receipts.
    delete_last_commit(checkpoint)
    for receipt_file in tmp_path.glob("receipts/batch=1/*.parquet"):
        receipt_file.unlink()
    assert [row.stated for row in job.discrepancies(spark).collect()] == [None, None]
    send_messages(topic, (0, 10), payload="junk")
    send_messages(topic, (0, 11), payload=None)
    run_ingest()
    delete_last_commit(checkpoint)
    run_ingest()

    assert positions(job.raw(spark)) == [(0, 5), (0, 9), (0, 10), (0, 11), (1, 0)]
    assert column(job.receipts(spark), "batch", "batch") == [1, 1, 2]
    totals = sorted(map(tuple, aggregate_receipts(job.receipts(spark)).collect()))
    assert totals == [(0, 4, 5, 11, 4, 2, 28), (1, None, 0, 0, 1, 0, 12)]
    assert job.discrepancies(spark).isEmpty()


def test_known_ids_are_rejected_from_first_micro_batch_and_migrate_with_state(
    spark, tmp_path
):
    def run_stream_gate(
        base_dir, known_ids_path, *batches: list[dict]
    ) -> list[str | None]:
        job = StreamGate(
            str(base_dir / "valid"), str(base_dir / "rejected"), str(known_ids_path)
        )
        run_with_restarts(spark, job.start, batches, model.MESSAGES_SCHEMA, base_dir)
        return column(job.read(spark), "reason_code", "msg_offset")

    accepted_path = tmp_path / "accepted"
    old_dir = tmp_path / "old"
    write_file(
        accepted_path,
        "first",
        [typed_event(1), typed_event(1), typed_event(2)],
        model.HISTORY_SCHEMA,
    )
    first_batch = [
        message(0, event(1)),
        message(1, event(3)),
        message(2, event(event_id="junk")),
    ]
    assert run_stream_gate(old_dir, accepted_path, first_batch) == [
        model.DUPLICATE_ID_CODE,
        None,
        "INVALID_EVENT_ID",
    ]
    write_file(accepted_path, "appended", [typed_event(4)], model.HISTORY_SCHEMA)
    assert run_stream_gate(old_dir, accepted_path, first_batch, [message(3, event(4))])[
        3:
    ] == [model.DUPLICATE_ID_CODE]

    seen_ids_df = read_seen_ids(spark, old_dir / "checkpoint")
    assert sorted(map(tuple, seen_ids_df.collect())) == [
        (uuid(n), n != 3) for n in (1, 2, 3, 4)
    ]
    seen_ids_df.write.parquet(str(tmp_path / "ids"))
    with using(spark, {"spark.sql.shuffle.partitions": "2"}):
        next_batch = [message(4, event(3)), message(5, event(5))]
        assert run_stream_gate(tmp_path / "new", tmp_path / "ids", next_batch) == [
            model.DUPLICATE_ID_CODE,
            None,
        ]


def test_corrected_message_is_accepted_then_deduplicated_case_insensitively(
    spark, tmp_path
):
    def make_uppercase_id_event(number: int) -> dict:
        return event(event_id=uuid(number).upper())

    paths = [str(tmp_path / name) for name in ("valid", "rejected", "accepted")]
    write_file(
        paths[2], "first", [typed_event(event_id=uuid(9).upper())], model.HISTORY_SCHEMA
    )
    job = StreamGate(*paths, GateRules(ignore_id_case=True, invalid_rows_compete=False))
    payloads = [
        event(1, amount="x"),
        event(2, amount="x"),
        make_uppercase_id_event(2),
        event(9),
        event(1),
        make_uppercase_id_event(1),
        event(2),
    ]
    rows = [message(offset, payload) for offset, payload in enumerate(payloads)]
    run_with_restarts(
        spark,
        job.start,
        [rows[:4], rows[4:]],
        model.MESSAGES_SCHEMA,
        tmp_path,
        crash_after=0,
    )
    invalid = "INVALID_AMOUNT"
    duplicate = model.DUPLICATE_ID_CODE
    assert column(job.read(spark), "reason_code", "msg_offset") == [
        invalid,
        invalid,
        None,
        duplicate,
        None,
        duplicate,
        duplicate,
    ]
    assert column(
        read_seen_ids(spark, tmp_path / "checkpoint"), "event_id", "event_id"
    ) == [*map(uuid, (1, 2, 9))]
    with pytest.raises(ValueError, match="another setting of ignore_id_case"):
        run_with_restarts(
            spark, StreamGate(*paths).start, [rows[:4]], model.MESSAGES_SCHEMA, tmp_path
        )


def test_case_sensitive_checkpoint_cannot_resume_with_ignore_id_case(spark, tmp_path):
    paths = (str(tmp_path / "valid"), str(tmp_path / "rejected"))
    batches = [[message(0, event(1))]]
    run_with_restarts(
        spark, StreamGate(*paths).start, batches, model.MESSAGES_SCHEMA, tmp_path
    )
    case_insensitive_gate = StreamGate(*paths, rules=GateRules(ignore_id_case=True))
    with pytest.raises(ValueError, match="another setting of ignore_id_case"):
        run_with_restarts(
            spark, case_insensitive_gate.start, batches, model.MESSAGES_SCHEMA, tmp_path
        )


def test_stream_gate_rejects_unsupported_rules():
    with pytest.raises(ValueError, match="first arrival"):
        StreamGate("valid", "rejected", rules=GateRules(order_by_instant=True))
