"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

import json
from contextlib import contextmanager
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from ledgergate import GateOutputs, model, split_events
from ledgergate.jobs import (
    corrections,
    erasure,
    gating,
    publishing,
    raw_table,
    withdrawals,
)
from ledgergate.jobs.current_events import CurrentEvents
from ledgergate.jobs.deliveries import DeliveryGate
from ledgergate.operators.gate import union_valid_and_rejected
from ledgergate.session import using
from ledgergate.sources.tables import LANDED, MESSAGES
from ledgergate.sources.topics import FolderTopic
from tests.awkward import write_tables
from tests.builders import (
    START,
    at,
    to_multiset,
    column,
    event,
    feed,
    make_df,
    messages,
    collect_records,
    typed_event,
    uuid,
    write_file,
)


def collect_row_ids(df) -> list[int]:
    return column(df, "row_id", "row_id")


def read_row_ids(spark, path) -> list[int]:
    return collect_row_ids(spark.read.parquet(str(path)))


@contextmanager
def stopped_before_commit(monkeypatch):
    """Interrupt a job after all its data writes, just before it stores the plan that commits them."""

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("ledgergate.sources.files.write_text", raise_interrupted)
        yield


def test_rejected_messages_keep_their_payload(spark, tmp_path):
    messages_df = messages(spark, [event(1), event(2, amount="Not a number")])
    stored = gating.gate_messages(messages_df, GateOutputs.under(tmp_path))
    [rejected_row] = collect_records(stored.rejected())
    assert rejected_row["reason_detail"] == "invalid amount: Not a number"
    assert (
        b"Not a number" in rejected_row["msg_value"] and rejected_row["msg_offset"] == 1
    )
    assert "msg_value" not in stored.valid().columns


def test_reason_detail_expands_scientific_notation_unless_too_large(spark, tmp_path):
    payloads = [
        json.dumps(event(amount="?")).replace('"?"', number)
        for number in ("1e10020", "1e999999999")
    ]
    rejected_df = gating.gate_messages(
        messages(spark, payloads), GateOutputs.under(tmp_path)
    ).rejected()
    expected_amounts = ["1" + "0" * 10_020 + ".00", "1e999999999"]
    assert column(rejected_df, "reason_detail", "msg_offset") == [
        f"invalid amount: {text}" for text in expected_amounts
    ]


def test_small_input_is_written_as_a_single_file(spark, tmp_path):
    with using(spark, {"spark.sql.shuffle.partitions": "50"}):
        original_conf = dict(spark.conf.getAll)
        events_df = feed(spark, [event(number) for number in range(200)])
        stored = gating.run_gate(
            events_df, GateOutputs.under(tmp_path), tie_break=["row_id"]
        )
        assert spark.conf.getAll == original_conf
    assert len(stored.valid().inputFiles()) == 1


def test_ingest_and_gate_is_idempotent(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.append(messages(spark, [event(1), event(1), "junk"]))
    locations = (
        tmp_path / "raw",
        tmp_path / "checkpoint",
        GateOutputs.under(tmp_path / "gate"),
    )
    for _ in range(2):
        stored = gating.ingest_and_gate(topic.stream(spark), *locations, "overwrite")
    assert stored.valid().columns == model.LANDED_SCHEMA.names
    assert (stored.valid().count(), stored.rejected().count()) == (1, 2)


def test_jobs_do_not_overwrite_existing_output_by_default(spark, awkward_dir, tmp_path):
    existing_path = tmp_path / "taken"
    write_file(existing_path, "rows", [typed_event(entry_id=1)], model.HISTORY_SCHEMA)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        raw_table.backfill(
            spark, LANDED.path(awkward_dir), messages(spark, [event()]), existing_path
        )
    table = CurrentEvents(str(tmp_path / "current"))
    table.load(spark.read.parquet(str(existing_path)))
    with pytest.raises(ValueError, match="already"):
        table.load(spark.read.parquet(str(existing_path)))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        table.merge(feed(spark, [event()]), existing_path)
    assert [path.name for path in existing_path.iterdir()] == ["rows.parquet"]


def test_previously_accepted_event_ids_are_rejected(spark, tmp_path):
    accepted_path = tmp_path / "accepted"
    rejected_path = tmp_path / "rejected"
    write_file(
        accepted_path,
        "earlier",
        [typed_event(1, entry_id=7, loaded_at=START)] * 2,
        model.HISTORY_SCHEMA,
    )
    events_df = feed(spark, [event(1), event(2), event(3, amount="x"), event(4)])
    for expected_rejections in ([0, 2], [0, 1, 2, 3]):
        gating.gate_against_accepted(
            events_df, accepted_path, rejected_path, "overwrite"
        )
        entries = collect_records(
            spark.read.parquet(str(accepted_path)).distinct(), "entry_id"
        )
        assert [row["event_id"] for row in entries] == [uuid(1), uuid(2), uuid(4)]
        assert len({row["entry_id"] for row in entries}) == 3
        assert read_row_ids(spark, rejected_path) == expected_rejections


def test_batch_over_rejection_threshold_is_quarantined(spark, tmp_path):
    # A rejection rate of 1/4 is within the threshold; 1/3 exceeds it.
    events = [
        event(n, batch_id=1 + (n > 3), status="X" if n in (0, 4) else "POSTED")
        for n in range(7)
    ]
    report_df = gating.gate_and_quarantine(
        feed(spark, events), GateOutputs.under(tmp_path), tmp_path / "held"
    )
    assert column(report_df, "held", "batch_id") == [False, True]
    written_row_ids = [
        read_row_ids(spark, tmp_path / name) for name in ("valid", "held", "rejected")
    ]
    assert written_row_ids == [[1, 2, 3], [5, 6], [0, 4]]


@pytest.mark.parametrize(
    "steps", [[], ["write_valid"], ["write_valid", "write_rejected"]]
)
def test_uncommitted_batches_are_reprocessed_after_interruption(spark, tmp_path, steps):
    events_df = feed(
        spark,
        [
            event(1, batch_id=1),
            event(1, batch_id=2),
            event(1, batch_id=2),
            event(2, batch_id=3),
        ],
    )
    job = DeliveryGate(str(tmp_path))
    job.run(events_df.where("batch_id = 1"))
    with job.begin(events_df.where("batch_id <= 2")) as interrupted_run:
        for step in steps:
            getattr(interrupted_run, step)()
    assert column(job.read(spark, "valid"), "row_id", "row_id") == [0]
    assert column(job.unfinished(events_df), "row_id", "row_id") == [1, 2, 3]

    job.run(events_df)
    assert job.unfinished(events_df).isEmpty()
    assert (
        read_row_ids(spark, tmp_path / "valid"),
        read_row_ids(spark, tmp_path / "rejected"),
    ) == ([0, 1, 3], [2])


def test_replaying_corrections_leaves_each_row_in_one_output(
    spark, monkeypatch, tmp_path
):
    events_df = feed(
        spark,
        [
            event(0),
            event(1, amount="x"),
            event(2, amount="$$5", status="X"),
            event(3, event_id="x"),
        ],
    )
    field_updates = [
        (1, "amount", "$7"),
        (2, "status", "posted"),
        (3, "event_id", uuid(0)),
        (0, "amount", "1"),
    ]
    rows = [
        {"correction_id": n, "row_id": row_id, "field_name": f, "new_value": v}
        for n, (row_id, f, v) in enumerate(field_updates)
    ]
    outputs = GateOutputs.under(tmp_path)
    stored = gating.run_gate(events_df, outputs, tie_break=["row_id"])

    corrections_df = make_df(spark, rows, model.CORRECTIONS_SCHEMA)
    with stopped_before_commit(monkeypatch):
        corrections.replay_corrections(events_df, corrections_df, outputs)
    assert (collect_row_ids(stored.valid()), collect_row_ids(stored.rejected())) == (
        [0],
        [1, 2, 3],
    )

    for _ in ("replay", "repeat"):
        corrections.replay_corrections(events_df, corrections_df, outputs)
        assert column(stored.valid(), "amount", "row_id") == [Decimal(10), Decimal(7)]
        assert column(stored.rejected(), "reason_code", "row_id") == [
            "INVALID_AMOUNT",
            "DUPLICATE_EVENT_ID",
        ]

    gating.run_gate(
        feed(spark, [event(8, row_id=8), event(9, row_id=9, source="fax")]), outputs
    )
    assert (collect_row_ids(stored.valid()), collect_row_ids(stored.rejected())) == (
        [0, 1, 8],
        [2, 3, 9],
    )


def test_withdrawal_is_atomic_and_promotes_the_next_duplicate(
    spark, monkeypatch, tmp_path
):
    withdrawn_events = [
        event(1, amount="3.00"),
        event(2, status="X"),
        event(3),
        event(4, event_ts="2026-04-01"),
    ]
    retained_events = [
        event(1),
        event(1),
        event(2),
        event(3, source="fax"),
        event(3),
        event(4),
    ]
    events_df = feed(
        spark, [*({**e, "batch_id": 7} for e in withdrawn_events), *retained_events]
    )
    gating.run_gate(events_df, GateOutputs.under(tmp_path), tie_break=["row_id"])
    stored = GateOutputs.under(tmp_path).open(spark)

    def collect_output_row_ids() -> list[list[int]]:
        return [
            collect_row_ids(df)
            for df in (stored.valid(), stored.rejected(), stored.withdrawn())
        ]

    with stopped_before_commit(monkeypatch):
        withdrawals.withdraw_deliveries(stored, [7])
    assert collect_output_row_ids() == [[0, 2, 9], [1, 3, 4, 5, 6, 7, 8], []]

    changes = collect_records(withdrawals.withdraw_deliveries(stored, [7]), "row_id")
    assert [
        (row["row_id"], row["old_outcome"], row["new_outcome"], row["amount_change"])
        for row in changes
    ] == [
        (0, "VALID", "WITHDRAWN", -3),
        (1, "INVALID_STATUS", "WITHDRAWN", 0),
        (2, "VALID", "WITHDRAWN", -10),
        (3, "DUPLICATE_EVENT_ID", "WITHDRAWN", 0),
        (4, "DUPLICATE_EVENT_ID", "VALID", 10),
        (6, "DUPLICATE_EVENT_ID", "VALID", 10),
    ]
    for batch_ids in ([7], []):
        assert withdrawals.withdraw_deliveries(stored, batch_ids).count() == 0
    assert collect_output_row_ids() == [[4, 6, 9], [5, 7, 8], [0, 1, 2, 3]]
    assert to_multiset(stored.verdicts()) == to_multiset(
        union_valid_and_rejected(
            *split_events(events_df.where("batch_id = 1"), ["row_id"])
        )
    )


def test_erasure_removes_all_closed_account_rows_and_is_idempotent(spark, tmp_path):
    closed_at_by_account = {
        "gone": at(microseconds=-1),
        "stays": START,
        "open": None,
        " ": at(days=-1),
    }
    account_ids = [" Gone ", "gone\t", "stays", "", None]
    field_updates = [(0, "1.00"), (2, "GONE"), (2, "stays"), (3, None)]
    source_dir = write_tables(
        tmp_path / "source",
        {
            "bank_accounts": [
                {"account_id": account_id, "closed_at": closed_at}
                for account_id, closed_at in closed_at_by_account.items()
            ],
            "txn_feed": [
                event(row_id=n, account_id=account_id)
                for n, account_id in enumerate(account_ids)
            ],
            "txn_history": [
                typed_event(entry_id=n, account_id=account_id)
                for n, account_id in enumerate(account_ids)
            ]
            * 2,
            "txn_landed": [
                typed_event(kafka_partition=3, kafka_offset=4, account_id="GONE")
            ],
            "txn_corrections": [
                {"correction_id": n, "row_id": r, "new_value": v}
                for n, (r, v) in enumerate(field_updates)
            ],
        },
    )
    target_dir = str(tmp_path / "target")
    for _ in ("run", "rerun"):
        audit_log_df = erasure.erase_closed_accounts(
            spark, source_dir, target_dir, START
        )
        assert sorted(map(tuple, audit_log_df.collect())) == [
            ("txn_corrections", "0", 1, 2),
            ("txn_corrections", "1", 1, 2),
            ("txn_feed", "0", 1, 4),
            ("txn_history", "0", 2, 8),
            ("txn_landed", "3:4", 1, 0),
        ]
    assert (
        column(
            spark.read.parquet(f"{target_dir}/txn_feed.parquet"), "account_id", "row_id"
        )
        == account_ids[1:]
    )

    spark.read.parquet(f"{source_dir}/bank_accounts.parquet").write.parquet(
        f"{target_dir}/bank_accounts.parquet"
    )
    assert (
        erasure.erase_closed_accounts(
            spark, target_dir, str(tmp_path / "second"), START
        ).count()
        == 0
    )


def test_feed_upsert_is_idempotent(spark, tmp_path):
    table = CurrentEvents(str(tmp_path / "events"))
    table.load(
        make_df(
            spark,
            [typed_event(n, entry_id=n, status="PENDING") for n in (1, 2)],
            model.HISTORY_SCHEMA,
        )
    )
    events_df = feed(
        spark,
        [event(1), event(2, event_ts="2026-03-02"), event(3), event(4, source="fax")],
    )
    for expected_actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        merged_df = table.merge(events_df, tmp_path / "rejected", "overwrite")
        assert column(merged_df, "merge_action", "event_id") == expected_actions
        assert column(table.read(spark), "status", "event_id") == [
            "PENDING",
            "POSTED",
            "POSTED",
        ]
        assert read_row_ids(spark, tmp_path / "rejected") == [3]


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")
    messages_df = MESSAGES.read(spark, awkward_dir)
    raw_table.backfill(spark, LANDED.path(awkward_dir), messages_df, first_path)
    raw_table.backfill(spark, first_path, messages_df, second_path)
    assert to_multiset(spark.read.parquet(second_path).drop("origin")) == to_multiset(
        spark.read.parquet(first_path).drop("origin")
    )
    with pytest.raises(ValueError, match="separate"):
        raw_table.backfill(spark, first_path, messages_df, first_path)


def test_compaction_overwrites_only_partitions_present_in_input(spark, tmp_path):
    def make_landed_row(offset: int, day: int) -> dict:
        return typed_event(
            kafka_partition=0, kafka_offset=offset, kafka_timestamp=at(days=day)
        )

    compacted_path = tmp_path / "compacted"
    for name, rows in (
        (
            "first",
            [make_landed_row(0, 0), make_landed_row(0, 0), make_landed_row(1, 1)],
        ),
        ("second", [make_landed_row(1, 1), make_landed_row(2, 1)]),
    ):
        write_file(tmp_path / name, "part", rows, model.LANDED_SCHEMA)
        raw_table.compact(spark, tmp_path / name, compacted_path)
    assert column(
        spark.read.parquet(str(compacted_path)), "kafka_offset", "kafka_offset"
    ) == [0, 1, 2]
    partitions = sorted(path.parent.name for path in compacted_path.glob("*/*.parquet"))
    assert partitions == ["landed_day=2026-03-01", "landed_day=2026-03-02"]


def test_dead_letters_preserve_raw_bytes(spark, tmp_path):
    raw_table.write_dead_letters(messages(spark, [event(), b"\xff\x00"]), tmp_path)
    [dead_letter] = collect_records(spark.read.parquet(str(tmp_path)))
    assert (
        dead_letter["msg_key"],
        dead_letter["msg_value"],
        dead_letter["problem"],
    ) == (b"acct-1", b"\xff\x00", "not_utf8")


def test_only_events_that_satisfy_the_contract_are_published(spark, tmp_path):
    events = [
        typed_event(1, outbox_id=5),
        typed_event(2, outbox_id=6, amount=Decimal("0.001")),
    ]
    topic = FolderTopic(str(tmp_path))
    rejected_df = publishing.publish_events(
        make_df(spark, events, model.OUTBOX_SCHEMA), topic
    )
    assert column(rejected_df, "violations", "outbox_id") == [["amount"]]
    assert column(topic.read_sequenced(spark), "msg_sequence", "msg_sequence") == [5]
