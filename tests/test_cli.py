"""End-to-end CLI tests, from producing events to running the quality gate."""

from pathlib import Path

import pytest

from ledgergate import config, model
from ledgergate.cli import main, build_parser
from tests.builders import column, event, message, typed_event, write_file


def run(command: str, **options) -> None:
    flags = [
        part
        for name, value in options.items()
        for part in (f"--{name.replace('_', '-')}", str(value))
    ]
    main([*command.split(), *flags])


def test_produce_ingest_and_gate(spark, tmp_path):
    dir_names = ("topic", "raw", "checkpoint", "valid", "rejected")
    topic, raw, checkpoint, valid, rejected = (
        str(tmp_path / name) for name in dir_names
    )
    run("produce", topic=topic, count=200, accounts=3, invalid_rate=0.5)
    run("ingest", topic=topic, raw=raw, checkpoint=checkpoint)
    run("gate", input=raw, valid=valid, rejected=rejected, format="json")
    counts = [spark.read.json(path).count() for path in (valid, rejected)]
    assert sum(counts) == 200 and min(counts) > 50

    run(
        "chain --overwrite",
        topic=topic,
        raw=raw,
        checkpoint=checkpoint,
        valid=valid,
        rejected=rejected,
    )
    assert [spark.read.parquet(path).count() for path in (valid, rejected)] == counts


def test_publish_and_stream_gate(spark, tmp_path):
    events = [typed_event(1), typed_event(1), typed_event(2, status="posted")]
    write_file(
        tmp_path / "outbox",
        "rows",
        [{"outbox_id": n, **e} for n, e in enumerate(events)],
        model.OUTBOX_SCHEMA,
    )
    topic, refused, valid, rejected = (
        str(tmp_path / name) for name in ("topic", "refused", "valid", "rejected")
    )
    run("publish", input=tmp_path / "outbox", topic=topic, refused=refused)
    run(
        "stream-gate",
        topic=topic,
        checkpoint=tmp_path / "checkpoint",
        valid=valid,
        rejected=rejected,
    )
    assert column(spark.read.parquet(refused), "violations", "outbox_id") == [
        ["status"]
    ]
    assert column(spark.read.parquet(valid), "msg_offset", "msg_offset") == [0]
    assert column(spark.read.parquet(rejected), "reason_code", "msg_offset") == [
        model.DUPLICATE_ID_CODE
    ]


def test_backfill_dead_letters_and_compact(spark, tmp_path, capsys):
    topic, raw, merged, dead_letters = (
        str(tmp_path / name) for name in ("topic", "raw", "merged", "dead")
    )
    write_file(topic, "first", [message(0, event())], model.MESSAGES_SCHEMA)
    run("ingest", topic=topic, raw=raw, checkpoint=tmp_path / "checkpoint")
    write_file(topic, "second", [message(1, "no event")], model.MESSAGES_SCHEMA)
    run("backfill", topic=topic, raw=raw, output=merged)
    run("dead-letters", topic=topic, output=dead_letters)
    run("compact", raw=merged, output=tmp_path / "days")
    assert column(spark.read.parquet(merged), "origin", "kafka_offset") == [
        "landed",
        "backfill",
    ]
    assert column(spark.read.parquet(dead_letters), "problem", "msg_offset") == [
        "not_json"
    ]
    assert "2026-03-01" in capsys.readouterr().out


def test_reads_arguments_from_file(tmp_path):
    (tmp_path / "settings").write_text(
        "--topic=payments\n--count=20\n--invalid-rate=0.1\n"
    )
    args = build_parser().parse_args(["produce", f"@{tmp_path / 'settings'}"])
    assert (args.topic, args.count, args.invalid_rate, args.accounts) == (
        "payments",
        20,
        0.1,
        10,
    )


def test_query_prints_results(spark, data_dir, capsys):
    main(["query", "gate_outcome_summary", data_dir])
    assert "DUPLICATE_EVENT_ID" in capsys.readouterr().out


def test_query_rejects_unknown_name():
    with pytest.raises(SystemExit):
        main(["query", "nothing_like_it", "somewhere"])


def test_custom_rules_withdraw_reinstate_and_sweep(spark, tmp_path, capsys):
    rows = [event(n, row_id=n, batch_id=n, amount=str(10**n)) for n in range(4)]
    write_file(tmp_path / "feed", "rows", rows, model.FEED_SCHEMA)
    (tmp_path / "rules.csv").write_text(
        "code,condition,message\nLARGE,amount > 500,too large\n"
    )
    feed, rules, valid, rejected = (
        tmp_path / name for name in ("feed", "rules.csv", "valid", "rejected")
    )
    run(
        "gate",
        input=feed,
        valid=valid,
        rejected=rejected,
        rules=rules,
        partition_by="batch_id",
    )
    run("withdraw 0 1", valid=valid, rejected=rejected, partition_by="batch_id")
    assert column(spark.read.parquet(str(valid)), "row_id", "row_id") == [2]
    assert "WITHDRAWN" in capsys.readouterr().out
    run("reinstate 1", valid=valid, rejected=rejected, partition_by="batch_id")
    assert column(spark.read.parquet(str(valid)), "row_id", "row_id") == [1, 2]
    run("try-rules", input=feed, rules=rules)
    assert "|LARGE|1 " in capsys.readouterr().out

    run(
        "admit",
        input=feed,
        accepted=tmp_path / "accepted",
        rejected=tmp_path / "refused",
    )
    run("sweep", input=tmp_path / "accepted", rules=rules, output=tmp_path / "swept")
    assert column(
        spark.read.parquet(str(tmp_path / "swept" / "quarantine")), "amount", "entry_id"
    ) == [1000]


def test_ingest_from_latest_offset_validate_store_and_upgrade(spark, tmp_path):
    topic = tmp_path / "topic"
    config_dir = Path(config.__file__).parent
    ingest_options = {
        "topic": topic,
        **{name: tmp_path / name for name in ("raw", "checkpoint", "receipts")},
    }
    write_file(topic, "first", [message(0, event())], model.MESSAGES_SCHEMA)
    run("ingest", start="latest", **ingest_options)
    write_file(topic, "second", [message(1, {"Amount": "7"})], model.MESSAGES_SCHEMA)
    run("ingest", **ingest_options)
    assert column(
        spark.read.parquet(str(tmp_path / "receipts")), "first_offset", "batch"
    ) == [1]

    run(
        "validate",
        topic=topic,
        schemas=config_dir / "schemas",
        output=tmp_path / "judged",
    )
    run(
        "store",
        topic=topic,
        stored=tmp_path / "stored",
        checkpoint=tmp_path / "storing",
    )
    run(
        "upgrade",
        stored=tmp_path / "stored",
        upgrades=config_dir / "upgrades.json",
        output=tmp_path / "new",
    )
    assert column(
        spark.read.parquet(str(tmp_path / "judged" / "conforming")),
        "version",
        "msg_offset",
    ) == ["v1.0"]
    assert column(
        spark.read.parquet(str(tmp_path / "new" / "events")), "amount", "msg_offset"
    ) == ["10.00", "7"]
