"""Tests for custom validation rules in batch gates, streams and sweeps of accepted events."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, raise_error

from ledgergate import GateOutputs, GateRules, Rule, config, judge, model
from ledgergate.jobs import gating
from ledgergate.jobs.deliveries import DeliveryGate
from ledgergate.jobs.sweep import sweep
from ledgergate.operators.rules import RuleError, parse_rules
from ledgergate.reports.rules import trial
from ledgergate.sources.tables import stream_parquet
from ledgergate.streaming.gate import StreamGate
from tests.builders import (
    START,
    at,
    to_multiset,
    column,
    event,
    feed,
    message,
    collect_records,
    typed_event,
    write_file,
)
from tests.stops import run_with_restarts, stopped_at_move

MAX_AMOUNT_RULE = Rule(
    "TOO_LARGE", "amount > 100", "{amount} from {source} is too much"
)
HIGH_ACCOUNT = Rule(
    "HIGH_ACCOUNT",
    "int(split(account_id, '-')[1]) > 5",
    "{100 / amount} of {int(source)}",
)


def test_custom_rules_apply_in_precedence_order(spark):
    custom_rules = [
        MAX_AMOUNT_RULE,
        Rule(
            "AT_NIGHT",
            "hour(event_ts) = 3",
            "at {date_format(event_ts, 'HH')}, memo {memo} {{sic}}",
        ),
        Rule("NO_FAX", "source = 'fax'", "no faxes", before="INVALID_SOURCE"),
        Rule("TEST_ROW", "memo = 'test'", "a test", before="MISSING_REQUIRED_FIELD"),
    ]
    night_ts = "2026-03-01T05:30:00+02:00"
    cases = [
        (event(0), None, None),
        (
            event(0, amount="$1,000", source=" ATM", event_ts=night_ts),
            "TOO_LARGE",
            "1000.00 from atm is too much",
        ),
        (event(2, event_ts=night_ts), "AT_NIGHT", "at 03, memo null {sic}"),
        (event(3, amount="1000", status="X"), "INVALID_STATUS", "invalid status: X"),
        (event(4, source="fax", status="X"), "NO_FAX", "no faxes"),
        (
            event(5, source="fax", amount="many"),
            "INVALID_AMOUNT",
            "invalid amount: many",
        ),
        (event(6, account_id=None, memo="test"), "TEST_ROW", "a test"),
        (event(0), "DUPLICATE_EVENT_ID", f"duplicate event_id: {event(0)['event_id']}"),
    ]
    events_df = feed(spark, [case[0] for case in cases])
    result_df = judge(events_df, ["row_id"], GateRules(own_rules=custom_rules))
    baseline_df = judge(events_df, ["row_id"])
    actual = [
        (row["reason_code"], row["reason_detail"])
        for row in collect_records(result_df, "row_id")
    ]
    assert actual == [case[1:] for case in cases]
    assert result_df.dtypes == baseline_df.dtypes
    assert to_multiset(result_df.drop(*model.REASON_COLUMNS)) == to_multiset(
        baseline_df.drop(*model.REASON_COLUMNS)
    )


@pytest.mark.parametrize(
    ("rule", "problem"),
    [
        (MAX_AMOUNT_RULE, "taken already"),
        (Rule("INVALID_AMOUNT", "true", "x"), "taken already"),
        (Rule("BAD", "amuont > 1", "x"), "amuont"),
        (Rule("BAD", "true", "{amuont}"), "amuont"),
        (Rule("BAD", "amount >", "x"), "PARSE_SYNTAX_ERROR"),
        (Rule("BAD", "true", "{amount"), "expected '}'"),
        (Rule("BAD", "true", "{amount:.2f}"), "SQL function"),
        (Rule("BAD", "source", "x"), "no truth value"),
        (Rule("BAD", "rand() < 0.5", "x"), "NONDETERMINISTIC"),
        (Rule("BAD", "max(amount) > 1", "x"), "AGGREGATE"),
        (Rule("BAD", "rank() over (order by amount) > 1", "x"), "window"),
        (Rule("BAD", " ", "x"), "needs a code"),
        (Rule("BAD", "true", "x", before="NOTHING"), "no rule NOTHING"),
    ],
)
def test_invalid_rule_is_reported_by_code_before_reading_rows(spark, rule, problem):
    unreadable_df = feed(spark, [event()]).withColumn(
        "event_id", raise_error(lit("read")).cast("string")
    )
    with pytest.raises(RuleError, match=f"rule '{rule.code}'.*{problem}"):
        judge(unreadable_df, ["row_id"], GateRules(own_rules=[MAX_AMOUNT_RULE, rule]))


def test_parses_rules_from_csv_and_json():
    csv_text = 'message,code,condition\n"{amount} from {source} is too much",TOO_LARGE,amount > 100\n'
    texts = [
        csv_text,
        json.dumps([MAX_AMOUNT_RULE._asdict()]),
        json.dumps([MAX_AMOUNT_RULE[:3]]),
    ]
    assert [parse_rules(text) for text in texts] == [[MAX_AMOUNT_RULE]] * 3
    with pytest.raises(RuleError, match="TOO_LARGE.*its fields"):
        parse_rules("code,condition\nTOO_LARGE,true\n")


def test_stream_gate_applies_custom_rules(spark, tmp_path):
    job = StreamGate(
        str(tmp_path / "valid"),
        str(tmp_path / "rejected"),
        rules=GateRules(own_rules=[MAX_AMOUNT_RULE]),
    )
    run_with_restarts(
        spark,
        job.start,
        [[message(0, event(0)), message(1, event(1, amount=101))]],
        model.MESSAGES_SCHEMA,
        tmp_path,
    )
    assert column(job.read(spark), "reason_code", "msg_offset") == [None, "TOO_LARGE"]


def test_sweep_routes_each_row_to_exactly_one_table_after_crash(
    spark, monkeypatch, tmp_path
):
    def make_entry(entry_id: int, **overrides) -> dict:
        return typed_event(
            **{
                "entry_id": entry_id,
                "loaded_at": START,
                "account_id": "ACCT-12345678",
                **overrides,
            }
        )

    valid_rows = [
        make_entry(0),
        make_entry(0),
        make_entry(1, amount=Decimal(1), schema_version="1.0"),
        make_entry(2, amount=Decimal(5000)),
    ]
    invalid_rows = [
        make_entry(
            3,
            account_id="ACCT-12345678\n",
            event_ts=at(microseconds=1),
            schema_version="2",
        ),
        *[make_entry(4, amount=Decimal("0.5"))] * 2,
    ]
    write_file(
        tmp_path / "accepted", "rows", valid_rows + invalid_rows, model.HISTORY_SCHEMA
    )
    sweep_args = (
        tmp_path / "accepted",
        parse_rules(config.read("rules.csv")),
        tmp_path / "swept",
    )
    with stopped_at_move(monkeypatch, 2):
        sweep(spark, *sweep_args)
    valid_df, quarantine_df = sweep(spark, *sweep_args)

    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    assert to_multiset(valid_df) == to_multiset(accepted_df.where("entry_id < 3"))
    assert to_multiset(quarantine_df.select(*accepted_df.columns)) == to_multiset(
        accepted_df.where("entry_id >= 3")
    )
    assert [
        (row["reason_detail"], row["broken_codes"])
        for row in collect_records(quarantine_df, "entry_id")
    ] == [
        (
            "invalid account_id: ACCT-12345678\n",
            ["ACCOUNT_FORMAT", "FUTURE_EVENT", "UNKNOWN_VERSION"],
        ),
        *[("invalid amount: 0.50", ["AMOUNT_RANGE"])] * 2,
    ]
    for name, rules in (("again", sweep_args[1]), ("without rules", [])):
        second_sweep = sweep(spark, tmp_path / "swept" / "kept", rules, tmp_path / name)
        assert (second_sweep.kept.count(), second_sweep.quarantine.count()) == (4, 0)


def test_rule_evaluation_errors_yield_null_without_failing_jobs(spark, tmp_path):
    accounts = ["acct-9", "acct-x", "acct", "acct-1"]
    rows = [
        event(n, account_id=account, amount="0") for n, account in enumerate(accounts)
    ]
    rules = GateRules(own_rules=[HIGH_ACCOUNT])
    expected = ["null of null"]
    result_df = judge(feed(spark, rows).repartition(2), ["row_id"], rules)
    assert column(result_df, "reason_detail", "row_id") == [*expected, None, None, None]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        result_df.selectExpr("int(source)").collect()

    write_file(
        tmp_path / "table",
        "rows",
        [{"row_id": n, **row} for n, row in enumerate(rows)],
        model.FEED_SCHEMA,
    )
    sweep_result = sweep(spark, tmp_path / "table", [HIGH_ACCOUNT], tmp_path / "swept")
    assert column(sweep_result.quarantine, "reason_detail", "row_id") == expected

    job = StreamGate(str(tmp_path / "valid"), str(tmp_path / "rejected"), None, rules)
    run_with_restarts(
        spark,
        job.start,
        [[message(n, row) for n, row in enumerate(rows)]],
        model.MESSAGES_SCHEMA,
        tmp_path,
    )
    assert (
        column(
            spark.read.parquet(str(tmp_path / "rejected")),
            "reason_detail",
            "msg_offset",
        )
        == expected
    )


def test_all_batch_gates_apply_configured_rules(spark, tmp_path):
    rules = GateRules(amount_precision=12, own_rules=[MAX_AMOUNT_RULE])
    rows = [event(0, amount="500"), *map(event, (1, 2, 3))]
    write_file(
        tmp_path / "topic",
        "rows",
        [message(n, row) for n, row in enumerate(rows)],
        model.MESSAGES_SCHEMA,
    )
    message_outputs, ingest_outputs, quarantine_outputs, delivery_outputs = (
        GateOutputs.under(tmp_path / name) for name in ("text", "chain", "hold", "runs")
    )
    gating.gate_messages(
        spark.read.parquet(str(tmp_path / "topic")), message_outputs, rules=rules
    )
    stream_df = stream_parquet(spark, tmp_path / "topic", model.MESSAGES_SCHEMA)
    gating.ingest_and_gate(
        stream_df,
        str(tmp_path / "raw"),
        str(tmp_path / "checkpoint"),
        ingest_outputs,
        rules=rules,
    )
    gating.gate_and_quarantine(
        feed(spark, rows), quarantine_outputs, tmp_path / "quarantine", rules=rules
    )
    DeliveryGate(str(tmp_path / "runs"), rules).run(feed(spark, rows))
    for outputs in (
        message_outputs,
        ingest_outputs,
        quarantine_outputs,
        delivery_outputs,
    ):
        stored = outputs.open(spark)
        assert column(stored.rejected(), "reason_code", "event_id") == [
            MAX_AMOUNT_RULE.code
        ]
        assert stored.valid_schema["amount"].dataType == rules.amount_type


def test_trial_reports_incremental_impact_per_rule(spark):
    cases = [
        ("500", "acct-9"),
        ("500", "acct-1"),
        ("5", "acct-9"),
        ("5", "acct-9"),
        ("x", "acct"),
        ("5", None),
    ]
    events_df = feed(
        spark, [event(amount=amount, account_id=account) for amount, account in cases]
    )
    rules = [
        MAX_AMOUNT_RULE,
        HIGH_ACCOUNT,
        Rule("NEEDLESS", "amount > 400", "covered by the first"),
    ]
    assert [
        tuple(row)
        for row in trial(
            events_df.repartition(2).withColumn("first", lit(1)), rules
        ).collect()
    ] == [
        (1, "TOO_LARGE", 2, 2, 0, 1),
        (2, "HIGH_ACCOUNT", 3, 2, 2, 2),
        (3, "NEEDLESS", 2, 0, 0, 1),
    ]
    with pytest.raises(RuleError, match="NO_COLUMN"):
        trial(events_df, [Rule("NO_COLUMN", "colour = 'red'", "red")])
    with pytest.raises(ValueError, match="no rule"):
        trial(events_df, [])
