"""Unit tests for the quality gate's validation rules. All invalid values are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ledgergate import GateRules, clean_events, judge, model, split_events
from ledgergate.model import EVENT_FIELDS
from ledgergate.operators.gate import get_accepted_events
from ledgergate.sources.tables import FEED
from tests.builders import (
    to_multiset,
    column,
    event,
    feed,
    make_df,
    collect_records,
    typed_event,
    uuid,
)

MISSING = "MISSING_REQUIRED_FIELD"
DUPLICATE = "DUPLICATE_EVENT_ID"

# Each case is (field overrides for a valid event, expected reason code, expected reason detail).
FIELD_CASES = [
    ({}, None, None),
    ({"account_id": None}, MISSING, "missing field: account_id"),
    ({"account_id": ""}, MISSING, "missing field: account_id"),
    ({"amount": None}, MISSING, "missing field: amount"),
    ({"amount": "$"}, MISSING, "missing field: amount"),
    ({"event_ts": "  "}, MISSING, "missing field: event_ts"),
    ({"source": None, "amount": None}, MISSING, "missing field: source"),
    ({"event_id": "x", "status": None}, MISSING, "missing field: status"),
    ({"account_id": "\t"}, None, None),
    ({"event_id": "evt-1"}, "INVALID_EVENT_ID", "invalid event_id: evt-1"),
    ({"event_id": "0" * 32}, "INVALID_EVENT_ID", "invalid event_id: " + "0" * 32),
    ({"event_id": uuid(900) + "\n"}, None, None),
    ({"event_id": uuid(901).upper()}, None, None),
    (
        {"event_ts": "not-a-timestamp"},
        "INVALID_EVENT_TS",
        "invalid event_ts: not-a-timestamp",
    ),
    ({"event_ts": "2026-02-30"}, "INVALID_EVENT_TS", "invalid event_ts: 2026-02-30"),
    ({"event_ts": "1767225600"}, "INVALID_EVENT_TS", "invalid event_ts: 1767225600"),
    ({"event_ts": "86400"}, "INVALID_EVENT_TS", "invalid event_ts: 86400"),
    ({"event_ts": "2026"}, None, None),
    ({"event_ts": "12:30:00"}, None, None),
    ({"amount": "12.345"}, "INVALID_AMOUNT", "invalid amount: 12.345"),
    ({"amount": "-5.00"}, "INVALID_AMOUNT", "invalid amount: -5.00"),
    ({"amount": ".5"}, "INVALID_AMOUNT", "invalid amount: .5"),
    ({"amount": "5."}, "INVALID_AMOUNT", "invalid amount: 5."),
    ({"amount": "$$5"}, "INVALID_AMOUNT", "invalid amount: $5"),
    ({"amount": "$ 5"}, "INVALID_AMOUNT", "invalid amount:  5"),
    ({"amount": "４２.００"}, "INVALID_AMOUNT", "invalid amount: ４２.００"),
    ({"amount": "100000000"}, "INVALID_AMOUNT", "invalid amount: 100000000.00"),
    ({"amount": "x", "event_type": "refund"}, "INVALID_AMOUNT", "invalid amount: x"),
    (
        {"event_type": "Fee_Charge"},
        "INVALID_EVENT_TYPE",
        "invalid event_type: fee_charge",
    ),
    ({"source": "unknown_source"}, "INVALID_SOURCE", "invalid source: unknown_source"),
    ({"status": " complete "}, "INVALID_STATUS", "invalid status: COMPLETE"),
]
AMOUNT_CASES = {
    "1234": "1234.00",
    "1234.5": "1234.50",
    "$1,000.00": "1000.00",
    "12,50": "1250.00",
    "0": "0.00",
    "007.5": "7.50",
    "99999999.99": "99999999.99",
    "0" * 50 + "1.25": "1.25",
    "3.10\n": "3.10",
}


def get_reason_codes(spark, events, **options) -> list:
    return column(
        judge(feed(spark, events), ["row_id"], **options), "reason_code", "row_id"
    )


def test_reports_first_failed_rule_per_row(spark):
    events = [
        {**event(n), **overrides} for n, (overrides, _, _) in enumerate(FIELD_CASES)
    ]
    rows = collect_records(judge(feed(spark, events)), "row_id")
    actual = [(row["reason_code"], row["reason_detail"]) for row in rows]
    assert actual == [(code, detail) for _, code, detail in FIELD_CASES]


def test_parses_amounts_as_exact_decimals(spark):
    valid_df, _ = split_events(
        feed(spark, [event(n, amount=text) for n, text in enumerate(AMOUNT_CASES)])
    )
    assert column(valid_df, "amount", "row_id") == [
        Decimal(text) for text in AMOUNT_CASES.values()
    ]


def test_normalizes_whitespace_and_case(spark):
    raw_fields = {
        "event_id": f"  {uuid(1)}  ",
        "event_type": "  DEPOSIT ",
        "source": "  ATM ",
        "account_id": "  acct-1  ",
        "status": " posted ",
    }
    valid_df, rejected_df = split_events(feed(spark, [event(**raw_fields)]))
    assert collect_records(valid_df.select(*EVENT_FIELDS)) == [
        event(amount=Decimal("10.00"))
    ]
    assert rejected_df.isEmpty()


def test_outputs_preserve_input_column_order(spark):
    events_df = feed(spark, [event()]).withColumn("reason_code", lit("stale"))
    valid_df, rejected_df = split_events(events_df)
    assert valid_df.columns == model.FEED_SCHEMA.names
    assert rejected_df.columns == [
        *model.FEED_SCHEMA.names,
        "reason_code",
        "reason_detail",
    ]
    assert (dict(valid_df.dtypes)["amount"], dict(rejected_df.dtypes)["amount"]) == (
        "decimal(10,2)",
        "string",
    )
    assert valid_df.count() == 1


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="source, status"):
        clean_events(feed(spark, []).drop("status", "source"))


def test_deduplication_keeps_earliest_event(spark):
    later = event(event_ts="2026-03-01T00:00:01Z")
    earlier = event()
    assert get_reason_codes(spark, [later, earlier, event(event_ts=None)]) == [
        DUPLICATE,
        None,
        MISSING,
    ]


def test_deduplication_uses_raw_values_unless_configured_otherwise(spark):
    events = [
        event(1, status="UNHEARD OF"),
        event(1),
        event(2),
        event(2, event_id=uuid(2).upper()),
        event(3, event_ts="2026-01-01T01:00:00Z"),
        event(3, event_ts="2026-01-01T02:00:00+05:00"),
    ]
    assert get_reason_codes(spark, events) == [
        "INVALID_STATUS",
        DUPLICATE,
        None,
        None,
        None,
        DUPLICATE,
    ]
    rules = GateRules(
        invalid_rows_compete=False, ignore_id_case=True, order_by_instant=True
    )
    assert get_reason_codes(spark, events, rules=rules) == [
        "INVALID_STATUS",
        None,
        None,
        DUPLICATE,
        DUPLICATE,
        None,
    ]


def test_tie_breaking_is_independent_of_partitioning(spark):
    tied_df = feed(spark, [event(amount=str(n)) for n in range(40)]).drop("row_id")
    results = [
        to_multiset(split_events(df)[0])
        for df in (tied_df.coalesce(1), tied_df.repartition(7))
    ]
    assert results[0] == results[1] and results[0].total() == 1


def test_deduplicates_identical_rows(spark):
    valid_df, rejected_df = split_events(
        make_df(spark, [typed_event()] * 100, model.EVENT_SCHEMA).repartition(5)
    )
    assert (valid_df.count(), rejected_df.count()) == (1, 99)


def test_typed_input_is_validated_as_strings(spark):
    events_df = make_df(
        spark,
        [typed_event(1, amount=Decimal("-5")), typed_event(2, event_ts=None)],
        model.EVENT_SCHEMA,
    )
    details = column(judge(events_df), "reason_detail", "event_id")
    assert details == ["invalid amount: -5.00", "missing field: event_ts"]


def test_amount_precision_is_configurable(spark):
    valid_df, _ = split_events(
        feed(spark, [event(amount="9999999999.99")]),
        rules=GateRules(amount_precision=12),
    )
    assert column(valid_df, "amount", "row_id") == [Decimal("9999999999.99")]


def test_split_outputs_each_row_once_and_valid_rows_pass_revalidation(
    spark, awkward_dir
):
    events_df = FEED.read(spark, awkward_dir)
    valid_df, rejected_df = split_events(events_df, ["row_id"])
    assert to_multiset(
        valid_df.select("row_id").union(rejected_df.select("row_id"))
    ) == to_multiset(events_df.select("row_id"))
    assert split_events(valid_df, ["row_id"])[1].isEmpty()
    assert to_multiset(get_accepted_events(events_df, ["row_id"])) == to_multiset(
        valid_df.select("row_id", *EVENT_FIELDS)
    )
