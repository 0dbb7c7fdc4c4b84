"""Tests for message decoding, contract validation and encoding. The malformed payloads are synthetic."""

import json
from datetime import datetime, timezone
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgergate import model
from ledgergate.model import EVENT_FIELDS, PAYLOAD_KEYS
from ledgergate.operators import contract, decode, encode, gate
from ledgergate.sources.tables import FEED, OUTBOX
from tests.builders import (
    START,
    at,
    column,
    event,
    feed,
    make_df,
    messages,
    collect_records,
    typed_event,
    uuid,
)

# Each case is (raw JSON amount, expected text decoding, expected typed decoding).
AMOUNT_CASES = [
    ('"12.5"', "12.5", "12.50"),
    ('"7.555"', "7.555", "7.56"),
    ('"-7.555"', "-7.555", "-7.56"),
    ('"1,250.00"', "1,250.00", "1250.00"),
    ('"+1.5e2"', "+1.5e2", "150.00"),
    ('"1e-999999999"', "1e-999999999", "0.00"),
    ('"1e999999999"', "1e999999999", None),
    ('"99999999.995"', "99999999.995", None),
    ('"$5.00"', "$5.00", None),
    ('" 5.00"', " 5.00", None),
    ('"４２"', "４２", None),
    ('"Not a number"', "Not a number", None),
    ("1.50", "1.5", "1.50"),
    ("100.0", "100", "100.00"),
    ("10000000", "10000000", "10000000.00"),
    ("1.25E+3", "1250", "1250.00"),
    ("-0.0", "0", "0.00"),
    ("7.554999999999999999999", "7.554999999999999999999", "7.55"),
    ("7554999999999999999999e-21", "7.554999999999999999999", "7.55"),
    ("7.554" + "9" * 45, "7.554" + "9" * 45, "7.55"),
    ("1" * 45 + ".50", "1" * 45 + ".5", None),
    ("1e400", "1" + "0" * 400, None),
    ("true", "true", None),
    ("null", None, None),
    ('{"z": "a b", "a": [1, "2"]}', '{"z":"a b","a":[1,"2"]}', None),
]
MALFORMED_PAYLOAD_CASES = [
    (None, "null_value"),
    (b"", "empty_value"),
    (b'{"event_id":"\xff"}', "not_utf8"),
    ("  ", "not_json"),
    ("12 apples", "not_json"),
    ('{"event_id":"a","amount":"1', "not_json"),
    ('{"event_id":"a",', "not_json"),
    ('[{"event_id":"a"}]', "not_object"),
    ("null", "not_object"),
    ('"event_id"', "not_object"),
    ("-1.5", "not_object"),
    ("{}", "no_event_field"),
    ('{"Event_Id":"a","inner":{"event_id":"a"}}', "no_event_field"),
]


def test_text_and_typed_decoders_parse_amounts(spark):
    messages_df = messages(
        spark,
        [
            f'{{"memo": "a\\": 1", "amount": {value}, "status": "x"}}'
            for value, _, _ in AMOUNT_CASES
        ],
    )
    assert column(decode.decode_text(messages_df), "amount", "msg_offset") == [
        text for _, text, _ in AMOUNT_CASES
    ]
    typed_rows = collect_records(decode.decode_typed(messages_df), "msg_offset")
    assert [row["amount"] for row in typed_rows] == [
        amount and Decimal(amount) for _, _, amount in AMOUNT_CASES
    ]
    assert {row["status"] for row in typed_rows} == {"x"}


def test_text_decoder_normalizes_numbers_to_plain_notation(spark):
    rng = Random(0)
    numbers = [
        f"{rng.choice(['', '-'])}{rng.choice([0, 7, 120, 10**20])}"
        f"{rng.choice(['', '.0', '.05', '.500'])}{rng.choice(['', 'e0', 'E+2', 'e-1', 'e-25', 'e30'])}"
        for _ in range(200)
    ]

    def to_plain_notation(number: str) -> str:
        digits = f"{Decimal(number):f}"
        digits = digits.rstrip("0").rstrip(".") if "." in digits else digits
        return "0" if digits == "-0" else digits

    decoded_df = decode.decode_text(
        messages(spark, [f'{{"amount":{number}}}' for number in numbers])
    )
    assert column(decoded_df, "amount", "msg_offset") == [
        to_plain_notation(number) for number in numbers
    ]


def test_typed_decoder_parses_timestamps(spark):
    raw_timestamps = [
        "2026-03-01T05:30:00+05:30",
        " 2026-03-01 ",
        1772323200,
        "1772323200",
        1772323200.5,
        "soon",
        10**30,
    ]
    raw_timestamps += ["86400", "-3600", 2026.0, True, "T"]
    decoded_df = decode.decode_typed(
        messages(spark, [{"event_ts": ts} for ts in raw_timestamps])
    )
    assert column(decoded_df, "event_ts", "msg_offset") == [START] * 3 + [None] * 9


def test_time_only_values_use_the_arrival_date(spark):
    times = ["08:30:00", " T08:30:00Z", "10:30:00+02:00"]
    decoded_df = decode.decode_typed(
        messages(spark, [{"event_ts": time} for time in times])
    )
    assert column(decoded_df, "event_ts", "msg_offset") == [at(hours=8.5)] * 3
    feed_df = feed(spark, [event(event_ts=times[0], received_at=at(days=3, hours=20))])
    assert column(gate.with_parsed_timestamps(feed_df), "event_ts", "row_id") == [
        at(days=3, hours=8.5)
    ]


def test_large_exponents_are_expanded_for_display_but_not_for_validation(spark):
    messages_df = messages(
        spark,
        [
            f'{{"amount":{number}}}'
            for number in ("1e10001", "-25e-20002", "0e99999999999")
        ],
    )
    expected = ["1" + "0" * 10_001, "-0." + "0" * 20_000 + "25", "0"]
    assert (
        column(decode.decode_text(messages_df, all_digits=True), "amount", "msg_offset")
        == expected
    )

    overflow_df = messages(
        spark, [json.dumps(event(amount="?")).replace('"?"', "1e99999999999")]
    )
    assert (
        collect_records(gate.judge(decode.decode_text(overflow_df), ["msg_offset"]))[0][
            "reason_code"
        ]
        == "INVALID_AMOUNT"
    )
    with pytest.raises(Exception, match="no string can hold"):
        decode.decode_text(overflow_df, all_digits=True).collect()


def test_malformed_payloads_are_kept_as_nulls_and_classified(spark):
    messages_df = messages(
        spark, [payload for payload, _ in MALFORMED_PAYLOAD_CASES] + [{"status": None}]
    )
    raw_rows = collect_records(decode.to_raw_rows(messages_df))
    assert len(raw_rows) == len(MALFORMED_PAYLOAD_CASES) + 1
    assert {row[key] for row in raw_rows for key in PAYLOAD_KEYS} == {None}
    errors_df = decode.parse_payloads(messages_df).select(
        "msg_offset", decode.payload_error_reason().alias("problem")
    )
    assert column(errors_df, "problem", "msg_offset") == [
        reason for _, reason in MALFORMED_PAYLOAD_CASES
    ] + [None]


def make_corrupted_payloads(count: int) -> dict[str, dict | None]:
    """Map payloads with one or two random character edits to their parsed JSON object, or None if not an object."""
    rng = Random(0)
    valid_payload = json.dumps(event(memo={"source": ["a", 1]}), separators=(",", ":"))
    payloads = {}
    while len(payloads) < count:
        text = valid_payload
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(text))
            inserted = rng.choice(["", *'"\\,:{}[] \t\n0-e.'])
            text = text[:index] + inserted + text[index + rng.choice([0, 1]) :]
        try:
            parsed = json.loads(text)
        except json.JSONDecodeError as error:
            # Spark ignores text after a complete object.
            if error.msg != "Extra data":
                payloads[text] = None
        else:
            payloads[text] = parsed if isinstance(parsed, dict) else None
    return payloads


def test_both_decoders_match_a_strict_json_parser_on_corrupted_payloads(spark):
    payloads = make_corrupted_payloads(20_000)
    messages_df = messages(spark, list(payloads))
    text_rows = collect_records(decode.decode_text(messages_df), "msg_offset")
    typed_rows = collect_records(decode.decode_typed(messages_df), "msg_offset")
    string_fields = ("event_id", "event_type", "source", "account_id", "status")
    for (payload, parsed), text_row, typed_row in zip(
        payloads.items(), text_rows, typed_rows, strict=True
    ):
        assert text_row["is_object"] == (parsed is not None), payload
        if parsed is None:
            assert {
                row[key] for row in (text_row, typed_row) for key in PAYLOAD_KEYS
            } == {None}, payload
        for key in string_fields if parsed else ():
            assert text_row[key] == typed_row[key] == parsed.get(key), payload


def test_large_payload_is_decoded_without_truncation(spark):
    messages_df = messages(
        spark, [{"memo": 'é"\\' * 200_000, "attempt": 2, **event(amount=12.5)}]
    )
    assert collect_records(decode.decode_text(messages_df).select(*EVENT_FIELDS)) == [
        event(amount="12.5")
    ]


def test_contract_validation_lists_every_violation(spark):
    cases = [
        (event(amount=-5.5), "1.0", [], []),
        (event(schema_version="2", zone="a", Zone="b"), "2", [], ["Zone", "zone"]),
        (
            event(schema_version=None, account_id=12),
            None,
            ["schema_version", "account_id"],
            [],
        ),
        (
            event(status="posted", event_ts="2026-03-01", amount="1.500"),
            "1.0",
            ["event_ts", "amount", "status"],
            [],
        ),
        (event(event_id=uuid(1) + "\n", account_id=" "), "1.0", ["event_id"], []),
        ("[]", None, ["payload"], []),
    ]
    validated_rows = collect_records(
        contract.validate_messages(messages(spark, [case[0] for case in cases])),
        "msg_offset",
    )
    actual = [
        (row["schema_version"], row["violations"], row["unknown_keys"])
        for row in validated_rows
    ]
    assert actual == [case[1:] for case in cases]
    assert [row["conforms"] for row in validated_rows] == [True] + [False] * 5


def test_checked_encoding_produces_canonical_json(spark):
    event_ts = datetime(2026, 3, 1, 8, 0, 0, 120, timezone.utc)
    non_canonical_event = typed_event(
        event_id=uuid(1).upper(),
        event_ts=event_ts,
        account_id='é"/',
        amount=Decimal("-0.5"),
    )
    [row] = collect_records(
        encode.encode_checked(make_df(spark, [non_canonical_event], model.EVENT_SCHEMA))
    )
    expected = event(
        event_ts="2026-03-01T08:00:00.000120Z", account_id='é"/', amount="-0.50"
    )
    assert row["msg_value"] == json.dumps(
        {"schema_version": "1.0", **expected}, separators=",:", ensure_ascii=False
    )


def test_unchecked_encoding_is_lossless(spark, awkward_dir):
    for row in collect_records(
        encode.encode_unchecked(OUTBOX.read(spark, awkward_dir))
    ):
        payload = json.loads(row["msg_value"])
        parsers = {"event_ts": datetime.fromisoformat, "amount": Decimal}
        round_tripped = {
            key: parsers.get(key, str)(text) for key, text in payload.items()
        }
        assert round_tripped == {
            field: row[field] for field in EVENT_FIELDS if row[field] is not None
        }


def test_republished_valid_rows_satisfy_the_contract(spark, awkward_dir):
    encoded_df = encode.encode_validated_rows(
        gate.judge(FEED.read(spark, awkward_dir), ["row_id"])
    )
    valid_df = encoded_df.where(~gate.is_rejected()).select(
        col("msg_value").cast("binary")
    )
    assert {
        row["conforms"] for row in collect_records(contract.validate_messages(valid_df))
    } == {True}
