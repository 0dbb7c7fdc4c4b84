"""Tests for JSON Schema validation and stored message upgrades, using synthetic and often invalid messages."""

import json
import operator
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import concat, sort_array, variant_get

from ledgergate import SchemaRegistry, config, model
from ledgergate.jobs import versions
from ledgergate.operators import contract
from ledgergate.operators.decode import decode_text
from ledgergate.operators.json_schema import SchemaError
from ledgergate.operators.upgrade import (
    FieldMapping,
    Upgrades,
    to_stored_rows,
    upgrade_events,
)
from ledgergate.sources.tables import MESSAGES
from tests.builders import to_multiset, column, event, messages, collect_records

NON_OBJECT_PAYLOADS = [
    None,
    "",
    "[]",
    "12",
    '"text"',
    "null",
    "{1: 2}",
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": "b 1}',
    b"\xff{}",
]
DEVICE = {"os": "ios", "status": "", "trusted": False}


def dump_with_raw_values(payload: dict, **raw: str) -> str:
    """Serialize the payload, inserting ``raw`` values as literal JSON to preserve their exact digits."""
    members = {**{key: json.dumps(value) for key, value in payload.items()}, **raw}
    return "{" + ", ".join(f'"{key}" : {text}' for key, text in members.items()) + "}"


def violations(spark, schemas: dict, payloads: list) -> list[list[str]]:
    return column(
        SchemaRegistry(schemas).check(messages(spark, payloads)),
        "violations",
        "msg_offset",
    )


def test_json_schema_validation_matches_contract_validation(spark, data_dir):
    amounts = [
        "1.500",
        "1e2",
        "1e-3",
        "-0",
        "9999999999.99",
        "1e10",
        "1.0000000000000000000001",
        '"1.5\\n"',
        "true",
    ]
    edge_cases = [
        *NON_OBJECT_PAYLOADS,
        *(dump_with_raw_values(event(), amount=text) for text in amounts),
        event(event_ts="2026-02-30 00:00:00"),
    ]
    messages_df = MESSAGES.read(spark, data_dir).unionByName(
        messages(spark, edge_cases)
    )
    is_comparable = "schema_version = '1.0' or violations = array('payload')"
    contract_df = contract.validate_messages(messages_df).where(is_comparable)
    contract_df = contract_df.withColumn(
        "violations", sort_array(concat("violations", "unknown_keys"))
    )
    registry_df = SchemaRegistry({"1.0": config.read("schemas/1.0.json")}).check(
        messages_df
    )
    assert to_multiset(registry_df.where(is_comparable)) == to_multiset(
        contract_df.drop("unknown_keys")
    )


def test_each_version_is_validated_against_its_own_schema(spark):
    def make_versioned_event(version: str = "1.1", **overrides) -> dict:
        return event(schema_version=version, **overrides)

    invalid_device = {"os": "ios\n", "trusted": "true", "x": {"y": 1}}
    mistyped_fields = {
        "device": json.dumps(DEVICE),
        "tags": ["a", 1],
        "attempt": "1",
        "offline": None,
    }
    cases = [
        (make_versioned_event(device=DEVICE, tags=[], attempt=2.0, offline=True), []),
        (dump_with_raw_values(make_versioned_event(), attempt="1e400"), []),
        (
            dump_with_raw_values(
                make_versioned_event(),
                attempt="1.00000000000000000000000000000000000000001",
            ),
            ["attempt"],
        ),
        (event(device=DEVICE, Status="POSTED"), ["Status", "device"]),
        (
            make_versioned_event(device=invalid_device),
            ["device.os", "device.status", "device.trusted", "device.x"],
        ),
        (
            make_versioned_event(**mistyped_fields),
            ["attempt", "device", "offline", "tags"],
        ),
        (
            make_versioned_event(device=None, tags=[None], attempt=0),
            ["attempt", "device", "tags"],
        ),
        (make_versioned_event("2.0", amount={"currency": "USD", "value": -12.5}), []),
        (
            make_versioned_event("2.0", amount={"currency": "usd", "value": 0.001}),
            ["amount.currency", "amount.value"],
        ),
        (make_versioned_event("2.0"), ["amount"]),
        ({"schema_version": "2.0"}, sorted(model.EVENT_FIELDS)),
        *(
            (make_versioned_event(version), ["schema_version"])
            for version in ("3.0", 1.0, None)
        ),
        *((payload, ["payload"]) for payload in NON_OBJECT_PAYLOADS),
    ]
    actual = violations(
        spark, config.load_event_schemas(), [payload for payload, _ in cases]
    )
    assert actual == [expected for _, expected in cases]


def test_validates_keywords_not_used_by_bundled_schemas(spark):
    card_schema = {"properties": {"kind": {"const": "card"}}, "required": ["kind"]}
    cases = {
        "types": ({"type": ["null", "boolean"]}, [None, False], [0, "true"]),
        "choices": (
            {"enum": [1, "2", None, True]},
            [1.0, "2", None, True],
            ["1", 2, False, [1]],
        ),
        "length": ({"minLength": 2, "maxLength": 2}, ["é😀", 7], ["a", "abc"]),
        "dollar": ({"pattern": r"[$]\$\p{L}$"}, ["a$$é"], ["$$é\n"]),
        "date": ({"format": "date"}, ["2024-02-29"], ["2026-02-29", "2026"]),
        "zoned": (
            {"format": "date-time"},
            ["2026-03-01T00:00:00Z"],
            ["2026-03-01T00:00:00"],
        ),
        "cards": (
            {"items": card_schema, "minItems": 1, "maxItems": 1},
            [[{"kind": "card"}]],
            [[], [{}], [1, 2]],
        ),
        "one": ({"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}, [2, 9], [6, 5]),
        "all": (
            {"allOf": [{"type": "string"}, {"not": {"const": ""}}]},
            ["a"],
            ["", 1],
        ),
        "if": (
            {
                "if": {"type": "string"},
                "then": {"minLength": 1},
                "else": {"minimum": 5},
            },
            ["a", 5],
            ["", 4],
        ),
        "map": (
            {"not": {"additionalProperties": {"type": "number"}}},
            [{"a": "1"}],
            [{"a": 1}],
        ),
        "pointer": ({"$ref": "#/properties/all/allOf/0"}, [""], [1]),
    }
    document = {"properties": {key: schema for key, (schema, _, _) in cases.items()}}
    payload_cases = [
        ({key: value}, expected)
        for key, (_, valid_values, invalid_values) in cases.items()
        for values, expected in ((valid_values, []), (invalid_values, [key]))
        for value in values
    ]
    actual = violations(
        spark, {"1.0": document}, [payload for payload, _ in payload_cases]
    )
    assert list(zip((payload for payload, _ in payload_cases), actual)) == payload_cases


def test_validates_array_prefix_items_and_contains(spark):
    def is_number(item: object) -> bool:
        return type(item) is int

    number_schema = {"type": "number"}
    rules = {
        "pair": (
            {
                "prefixItems": [number_schema, {"type": ["string", "null"]}],
                "items": False,
            },
            lambda items: len(items) < 3
            and all(map(is_number, items[:1]))
            and items[1:] in ([], ["1"], [None]),
        ),
        "tail": (
            {"prefixItems": [True], "items": number_schema},
            lambda items: all(map(is_number, items[1:])),
        ),
        "some": ({"contains": number_schema}, lambda items: any(map(is_number, items))),
        "few": (
            {"contains": number_schema, "minContains": 0, "maxContains": 1},
            lambda items: items.count(1) < 2,
        ),
        "idle": ({"minContains": 9}, lambda items: True),
    }
    arrays = [
        list(items)
        for size in range(4)
        for items in product([1, "1", None, [1]], repeat=size)
    ]
    document = {"properties": {key: schema for key, (schema, _) in rules.items()}}
    actual = violations(
        spark,
        {"1.0": document},
        [dict.fromkeys(rules, value) for value in [*arrays, "[]", None]],
    )
    expected = [
        sorted(key for key, (_, is_valid) in rules.items() if not is_valid(items))
        for items in arrays
    ]
    assert actual == [*expected, [], []]


@pytest.mark.parametrize("within", [None, "inner"], ids=["message", "nested object"])
def test_validates_property_patterns_names_counts_and_dependencies(spark, within):
    schema = {
        "properties": {
            "card": True,
            "expiry": True,
            "fee": True,
            "x-id": {"minLength": 2},
        },
        "patternProperties": {"^x-": {"type": "string"}, "_at$": {"format": "date"}},
        "additionalProperties": False,
        "propertyNames": {"maxLength": 8},
        "minProperties": 1,
        "maxProperties": 3,
        "dependentRequired": {"card": ["expiry"]},
        "dependentSchemas": {"fee": {"properties": {"card": False}}},
    }
    root_path = ""
    cases = [
        ({"x-id": "ab", "paid_at": "2026-03-01", "expiry": 1}, []),
        ({"x-id": "a", "x-b": 1, "x-c_at": "soon"}, ["x-b", "x-c_at", "x-id"]),
        ({"x-id": 7, "other": 1, "x-too-long": ""}, ["other", "x-id", "x-too-long"]),
        ({"card": None}, ["expiry"]),
        ({"card": 1, "expiry": 1, "fee": 1}, ["card"]),
        ({}, [root_path]),
        ({f"x-{n}": "" for n in range(4)}, [root_path]),
    ]
    if within:
        schema = {"properties": {within: schema}}
        cases = [
            ({within: value}, [f"{within}.{key}".rstrip(".") for key in keys])
            for value, keys in cases
        ]
        cases += [({within: value}, []) for value in (None, "{}", [], 1)]
    actual = violations(spark, {"1.0": schema}, [payload for payload, _ in cases])
    assert actual == [[path or "payload" for path in paths] for _, paths in cases]


def test_numeric_keywords_use_exact_arithmetic(spark):
    rules = {
        "minimum": ("-1.25", operator.ge),
        "exclusiveMinimum": ("0", operator.gt),
        "maximum": ("1e30", operator.le),
        "exclusiveMaximum": ("0.0125", operator.lt),
        "multipleOf": ("0.375", lambda number, divisor: number % divisor == 0),
    }
    document = dump_with_raw_values(
        {},
        properties=dump_with_raw_values(
            {}, **{k: dump_with_raw_values({}, **{k: v}) for k, (v, _) in rules.items()}
        ),
    )
    mantissas = [
        "0",
        "0.00",
        "1",
        "1.25",
        "0.750",
        "125",
        "3" + "0" * 45,
        "1." + "0" * 45 + "1",
    ]
    numbers = [
        "".join(parts)
        for parts in product(["", "-"], mantissas, ["", "e-2", "E+30", "e400"])
    ]
    actual = violations(
        spark,
        {"1.0": document},
        [dump_with_raw_values({}, **dict.fromkeys(rules, n)) for n in numbers],
    )
    for number, violated_keywords in zip(numbers, actual, strict=True):
        exact_value = Fraction(Decimal(number))
        assert violated_keywords == sorted(
            k
            for k, (v, is_valid) in rules.items()
            if not is_valid(exact_value, Fraction(v))
        ), number


@pytest.mark.parametrize(
    ("document", "problem"),
    [
        ("{", "no JSON"),
        ("[]", "#: a schema must be"),
        (
            {"properties": {"a": {"uniqueItems": True}}},
            "#/properties/a/uniqueItems.*not supported",
        ),
        ({"$defs": {"unused": {"format": "email"}}}, "'email' is not supported"),
        ({"type": "text"}, "names no JSON type"),
        ({"required": "a"}, "must list keys"),
        ({"minimum": "1"}, "must be a number"),
        ({"minLength": 1.5}, "must be a count"),
        ({"maxProperties": True}, "#/maxProperties: must be a count"),
        ({"contains": True, "minContains": -1}, "#/minContains: must be a count"),
        ({"prefixItems": []}, "#/prefixItems: must list schemas"),
        ({"patternProperties": {"(": True}}, "#/patternProperties"),
        ({"dependentRequired": {"a": "b"}}, "#/dependentRequired/a.*must list keys"),
        ({"multipleOf": 0}, "must be positive"),
        ({"enum": [{"a": 1}]}, "not supported"),
        ({"anyOf": []}, "must list schemas"),
        ({"pattern": "("}, "#/pattern"),
        ({"$ref": "#/$defs/absent"}, "leads nowhere"),
        ({"$ref": "other.json"}, "no pointer within"),
        ({"properties": {"next": {"$ref": "#"}}}, "recursive"),
    ],
)
def test_invalid_schema_raises_with_error_location(document, problem):
    with pytest.raises(SchemaError, match=f"version 7.*{problem}"):
        SchemaRegistry({"7": document})


def test_adding_a_version_only_requires_a_schema_file(spark, tmp_path):
    (tmp_path / "schemas").mkdir()
    for version, key in (("1.1", "a"), ("1.10", "b")):
        (tmp_path / "schemas" / f"{version}.json").write_text(
            json.dumps({"required": [key]})
        )
    messages_df = messages(
        spark, [{"schema_version": version, "b": 1} for version in ("1.1", "1.10")]
    )
    expected_quarantined = {
        **collect_records(messages_df, "msg_offset")[0],
        "schema_version": "1.1",
        "violations": ["a"],
    }
    for _ in ("run", "rerun"):
        registry = versions.load_registry(spark, tmp_path / "schemas")
        conforming_df, quarantine_df = versions.validate_messages(
            messages_df, registry, tmp_path / "out"
        )
        assert column(conforming_df, "schema_version", "msg_offset") == ["1.10"]
        assert collect_records(quarantine_df) == [expected_quarantined]
    assert [path.name for path in tmp_path.glob("out/conforming/version=*")] == [
        "version=v1.10"
    ]
    plan = registry.check(messages_df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def upgraded(spark, tmp_path, payloads: list, upgrades: Upgrades) -> list[dict]:
    to_stored_rows(messages(spark, payloads)).coalesce(1).write.parquet(
        str(tmp_path / "stored")
    )
    assert spark.read.parquet(str(tmp_path / "stored")).count() == len(payloads)
    runs = [
        versions.upgrade_stored_messages(
            spark, tmp_path / "stored", upgrades, tmp_path / "new"
        )
        for _ in range(2)
    ]
    return collect_records(runs[-1], "msg_offset")


def test_renamed_keys_and_nested_amounts_are_recovered_from_stored_rows(
    spark, tmp_path
):
    def make_v2_payload(version="2.0", **amount) -> dict:
        return {"schema_version": version, "amount": amount}

    digits = "45678901234567890123456789012345678901"
    usd_amount_json = f'{{"value": 1.23{digits}e2, "currency": "USD"}}'
    nested_json = '{"b":[1e400,":a",null],"a":"1:"}'
    cases = [
        (
            {"Amount": "1", "eventTs": "now", "z": 'é"'},
            "1",
            ["event_ts", "amount"],
            {"z": '"é\\""'},
        ),
        ({"Amount": "1", "amount": "2"}, "2", [], {"Amount": '"1"'}),
        (
            {"Amount": 1.5, "amount": None, "ACCOUNT_ID": None},
            None,
            ["account_id"],
            {"Amount": "1.5"},
        ),
        (
            dump_with_raw_values({"schema_version": "2.0"}, Amount=usd_amount_json),
            f"123.{digits}",
            ["amount"],
            {},
        ),
        (make_v2_payload(currency="USD", value=None), None, ["amount"], {}),
        (
            make_v2_payload(value="1", currency="EUR"),
            '{"value":"1","currency":"EUR"}',
            [],
            {},
        ),
        (
            make_v2_payload(2.0, currency="USD", value=1),
            '{"currency":"USD","value":1}',
            [],
            {},
        ),
        (
            dump_with_raw_values({}, x=nested_json, y="null"),
            None,
            [],
            {"x": nested_json, "y": "null"},
        ),
    ]
    upgrades = Upgrades.parse(config.read("upgrades.json"))
    rows = upgraded(
        spark, tmp_path, [case[0] for case in cases] + NON_OBJECT_PAYLOADS, upgrades
    )
    actual = [
        (row["amount"], row["upgraded_fields"], dict(row["extras"])) for row in rows
    ]
    assert actual == [case[1:] for case in cases]
    assert all(row["extra_keys"] == sorted(dict(row["extras"])) for row in rows)


def test_fields_match_decode_text_without_upgrades(spark, tmp_path):
    values = [
        "1e40",
        "-0.50",
        "true",
        '[1.50, {"b": "x y", "a": 1e2}]',
        '" \\u00e9\\n"',
        '"a\\": 1"',
    ]
    payloads = [
        {},
        " " + json.dumps(event(source="\n" * 50_000)),
        *(dump_with_raw_values(event(), amount=v) for v in values),
    ]
    decoded = collect_records(
        decode_text(messages(spark, payloads), all_digits=True), "msg_offset"
    )
    for row, expected in zip(
        upgraded(spark, tmp_path, payloads, Upgrades()), decoded, strict=True
    ):
        assert [row[key] for key in model.PAYLOAD_KEYS] == [
            expected[key] for key in model.PAYLOAD_KEYS
        ]


def test_custom_renames_and_field_mappings_are_configurable(spark, tmp_path):
    upgrades = Upgrades(
        {"v": "schema_version"}, {"3": [FieldMapping("account_id", "payer.account.id")]}
    )
    [row] = upgraded(
        spark, tmp_path, [{"v": "3", "payer": {"account": {"id": "A"}}}], upgrades
    )
    assert (row["account_id"], row["upgraded_fields"]) == (
        "A",
        ["schema_version", "account_id"],
    )
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    assert (
        stored_df.select(variant_get("body", "$.payer.account.id", "string")).first()[0]
        == "A"
    )
    for renames in ({"a": "amuont"}, {"source": "status"}):
        with pytest.raises(ValueError, match="amuont|source"):
            Upgrades(renames)


def test_cents_conversion_and_value_mapping_are_configurable(spark):
    mappings = [
        {"field": "amount", "source": "money.cents", "decimals": 2},
        {
            "field": "status",
            "source": "status",
            "words": {"SETTLED": "POSTED", "POSTED": "PENDING"},
        },
    ]

    def make_payload(cents: str, status: object, version: str = "3.0") -> str:
        return dump_with_raw_values(
            {"schema_version": version, "status": status},
            money=dump_with_raw_values({}, cents=cents),
        )

    both_fields = ["amount", "status"]
    large_number = "1" + "0" * 40
    cases = [
        (make_payload("1250", "SETTLED"), ("12.5", "POSTED", both_fields)),
        (make_payload('"-5"', "POSTED"), ("-0.05", "PENDING", both_fields)),
        (make_payload("1.25e3", "FAILED"), ("12.5", "FAILED", ["amount"])),
        (
            make_payload(f"{large_number}07", None),
            (f"{large_number}.07", None, ["amount"]),
        ),
        *(
            (make_payload(text, 1), (None, "1", []))
            for text in ('"12,50"', '"1\\n"', '"1:2"', "null", "[1]", "true")
        ),
        (make_payload("1250", "SETTLED", "1.0"), (None, "SETTLED", [])),
    ]
    stored_df = to_stored_rows(messages(spark, [payload for payload, _ in cases]))
    upgraded_df = upgrade_events(
        stored_df, Upgrades.parse(json.dumps({"versions": {"3.0": mappings}}))
    )
    actual = [
        (row["amount"], row["status"], row["upgraded_fields"])
        for row in collect_records(upgraded_df, "msg_offset")
    ]
    assert actual == [expected for _, expected in cases]


@pytest.mark.parametrize(
    "conversion",
    [{"decimals": "2"}, {"decimals": -1}, {"decimals": 2, "words": {"a": "b"}}],
)
def test_field_mapping_rejects_invalid_conversion(conversion):
    with pytest.raises(ValueError, match="amount"):
        FieldMapping("amount", "cents", **conversion)
