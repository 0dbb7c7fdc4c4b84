"""DuckDB reference SQL for the queries in `governing`, with their configuration hard-coded."""

from ledgergate.model import EVENT_FIELDS, PAYLOAD_KEYS
from ledgergate.plans import shared_sql as sql

_RULE_VIOLATION_CONDITIONS = {
    "ACCOUNT_FORMAT": "NOT regexp_full_match(account_id, 'ACCT-[0-9]{8}')",
    "FUTURE_EVENT": "event_ts > loaded_at",
    "AMOUNT_RANGE": "amount < 1 OR amount > 5000",
    "UNKNOWN_VERSION": "schema_version <> '1.0'",
}
SWEEP_ACCEPTED_EVENTS = f"""
SELECT entry_id, event_id, count(*) AS copies, broken_codes[1] AS reason_code,
    CASE broken_codes[1]
        WHEN 'ACCOUNT_FORMAT' THEN 'invalid account_id: ' || account_id
        WHEN 'FUTURE_EVENT' THEN 'future event: ' || event_id
        WHEN 'AMOUNT_RANGE' THEN 'invalid amount: ' || amount
        ELSE 'invalid schema_version: ' || schema_version END AS reason_detail,
    broken_codes
FROM (SELECT *, {sql.matching_names(_RULE_VIOLATION_CONDITIONS)} AS broken_codes FROM txn_history)
WHERE broken_codes <> [] GROUP BY ALL"""

TRY_OWN_RULES = f"""
WITH tried AS (SELECT *, {sql.matching_names(_RULE_VIOLATION_CONDITIONS)} AS broken_codes FROM txn_history)
""" + " UNION ALL ".join(
    f"""SELECT {rule_number} AS rule_number, '{code}' AS code,
    count(*) FILTER (WHERE {condition}) AS broken_rows,
    count(*) FILTER (WHERE broken_codes[1] = '{code}') AS reported_rows,
    count(*) FILTER (WHERE broken_codes = ['{code}']) AS sole_rows,
    count(*) FILTER (WHERE ({condition}) IS NULL) AS undecided_rows
FROM tried"""
    for rule_number, (code, condition) in enumerate(
        _RULE_VIOLATION_CONDITIONS.items(), start=1
    )
)


def _has_json_type(path: str, json_type: str) -> str:
    return f"coalesce(json_type(body, '$.{path}') = '{json_type}', false)"


def _has_json_path(path: str) -> str:
    return f"(json_type(body, '$.{path}') IS NOT NULL)"


def _object_violations(name: str, checks: dict[str, str]) -> str:
    """Build SQL listing the invalid paths of an object that must have exactly the `checks` keys."""
    invalid_paths = sql.matching_names(
        {
            f"{name}.{key}": f"NOT coalesce({check}, false)"
            for key, check in checks.items()
        }
    )
    undeclared_keys = f"list_filter(json_keys(body, '$.{name}'), lambda key: key NOT IN ({sql.quote_literals(checks)}))"
    return f"""CASE WHEN {_has_json_type(name, 'OBJECT')}
        THEN {invalid_paths} || list_transform({undeclared_keys}, lambda key: '{name}.' || key) ELSE ['{name}'] END"""


_DEVICE_CHECKS = {
    "os": f"{_has_json_type('device.os', 'VARCHAR')} AND regexp_full_match(body ->> '$.device.os', '[a-z]+')",
    "status": _has_json_type("device.status", "VARCHAR"),
    "trusted": _has_json_type("device.trusted", "BOOLEAN"),
}
_MONEY_CHECKS = {
    "currency": "(body ->> '$.amount.currency') = 'USD'",
    "value": rf"regexp_full_match({sql.extract_json_text('$.amount.value')}, '[+-]?\d{{1,10}}(\.\d\d?)?')",
}
_OPTIONAL_FIELD_CHECKS = {
    "tags": f"{_has_json_type('tags', 'ARRAY')} AND list_has_all(['VARCHAR'], json_type(body, '$.tags[*]'))",
    "attempt": rf"""json_type(body, 'attempt') IN {sql.NUMBER_TYPES}
        AND regexp_full_match({sql.extract_json_text('attempt')}, '[1-9]\d*')""",
    "offline": _has_json_type("offline", "BOOLEAN"),
}
_OPTIONAL_FIELD_VIOLATIONS = {
    key: f"{_has_json_path(key)} AND (version = '1.0' OR NOT ({check}))"
    for key, check in _OPTIONAL_FIELD_CHECKS.items()
}
VALIDATE_SCHEMA_VERSIONS = f"""
WITH versioned AS (
    SELECT *, CASE WHEN is_object AND NOT {_has_json_path('schema_version')} THEN '1.0'
        WHEN {_has_json_type('schema_version', 'VARCHAR')} THEN schema_version END AS version
    FROM {sql.TEXT_MESSAGES}
), judged AS (
    SELECT *,
        {sql.matching_names({field: f"NOT {sql.conforms(field)}" for field in EVENT_FIELDS if field != "amount"})}
        || CASE WHEN version = '2.0' THEN {_object_violations("amount", _MONEY_CHECKS)}
            WHEN {sql.conforms("amount")} THEN [] ELSE ['amount'] END
        || {sql.matching_names(_OPTIONAL_FIELD_VIOLATIONS)}
        || CASE WHEN NOT {_has_json_path('device')} THEN [] WHEN version = '1.0' THEN ['device']
            ELSE {_object_violations("device", _DEVICE_CHECKS)} END
        || list_filter(json_keys(body), lambda key: key NOT IN ({sql.quote_literals([*PAYLOAD_KEYS, *_OPTIONAL_FIELD_CHECKS, "device"])}))
        AS paths
    FROM versioned
)
SELECT msg_partition, msg_offset, version AS schema_version,
    CASE WHEN NOT is_object THEN ['payload']
        WHEN version IN ('1.0', '1.1', '2.0') THEN list_sort(list_distinct(paths))
        ELSE ['schema_version'] END AS violations,
    violations = [] AS conforms
FROM judged"""

_LEGACY_FIELD_NAMES = {
    "event_ts": "eventTs",
    "account_id": "ACCOUNT_ID",
    "amount": "Amount",
}
_RENAME_CONDITIONS = {
    new: f"({_has_json_path(old)} AND NOT {_has_json_path(new)})"
    for new, old in _LEGACY_FIELD_NAMES.items()
}


def _is_usd_amount(key: str) -> str:
    return f"""coalesce({_has_json_type('schema_version', 'VARCHAR')} AND (body ->> 'schema_version') = '2.0'
        AND (body ->> '$.{key}.currency') = 'USD' AND {_has_json_path(f'{key}.value')}, false)"""


def _payload_value(key: str) -> str:
    if key.lower() != "amount":
        return sql.extract_json_text(key)
    return f"CASE WHEN {_is_usd_amount(key)} THEN {sql.extract_json_text(f'$.{key}.value')} ELSE {sql.extract_json_text(key)} END"


_UPGRADED_VALUES = {
    **{key: _payload_value(key) for key in PAYLOAD_KEYS},
    **{
        new: f"CASE WHEN {_RENAME_CONDITIONS[new]} THEN {_payload_value(old)} ELSE {_payload_value(new)} END"
        for new, old in _LEGACY_FIELD_NAMES.items()
    },
}
_USED_LEGACY_NAMES = sql.matching_names(
    {
        _LEGACY_FIELD_NAMES[new]: condition
        for new, condition in _RENAME_CONDITIONS.items()
    }
)
UPGRADE_STORED_EVENTS = f"""
SELECT msg_partition, msg_offset, {", ".join(f"{value} AS {key}" for key, value in _UPGRADED_VALUES.items())},
    {sql.matching_names({**_RENAME_CONDITIONS, "amount": f"{_RENAME_CONDITIONS['amount']} OR {_is_usd_amount('amount')}"})} AS upgraded_fields,
    list_sort(list_filter(json_keys(body), lambda key: NOT list_contains(used_keys, key))) AS extra_keys
FROM (SELECT *, [{sql.quote_literals(PAYLOAD_KEYS)}] || {_USED_LEGACY_NAMES} AS used_keys FROM {sql.PARSED_PAYLOADS})
WHERE body IS NOT NULL"""
