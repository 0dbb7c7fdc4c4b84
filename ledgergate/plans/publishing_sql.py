"""DuckDB reference SQL for the `publishing` queries, except those that use random values."""

from ledgergate.model import EVENT_FIELDS, ALLOWED_VALUES
from ledgergate.plans import shared_sql as sql

_PASSTHROUGH_FIELDS = {field: field for field in EVENT_FIELDS}
_TEXT_FIELDS = {
    **_PASSTHROUGH_FIELDS,
    "event_ts": sql.format_iso_timestamp("event_ts"),
    "amount": "CASE WHEN amount = round(amount, 2) THEN amount::DECIMAL(20, 2)::VARCHAR ELSE amount::VARCHAR END",
}
_VERSION_FIELD = {"schema_version": "coalesce(schema_version, '1.0')"}
_CONTRACT_CHECKS = {
    "event_id": f"regexp_full_match(event_id, '{sql.UUID_PATTERN}')",
    "event_ts": "event_ts IS NOT NULL",
    "account_id": "account_id <> ''",
    "amount": "amount = round(amount, 2) AND abs(amount) < 10000000000",
    **{
        field: f"{field} IN ({sql.quote_literals(allowed)})"
        for field, allowed in ALLOWED_VALUES.items()
    },
}

ENCODE_UNCHECKED = f"""
SELECT outbox_id, account_id AS msg_key, {sql.json_object(_TEXT_FIELDS)} AS msg_value FROM txn_outbox"""

ENCODE_CHECKED = f"""
SELECT outbox_id,
    {sql.matching_names({field: f"({_CONTRACT_CHECKS[field]}) IS NOT TRUE" for field in EVENT_FIELDS})} AS violations,
    CASE WHEN violations = [] THEN account_id END AS msg_key,
    CASE WHEN violations = []
        THEN {sql.json_object({**_VERSION_FIELD, **_TEXT_FIELDS, "event_id": "lower(event_id)"})} END AS msg_value
FROM txn_outbox"""

PUBLISH_OUTBOX = ENCODE_CHECKED

_CANONICAL_FIELDS = {
    **_VERSION_FIELD,
    **_PASSTHROUGH_FIELDS,
    "event_id": "lower(rtrim(event_id, chr(10)))",
    "event_ts": sql.format_iso_timestamp(
        f"({sql.parse_timestamp('event_ts', 'received_at')})"
    ),
    "amount": "amount::VARCHAR",
}
_REJECTED_FIELDS = {
    **_PASSTHROUGH_FIELDS,
    "amount": "amount_text",
    "reason_code": "reason_code",
    "reason_detail": "reason_detail",
}
REPUBLISH_GATED_EVENTS = f"""
SELECT row_id, CASE WHEN reason_code IS NULL THEN 'valid' ELSE 'rejected' END AS destination,
    nullif(account_id, '') AS msg_key,
    CASE WHEN reason_code IS NULL THEN {sql.json_object(_CANONICAL_FIELDS)} ELSE {sql.json_object(_REJECTED_FIELDS)} END AS msg_value
FROM {sql.VALIDATED_FEED}"""


def _build_fault_query(fault: str, field: str, value: str) -> str:
    select_list = ", ".join(
        f"{expr} AS {name}"
        for name, expr in {**_TEXT_FIELDS, field: f"'{value}'"}.items()
    )
    return f"SELECT entry_id, '{fault}' AS fault, {select_list} FROM {sql.DISTINCT_HISTORY}"


FAULT_BAD_STATUS = _build_fault_query("bad_status", "status", "CANCELLED")
FAULT_BAD_AMOUNT = _build_fault_query("bad_amount_type", "amount", "Not a number")
