"""DuckDB SQL reference implementations of the queries in `steps`."""

from ledgergate.plans import shared_sql as sql
from ledgergate.plans.shared_sql import CLEANED_FEED, FIRST_MISSING, VALIDATED_FEED


def _build_check_query(field: str) -> str:
    return f"SELECT row_id, {field}, {sql.is_valid_field(field)} AS passes FROM {CLEANED_FEED}"


CLEAN_EVENTS = f"SELECT * FROM {CLEANED_FEED}"
TRIM_IDENTIFIERS = f"SELECT row_id, event_id, account_id FROM {CLEANED_FEED}"
FOLD_CATEGORICALS = f"SELECT row_id, event_type, source, status FROM {CLEANED_FEED}"
STRIP_CURRENCY = f"SELECT row_id, {sql.STRIPPED_AMOUNT} AS amount FROM txn_feed"
PAD_AMOUNT_SCALE = f"SELECT row_id, amount FROM {CLEANED_FEED}"
CAST_AMOUNT = f"""
SELECT row_id, CASE WHEN {sql.is_valid_field("amount")} THEN try_cast(amount AS DECIMAL(10, 2)) END AS amount
FROM {CLEANED_FEED}"""

FIRST_MISSING_FIELD = (
    f"SELECT row_id, {FIRST_MISSING} AS field_name FROM {CLEANED_FEED}"
)
CHECK_REQUIRED = f"SELECT row_id, {FIRST_MISSING} IS NULL AS passes FROM {CLEANED_FEED}"
CHECK_UUID = _build_check_query("event_id")
CHECK_TIMESTAMP = _build_check_query("event_ts")
CHECK_AMOUNT = _build_check_query("amount")
CHECK_EVENT_TYPE = _build_check_query("event_type")
CHECK_SOURCE = _build_check_query("source")
CHECK_STATUS = _build_check_query("status")

FLAG_DUPLICATES = f"""
SELECT row_id, event_id, event_id IS NOT NULL AND copy_number > 1 AS is_duplicate FROM {VALIDATED_FEED}"""
REASON_CODE = f"SELECT row_id, reason_code FROM {VALIDATED_FEED}"
REASON_DETAIL = f"SELECT row_id, reason_detail FROM {VALIDATED_FEED}"
VALID_EVENTS = f"""
SELECT row_id, batch_id, received_at, {sql.PAYLOAD_COLUMNS}, memo FROM {VALIDATED_FEED} WHERE reason_code IS NULL"""
REJECTED_EVENTS = f"""
SELECT row_id, batch_id, received_at, schema_version, event_id, event_type, event_ts, source, account_id,
    amount_text AS amount, status, memo, reason_code, reason_detail
FROM {VALIDATED_FEED} WHERE reason_code IS NOT NULL"""
