"""Validation of the strict data contract for producers. Unlike the gate, it does no cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    lit,
    map_contains_key,
    map_keys,
    size,
    sort_array,
    when,
)

from ledgergate.functions import checks
from ledgergate.model import (
    DEFAULT_SCHEMA_VERSION,
    EVENT_FIELDS,
    PAYLOAD_KEYS,
    ALLOWED_VALUES,
)
from ledgergate.operators import decode

# The contract allows signed amounts with precision 12 and scale 2.
MAX_INTEGER_DIGITS = 10
AMOUNT_PATTERN = rf"[+-]?\d{{1,{MAX_INTEGER_DIGITS}}}(?:\.\d\d?)?"
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"


def event_violations() -> Column:
    """Return the names of a typed event's fields that violate the contract, in field order."""
    amount = col("amount")
    field_checks = {
        **_string_field_checks({field: col(field) for field in EVENT_FIELDS}),
        "event_ts": col("event_ts").isNotNull(),
        "amount": checks.holds(
            (F.round(amount, 2) == amount) & (F.abs(amount) < 10**MAX_INTEGER_DIGITS)
        ),
    }
    return checks.matching_condition_names(
        {field: ~field_checks[field] for field in EVENT_FIELDS}
    )


def field_conformance_checks() -> dict[str, Column]:
    """Return a contract conformance check for each of the seven fields of a parsed payload.

    Only `account_id` needs a JSON type check: no number, boolean or nested value can match a
    UUID, an enum value or a timestamp.
    """
    text_fields = decode.extract_text_fields()
    event_ts = text_fields["event_ts"]
    field_checks = {
        **_string_field_checks(text_fields),
        "event_ts": checks.matches_fully(event_ts, TIMESTAMP_PATTERN)
        & checks.is_time(event_ts),
        "amount": checks.matches_fully(text_fields["amount"], AMOUNT_PATTERN),
    }
    field_checks["account_id"] &= decode.json_type("account_id") == "string"
    return {field: field_checks[field] for field in EVENT_FIELDS}


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Add `schema_version`, `violations`, `unknown_keys` and `conforms` to each message."""
    entries = col("entries")
    version = when(
        ~map_contains_key(entries, "schema_version"), DEFAULT_SCHEMA_VERSION
    ).when(decode.json_type("schema_version") == "string", entries["schema_version"])
    violation_conditions = {
        field: ~is_valid for field, is_valid in field_conformance_checks().items()
    }
    violations = checks.matching_condition_names(
        {"schema_version": version.isNull(), **violation_conditions}
    )
    unknown_keys = sort_array(array_except(map_keys(entries), lit(list(PAYLOAD_KEYS))))
    result_cols = {
        "schema_version": version,
        "violations": when(decode.is_object(), violations).otherwise(lit(["payload"])),
        "unknown_keys": coalesce(unknown_keys, array()),
    }
    return (
        decode.parse_payloads(messages_df)
        .withColumns(result_cols)
        .withColumn("conforms", size("violations") + size("unknown_keys") == 0)
        .drop(*decode.PARSED_COLUMNS)
    )


def _string_field_checks(values: dict[str, Column]) -> dict[str, Column]:
    return {
        "event_id": checks.is_uuid(values["event_id"]),
        "account_id": checks.holds(values["account_id"] != ""),
        **{
            field: checks.is_one_of(values[field], allowed)
            for field, allowed in ALLOWED_VALUES.items()
        },
    }
