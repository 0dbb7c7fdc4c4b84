"""Serialize events as messages: JSON objects with string values, keyed by account id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, rtrim, size, when
from pyspark.sql.types import DecimalType

from ledgergate.functions.json_text import to_json_object
from ledgergate.functions.once import with_pushdown_barrier
from ledgergate.functions.times import parse_event_timestamp, format_wire_timestamp
from ledgergate.model import DEFAULT_SCHEMA_VERSION, EVENT_FIELDS, REASON_COLUMNS
from ledgergate.operators import gate
from ledgergate.operators.contract import event_violations


def format_fields_as_text() -> dict[str, Column]:
    """Format the seven fields of a typed event as strings. Fractional cents are never rounded."""
    amount = col("amount")
    rounded_amount = F.round(amount, 2)
    return {
        **{field: col(field) for field in EVENT_FIELDS},
        "event_ts": format_wire_timestamp(col("event_ts")),
        "amount": when(
            rounded_amount == amount, rounded_amount.cast("string")
        ).otherwise(amount.cast("string")),
    }


def build_canonical_payload(
    fields: dict[str, Column], schema_version: Column
) -> Column:
    """Build the payload of a conforming event, with the schema version first and a lowercase id."""
    version = coalesce(schema_version, lit(DEFAULT_SCHEMA_VERSION))
    event_id = lower(fields["event_id"])
    return to_json_object({"schema_version": version, **fields, "event_id": event_id})


def encode_unchecked(events_df: DataFrame) -> DataFrame:
    """Add `msg_key` and `msg_value` to all typed events without validating them."""
    return events_df.withColumns(
        {
            "msg_key": col("account_id"),
            "msg_value": to_json_object(format_fields_as_text()),
        }
    )


def encode_checked(events_df: DataFrame) -> DataFrame:
    """Add `violations` to typed events, and set `msg_key` and `msg_value` on conforming ones."""
    payload = build_canonical_payload(
        format_fields_as_text(), _schema_version(events_df)
    )
    return events_df.withColumn(
        "violations", with_pushdown_barrier(event_violations())
    ).withColumns(
        {
            "msg_key": when(conforms(), col("account_id")),
            "msg_value": when(conforms(), payload),
        }
    )


def conforms() -> Column:
    """Check whether an event's `violations` array is empty."""
    return size("violations") == 0


def encode_validated_rows(validated_df: DataFrame) -> DataFrame:
    """Add `msg_key` and `msg_value` to the gate's output rows.

    A valid row becomes a message that conforms to the contract. A rejected row is serialized with
    its cleaned string values and its rejection reason.
    """
    text_fields = {field: col(field).cast("string") for field in EVENT_FIELDS}
    canonical_fields = {
        **text_fields,
        "event_id": rtrim("event_id", lit("\n")),
        "event_ts": format_wire_timestamp(parse_event_timestamp(validated_df)),
        "amount": col("amount").try_cast(DecimalType(38, 2)).cast("string"),
    }
    rejected_payload = to_json_object(
        {**text_fields, **{name: col(name) for name in REASON_COLUMNS}}
    )
    valid_payload = build_canonical_payload(
        canonical_fields, _schema_version(validated_df)
    )
    return validated_df.withColumns(
        {
            "msg_key": nullif("account_id", lit("")),
            "msg_value": when(gate.is_rejected(), rejected_payload).otherwise(
                valid_payload
            ),
        }
    )


def _schema_version(events_df: DataFrame) -> Column:
    has_version = "schema_version" in events_df.columns
    return col("schema_version") if has_version else lit(DEFAULT_SCHEMA_VERSION)
