"""Deserialize topic messages into events. No message is dropped, and streaming is supported.

Typed decoding produces the raw table's columns and sets unparseable values to null. Text
decoding does no casting, so a malformed amount or timestamp is preserved for the gate to report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    length,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    schema_of_variant,
    transform_values,
    when,
)

from ledgergate.functions import json_text
from ledgergate.functions.money import parse_amount
from ledgergate.functions.times import from_epoch_seconds, parse_timestamp
from ledgergate.model import PAYLOAD_KEYS, WIRE_EVENT_SCHEMA

PARSED_COLUMNS = ("entries", "types", "plain_entries")
# No valid amount, timestamp, id or enum value has this many zeros, so expanding such a number does
# not affect validation. Leaving it as sent stops a tiny payload from exhausting executor memory.
MAX_EXPANDED_ZEROS = 10_000
EVENT_ID_PATTERN = r'"event_id"\s*+:\s*+" *+([^" ]*+)'
# Maps the raw table's lineage columns to the message envelope columns they are copied from.
LINEAGE_COLUMNS = {
    "kafka_timestamp": "msg_timestamp",
    "kafka_partition": "msg_partition",
    "kafka_offset": "msg_offset",
}


def parse_payloads(
    messages: DataFrame, max_zeros: int | None = MAX_EXPANDED_ZEROS
) -> DataFrame:
    """Add three map columns keyed by the top-level keys of `msg_value`.

    `entries` holds each value as text and is null unless the payload is a JSON object. `types`
    holds the JSON types and is null if all are strings. `plain_entries` is `entries` with
    numbers in plain notation, except those that would need more than `max_zeros` zeros.
    In the common case, where all values are strings, the message is parsed only once.
    """
    text = col("_text")
    entries = col("entries")
    types = col("types")

    def expand_number(key: Column, value: Column) -> Column:
        expanded = json_text.to_plain_notation(value)
        if max_zeros:
            expanded = when(
                json_text.exceeds_zero_padding(value, max_zeros), value
            ).otherwise(expanded)
        return when(types[key] == "number", expanded).otherwise(entries[key])

    has_numbers = entries.isNotNull() & array_contains(map_values(types), "number")
    expanded_entries = transform_values(
        json_text.parse_exact_entries(text), expand_number
    )
    return (
        messages.withColumn("_text", json_text.decode_utf8(col("msg_value")))
        .withColumns(
            {"entries": json_text.entries(text), "types": json_text.value_types(text)}
        )
        .withColumn(
            "plain_entries", when(has_numbers, expanded_entries).otherwise(entries)
        )
        .drop("_text")
    )


def is_object() -> Column:
    """Check whether a parsed payload is a JSON object."""
    return col("entries").isNotNull()


def json_type(key: Column | str) -> Column:
    """Return the JSON type of the value at `key`, which must exist in the parsed payload."""
    return coalesce(col("types")[key], lit("string"))


def extract_text_fields() -> dict[str, Column]:
    """Return the eight event columns of a parsed payload as strings."""
    return {key: col("plain_entries")[key] for key in PAYLOAD_KEYS}


def decode_text(messages: DataFrame, all_digits: bool = False) -> DataFrame:
    """Add `is_object` and the event fields as strings, keeping the payload and other columns.

    Set `all_digits` to fully expand numbers when the text is the output, not just validation input.
    """
    decoded_cols = {"is_object": is_object(), **extract_text_fields()}
    parsed_df = parse_payloads(messages, None if all_digits else MAX_EXPANDED_ZEROS)
    return parsed_df.withColumns(decoded_cols).drop(*PARSED_COLUMNS)


def decode_for_gate(messages: DataFrame) -> DataFrame:
    """Decode to strings with numbers fully expanded, since rejected rows report the values.

    A number too long to expand into a string is left as sent, so that the row is rejected instead
    of failing the job.
    """
    return (
        parse_payloads(messages, json_text.MAX_ZEROS)
        .withColumns(extract_text_fields())
        .drop(*PARSED_COLUMNS)
    )


def decode_typed(messages: DataFrame) -> DataFrame:
    """Add the typed event fields, keeping the payload and other columns."""
    text = json_text.decode_utf8(col("msg_value"))
    event = col("_event")
    raw_ts = event["event_ts"]
    raw_amount = event["amount"]
    ts_type = schema_of_variant(raw_ts)
    ts_text = raw_ts.cast("string")
    parsed_ts = when(
        ts_type == "STRING", parse_timestamp(ts_text, col("msg_timestamp"))
    ).when(ts_type == "BIGINT", from_epoch_seconds(ts_text))
    # A number with an exponent or very many digits is parsed as a double, so reparse it as text.
    amount_text = when(
        schema_of_variant(raw_amount) == "DOUBLE",
        json_text.parse_exact_entries(text)["amount"],
    ).otherwise(raw_amount.cast("string"))
    fields = {
        **{key: event[key] for key in PAYLOAD_KEYS},
        "event_ts": parsed_ts,
        "amount": parse_amount(amount_text),
    }
    is_parseable = event[json_text.CORRUPT_RECORD_COLUMN].isNull()
    return (
        messages.withColumn("_event", json_text.members(text, WIRE_EVENT_SCHEMA))
        .withColumns({key: when(is_parseable, value) for key, value in fields.items()})
        .drop("_event")
    )


def to_raw_rows(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build raw table rows from the typed event, the message's lineage and any `extra_cols`."""
    lineage_cols = [col(source).alias(name) for name, source in LINEAGE_COLUMNS.items()]
    return decode_typed(messages).select(*PAYLOAD_KEYS, *lineage_cols, *extra_cols)


def extract_approx_event_ids(messages: DataFrame) -> DataFrame:
    """Extract `event_id` by regex. Much cheaper than parsing, but only suitable for estimates."""
    event_id = regexp_extract(col("msg_value").cast("string"), EVENT_ID_PATTERN, 1)
    return messages.select(event_id.alias("event_id"))


def payload_error_reason() -> Column:
    """Return why a parsed message contains no event, or null if it has any event field."""
    value = col("msg_value")
    text = json_text.decode_utf8(value)
    has_event_key = arrays_overlap(map_keys("entries"), lit(list(PAYLOAD_KEYS)))
    return (
        when(is_object(), when(~has_event_key, "no_event_field"))
        .when(value.isNull(), "null_value")
        .when(length(value) == 0, "empty_value")
        .when(text.isNull(), "not_utf8")
        .when(json_text.is_json(text), "not_object")
        .otherwise("not_json")
    )
