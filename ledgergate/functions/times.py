"""Parse, format and subtract timestamps at microsecond precision. Assumes a UTC session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_format,
    lit,
    pmod,
    regexp_replace,
    timestamp_seconds,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Timestamp format used in messages, e.g. 2026-03-01T08:00:00.000000Z.
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
# The largest epoch seconds value that a timestamp can represent.
MAX_EPOCH_SECONDS = (2**63 - 1) // MICROS_PER_SECOND
TIME_OF_DAY_PATTERN = r"^\s*+(?:T(?=\d)|(?=\d\d?:))"
# Arrival timestamp columns of the feed, the topic and the raw table.
ARRIVAL_COLUMNS = ("received_at", "msg_timestamp", "kafka_timestamp")


def parse_timestamp(value: Column, arrival_ts: Column | None = None) -> Column:
    """Parse a timestamp string, returning null if it is invalid.

    Spark's cast would read a signed number or an epoch value of up to six digits as a year, so
    those are rejected first. It would also assign the current date to a time-only value. Here such
    values take the date of `arrival_ts`, or 1970-01-01 if that is unknown.
    """
    text = value.cast("string")
    arrival_date = (
        lit(None) if arrival_ts is None else arrival_ts.cast("date").cast("string")
    )
    date_prefix = concat(coalesce(arrival_date, lit("1970-01-01")), lit(" "))
    text_with_date = regexp_replace(text, TIME_OF_DAY_PATTERN, date_prefix)
    return (
        when(text.rlike(r"^\d{4}-"), text.try_cast("timestamp"))
        .when(text.rlike(TIME_OF_DAY_PATTERN), text_with_date.try_cast("timestamp"))
        .when(~text.rlike(r"^\s*+(?:[+-]|\d{5})"), text.try_cast("timestamp"))
    )


def parse_event_timestamp(df: DataFrame) -> Column:
    """Parse `event_ts` with `parse_timestamp`, using the first non-null arrival column in `df`."""
    arrival_cols = [name for name in ARRIVAL_COLUMNS if name in df.columns]
    arrival_times = [col(name).try_cast("timestamp") for name in arrival_cols]
    return parse_timestamp(
        col("event_ts"), coalesce(*arrival_times) if arrival_times else None
    )


def from_epoch_seconds(value: Column) -> Column:
    seconds = value.try_cast("long")
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return when(in_range, timestamp_seconds(seconds))


def format_wire_timestamp(timestamp: Column) -> Column:
    return date_format(timestamp, WIRE_FORMAT)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to floating point."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def slot(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor_div(unix_micros(timestamp), width_micros)
