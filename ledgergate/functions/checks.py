"""Null-safe predicates on single values. They never return null, so they can be negated safely."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, concat_ws, split, trim, when

from ledgergate.functions.times import parse_timestamp

# Case-insensitive hex digits in 8-4-4-4-12 groups; any UUID version is accepted.
UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
# Line-based producers leave a trailing newline on their last column, which validation allows.
OPTIONAL_NEWLINE_PATTERN = r"\n?"


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return holds(text.rlike(rf"\A(?:{pattern})\z"))


def is_missing(value: Column) -> Column:
    """Check whether the value is null, empty or only spaces."""
    return ~holds(trim(value.cast("string")) != "")


def is_uuid(text: Column) -> Column:
    return matches_fully(text, UUID_PATTERN)


def is_event_id(text: Column) -> Column:
    return matches_fully(text, UUID_PATTERN + OPTIONAL_NEWLINE_PATTERN)


def is_time(value: Column) -> Column:
    return parse_timestamp(value).isNotNull()


def is_amount(text: Column, precision: int) -> Column:
    """Check for an unsigned number with exactly two decimals that fits `decimal(precision, 2)`."""
    return matches_fully(
        text, rf"0*\d{{1,{precision - 2}}}\.\d\d{OPTIONAL_NEWLINE_PATTERN}"
    )


def is_one_of(text: Column, allowed_values: Iterable[str]) -> Column:
    return holds(text.isin(*allowed_values))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    joined_names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return array_remove(split(joined_names, ","), "")
