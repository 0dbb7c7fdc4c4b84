"""Read nested JSON values while preserving their types and full numeric precision.

Spark's parsers convert long numbers to doubles and return the same string for `1` and `"1"`. To
avoid this, a first pass *tags* the document: the string "a" becomes ":a", and the number 1.5
becomes "1.5:". Once parsed as a string, a value's first character identifies its type. JSON null
maps to SQL null.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    from_json,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    repeat,
    replace,
    rtrim,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)

from ledgergate.functions import json_text
from ledgergate.functions.checks import holds

STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
KEY_PATTERN = rf'"{STRING_BODY_PATTERN}"\s*+:'
NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Both patterns advance one value at a time and do not resume matching after invalid JSON.
NEXT_VALUE_PATTERN = rf'\G((?:[^"\d-]++|{KEY_PATTERN})*+)(?:"({STRING_BODY_PATTERN})"|({NUMBER_PATTERN})(?!\s*+:))'
NEXT_TAG_PATTERN = (
    rf'\G((?:[^"]++|{KEY_PATTERN})*+)(?:("):({STRING_BODY_PATTERN}")|"([^":]++):")'
)
# Possible first characters of a tagged value, by JSON type.
FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": ":",
    "boolean": "tf",
    "number": "-0123456789",
}
JSON_TYPES = (*FIRST_CHARS_BY_TYPE, "null")
# Upper bound on the number of factors of two or five in any divisor that fits in a long.
MAX_DIVISIBILITY_ZEROS = 64


def parse_tagged_members(text: Column) -> Column:
    """Parse a JSON object into a map of keys to tagged values; null for other input."""
    return members(regexp_replace(text, NEXT_VALUE_PATTERN, '$1"$3:$2"'))


def members(value: Column) -> Column:
    return json_text.entries(value)


def elements(value: Column) -> Column:
    return from_json(value, "array<string>", json_text.STRICT_JSON_OPTIONS)


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def has_type(value: Column, json_type: str) -> Column:
    """Check whether the value has the given type, which must be one of `JSON_TYPES`."""
    if json_type == "null":
        return value.isNull()
    return holds(substring(value, 1, 1).isin(*FIRST_CHARS_BY_TYPE[json_type]))


def tag_string(text: Column) -> Column:
    return concat(lit(":"), text)


def string(value: Column) -> Column:
    """Return the content of a tagged string, or null for any other type."""
    return when(has_type(value, "string"), substr(value, lit(2)))


def as_json(value: Column) -> Column:
    """Serialise the value as JSON, preserving the original number literals."""
    quoted = regexp_extract(to_json(array(string(value))), r"(?s)\[(.*)\]", 1)
    return (
        when(value.isNull(), "null")
        .when(has_type(value, "string"), quoted)
        .when(has_type(value, "number"), _number_literal(value))
        .otherwise(_strip_tags(value))
    )


def as_text(value: Column) -> Column:
    """Convert the value to its decoded text: string content, plain notation or compact JSON."""
    wrapped_json = concat(lit('{"value":'), _strip_tags(value), lit("}"))
    return (
        when(has_type(value, "string"), substr(value, lit(2)))
        .when(
            has_type(value, "number"),
            json_text.to_plain_notation(_number_literal(value)),
        )
        .otherwise(json_text.entries(wrapped_json)["value"])
    )


def compare(number: Column, other: Decimal) -> Column:
    """Return -1, 0 or 1 if `number` is below, equal to or above `other`; exact at any magnitude."""
    sign, digits, point = _split_decimal(other)
    other_magnitude = struct(
        lit(float(point)).alias("point"), lit(digits).alias("digits")
    )

    def compare_parts(parts: Column) -> Column:
        magnitude = struct(
            parts["point"].alias("point"), parts["digits"].alias("digits")
        )
        by_magnitude = (
            when(magnitude < other_magnitude, -sign)
            .when(magnitude > other_magnitude, sign)
            .otherwise(0)
        )
        return (
            when(parts["sign"] < sign, -1)
            .when(parts["sign"] > sign, 1)
            .otherwise(by_magnitude)
        )

    return bound(_split_number(number), compare_parts)


def is_multiple(number: Column, divisor: Decimal) -> Column:
    """Check whether `number` is an integer multiple of `divisor` (at most 17 significant digits)."""
    _, digits, point = _split_decimal(divisor)

    def is_divisible(parts: Column) -> Column:
        num_zeros = parts["point"] - length(parts["digits"]) - (point - len(digits))
        padding = repeat(
            lit("0"), least(num_zeros, lit(MAX_DIVISIBILITY_ZEROS)).cast("int")
        )
        remainder = aggregate(
            regexp_extract_all(concat(parts["digits"], padding), lit("."), 0),
            lit(0).cast("long"),
            lambda acc, digit: (10 * acc + digit.cast("long")) % int(digits),
        )
        divides_evenly = lit(True) if digits == "1" else remainder == 0
        return (
            when(parts["sign"] == 0, True)
            .when(num_zeros < 0, False)
            .otherwise(divides_evenly)
        )

    return bound(_split_number(number), is_divisible)


def shift_decimal_point(value: Column, places: int) -> Column:
    """Divide a number or numeric string by 10 ** `places`; return null for any other value."""

    def shift_exponent(text: Column) -> Column:
        mantissa = regexp_extract(text, "^[^eE]*", 0)
        exponent = coalesce(regexp_substr(text, lit("(?<=[eE]).+")), lit("0"))
        shifted_exponent = exponent.try_cast("int").cast("long") - places
        tagged = concat(mantissa, lit("e"), shifted_exponent.cast("string"), lit(":"))
        return when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), tagged)

    return bound(coalesce(string(value), _number_literal(value)), shift_exponent)


def _strip_tags(value: Column) -> Column:
    return regexp_replace(value, NEXT_TAG_PATTERN, "$1$2$3$4")


def _number_literal(value: Column) -> Column:
    return substring_index(value, ":", 1)


def _split_number(number: Column) -> Column:
    """Split a number into `sign`, significant `digits` and `point`: sign * 0.digits * 10 ** point."""
    mantissa = regexp_extract(number, r"[\d.]+", 0)
    scale = length(regexp_extract(mantissa, r"\.(\d+)", 1))
    exponent = coalesce(regexp_substr(number, lit("(?<=[eE])[^:]+")), lit("0"))
    significand = ltrim(replace(mantissa, lit(".")), lit("0"))
    return struct(
        when(significand == "", 0)
        .when(number.startswith("-"), -1)
        .otherwise(1)
        .alias("sign"),
        rtrim(significand, lit("0")).alias("digits"),
        (length(significand) - scale + exponent.try_cast("double")).alias("point"),
    )


def _split_decimal(number: Decimal) -> tuple[int, str, int]:
    digits = "".join(map(str, number.as_tuple().digits)).strip("0")
    return int(number.compare(0)), digits, number.adjusted() + 1
