"""Parse and serialise flat JSON objects losslessly."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    greatest,
    left,
    length,
    lit,
    overlay,
    raise_error,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    rtrim,
    schema_of_variant,
    struct,
    to_json,
    transform_values,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from ledgergate.functions.checks import matches_fully

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
CORRUPT_RECORD_COLUMN = "_unreadable"
NUMBER_PATTERN = r"-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Captures everything up to the next number outside a string literal, then the number itself.
NEXT_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({NUMBER_PATTERN})'
# Matches a key followed by a non-string value. False positives are harmless.
NON_STRING_VALUE_PATTERN = r'"\s*+:\s*+[^"\s]'
# Spark strings are limited to 2 GiB, and one must fit several copies of a number's digits.
MAX_ZEROS = 2**28


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(data.cast("string"))


def entries(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to string values; null for other input."""
    return from_json(text, "map<string,string>", STRICT_JSON_OPTIONS)


def members(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct of the schema's fields plus `CORRUPT_RECORD_COLUMN`.

    That field is null unless the record is malformed. If it is set, ignore the other fields: the
    parser can recover after a malformed string and still populate them.
    """
    parse_schema = StructType([*schema]).add(CORRUPT_RECORD_COLUMN, "string")
    return from_json(
        text,
        parse_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )


def parse_exact_entries(text: Column) -> Column:
    """Parse like `entries`, but preserve numeric precision by avoiding conversion to double."""
    return entries(regexp_replace(text, NEXT_NUMBER_PATTERN, '$1"$2"'))


def value_types(text: Column) -> Column:
    """Map each top-level key to its JSON type; null, without parsing, if all are clearly strings."""

    def to_json_type(_: Column, spark_type: Column) -> Column:
        return (
            when(spark_type == "STRING", "string")
            .when(spark_type.isNull() | (spark_type == "VOID"), "null")
            .when(spark_type == "BOOLEAN", "boolean")
            .when(spark_type.startswith("OBJECT"), "object")
            .when(spark_type.startswith("ARRAY"), "array")
            .otherwise("number")
        )

    values = from_json(text, "map<string,variant>", STRICT_JSON_OPTIONS)
    spark_types = transform_values(values, lambda _, value: schema_of_variant(value))
    return when(
        text.rlike(NON_STRING_VALUE_PATTERN),
        transform_values(spark_types, to_json_type),
    )


def is_json(text: Column) -> Column:
    """Check whether the text is a valid JSON value of any type."""
    is_scalar = matches_fully(text, rf"\s*+(?:{NUMBER_PATTERN}|true|false|null)\s*+")
    return is_scalar | (text.rlike(r'^\s*+["\[{]') & try_parse_json(text).isNotNull())


def to_plain_notation(number: Column) -> Column:
    """Format a JSON number without an exponent or trailing zeros: `-1.250e2` becomes `-125`.

    Fails the query if the expanded number is too long to fit in a string.
    """
    integer_part = regexp_extract(number, r"\d+", 0)
    exponent = _parse_exponent(number).cast("int")
    digits = concat(integer_part, regexp_extract(number, r"\.(\d+)", 1))
    point_position = length(integer_part) + exponent
    padded = concat(
        repeat(lit("0"), 1 - point_position), digits, repeat(lit("0"), exponent)
    )
    with_point = overlay(padded, lit("."), greatest(point_position, lit(1)) + 1, lit(0))
    magnitude = regexp_replace(rtrim(with_point, lit("0")), r"^0+(?=\d)|\.\z", "")
    sign = when(number.startswith("-") & (magnitude != "0"), "-").otherwise("")
    error_message = concat(
        lit("no string can hold the plain digits of "), left(number, lit(60))
    )
    return when(
        exceeds_zero_padding(number, MAX_ZEROS), raise_error(error_message)
    ).otherwise(concat(sign, magnitude))


def exceeds_zero_padding(number: Column, max_zeros: int) -> Column:
    """Check whether plain notation needs more than `max_zeros` zeros beyond the number's length."""
    return F.abs(_parse_exponent(number)) > length(number) + max_zeros


def _parse_exponent(number: Column) -> Column:
    """Parse the exponent as a double, since it is unbounded. Ignore it if the mantissa is zero."""
    exponent = regexp_substr(number, lit(r"(?<=[eE]).+")).cast("double")
    return coalesce(when(~number.rlike(r"^-?[0.]++[eE]"), exponent), lit(0.0))


def to_json_object(values: Mapping[str, Column]) -> Column:
    """Serialise to a compact JSON object, preserving key order and omitting null values."""
    fields = [value.alias(key) for key, value in values.items()]
    return to_json(struct(*fields), {"ignoreNullFields": "true"})
