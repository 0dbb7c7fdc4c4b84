"""Normalise event field strings. Nulls are preserved, and only ASCII spaces are trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

from ledgergate.model import SOURCES


def trimmed(value: Column) -> Column:
    return trim(value.cast("string"))


def lower_word(value: Column) -> Column:
    return lower(trimmed(value))


def upper_word(value: Column) -> Column:
    return upper(trimmed(value))


def strip_currency_formatting(amount: Column) -> Column:
    """Remove all commas and one leading dollar sign: `$1,250` becomes `1250`."""
    return regexp_replace(replace(trimmed(amount), lit(",")), r"^\$", "")


def pad_to_two_decimals(amount: Column) -> Column:
    """Zero-pad an unsigned number to two decimal places. Never rounds."""
    with_tenths = regexp_replace(amount, r"^\d++\z", "$0.0")
    # The backslash makes the zero a literal rather than part of the group number.
    return regexp_replace(with_tenths, r"^\d++\.\d\z", r"$0\0")


def amount_text(amount: Column) -> Column:
    """Normalise an amount. Most are already normalised, and one match is cheaper than four rewrites."""
    text = amount.cast("string")
    is_normalised = text.rlike(r"^\d++\.\d\d\z")
    return when(is_normalised, text).otherwise(
        pad_to_two_decimals(strip_currency_formatting(text))
    )


# event_ts is intentionally omitted: it is validated and passed through unchanged.
CLEANERS = {
    "event_id": trimmed,
    "event_type": lower_word,
    "source": lower_word,
    "account_id": trimmed,
    "amount": amount_text,
    "status": upper_word,
}


def clean_field(field: str) -> Column:
    """Return the cleaned value of one of the seven event fields."""
    return CLEANERS[field](col(field)) if field in CLEANERS else col(field)


def source_or_other(source: Column) -> Column:
    """Map a cleaned source to `other` for reporting if it is unknown or missing."""
    return when(source.isin(*SOURCES), source).otherwise("other")
