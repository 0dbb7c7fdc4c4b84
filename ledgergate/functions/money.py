"""Parse and aggregate monetary amounts as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, when

from ledgergate.functions.checks import matches_fully
from ledgergate.model import AMOUNT, CREDIT_TYPES, TOTAL_AMOUNT_TYPE

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def parse_amount(text: Column) -> Column:
    """Parse a decimal rounded to cents, ignoring commas; null for invalid input or overflow.

    The magnitude is checked as a double first, because rounding `1e-999999999` as a decimal
    would compute a billion digits.
    """
    number = replace(text, lit(","))
    magnitude = F.abs(number.try_cast("double"))
    return (
        when(~matches_fully(number, DECIMAL_PATTERN), None)
        .when(magnitude < 1e-3, lit(0).cast(AMOUNT))
        .when(magnitude < 1e9, number.try_cast(AMOUNT))
    )


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the amounts that match the optional condition, returning zero if there are none."""
    filtered_amount = amount if condition is None else when(condition, amount)
    return coalesce(F.sum(filtered_amount), lit(0)).cast(TOTAL_AMOUNT_TYPE)


def is_credit() -> Column:
    return col("event_type").isin(*CREDIT_TYPES)


def signed_amount() -> Column:
    """Return an event's balance change: positive for credits, negative for everything else."""
    return when(is_credit(), col("amount")).otherwise(-col("amount"))
