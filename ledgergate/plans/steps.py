"""Individual quality gate steps, each exposed as a row-level query over the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgergate.functions.checks import is_amount
from ledgergate.functions.cleaning import clean_field, strip_currency_formatting
from ledgergate.model import AMOUNT
from ledgergate.operators import gate
from ledgergate.operators.skew import flag_first_per_key
from ledgergate.sources.tables import FEED


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the feed's ids, categorical fields and amounts without validating or dropping rows."""
    return gate.clean_events(FEED.read(spark, data_dir))


def trim_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from event and account ids, preserving case."""
    return clean_events(spark, data_dir).select("row_id", "event_id", "account_id")


def fold_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim categorical fields, lowercasing event type and source and uppercasing status."""
    return clean_events(spark, data_dir).select(
        "row_id", "event_type", "source", "status"
    )


def strip_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip surrounding spaces, commas and a leading dollar sign from amounts."""
    amount = strip_currency_formatting(col("amount"))
    return FEED.read(spark, data_dir).select("row_id", amount.alias("amount"))


def pad_amount_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip currency formatting from amounts and pad them to two decimal places."""
    return FEED.read(spark, data_dir).select(
        "row_id", clean_field("amount").alias("amount")
    )


def cast_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast cleaned amounts to decimal, returning null for those that fail validation."""
    amount_text = col("amount")
    amount = when(
        is_amount(amount_text, AMOUNT.precision), amount_text.try_cast(AMOUNT)
    )
    return clean_events(spark, data_dir).select("row_id", amount.alias("amount"))


def first_missing_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each row's first missing required field, if any."""
    missing_field = gate.first_missing_field()
    return clean_events(spark, data_dir).select(
        "row_id", missing_field.alias("field_name")
    )


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each row has all seven required fields."""
    is_complete = gate.first_missing_field().isNull()
    return clean_events(spark, data_dir).select("row_id", is_complete.alias("passes"))


def check_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the event id is a hyphenated UUID."""
    return _check_field(spark, data_dir, "event_id")


def check_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the event time string parses as a valid timestamp."""
    return _check_field(spark, data_dir, "event_ts")


def check_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the cleaned amount is unsigned, has two decimal places and fits the amount type."""
    return _check_field(spark, data_dir, "amount")


def check_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the event type is one of the six allowed values."""
    return _check_field(spark, data_dir, "event_type")


def check_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the source is one of the nine allowed values."""
    return _check_field(spark, data_dir, "source")


def check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the status is one of the four allowed values."""
    return _check_field(spark, data_dir, "status")


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows that share an event id with an earlier row, whether or not that row is valid."""
    events_df = clean_events(spark, data_dir)
    flagged_df = flag_first_per_key(
        events_df, [col("event_id")], gate.dedup_order(["row_id"]), "first"
    )
    is_duplicate = col("event_id").isNotNull() & ~col("first")
    return flagged_df.select("row_id", "event_id", is_duplicate.alias("is_duplicate"))


def reason_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code of each row's first failed validation rule, or null for valid rows."""
    return _validate_feed(spark, data_dir).select("row_id", "reason_code")


def reason_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message for each row's first failed validation rule, or null for valid rows."""
    return _validate_feed(spark, data_dir).select("row_id", "reason_detail")


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned valid rows with all feed columns and the amount cast to decimal."""
    feed_df = FEED.read(spark, data_dir)
    return gate.get_accepted_events(feed_df, ["row_id"], feed_df.columns).select(
        *feed_df.columns
    )


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rejected rows with all feed columns followed by the rejection reason."""
    return gate.rejected_rows(_validate_feed(spark, data_dir))


def _check_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    events_df = clean_events(spark, data_dir)
    return events_df.select(
        "row_id", field, gate.field_validity_checks(events_df)[field].alias("passes")
    )


def _validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.judge(FEED.read(spark, data_dir), ["row_id"])
