"""Data quality reports for the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgergate.functions.checks import is_uuid
from ledgergate.functions.cleaning import clean_field
from ledgergate.jobs.summaries import IdBloomFilter
from ledgergate.model import STATUSES
from ledgergate.operators import gate
from ledgergate.operators.gate import GateRules
from ledgergate.reports import duplicates, fields, reconciliation, verdicts
from ledgergate.sources.scratch import create_scratch_folder
from ledgergate.sources.tables import ACCOUNTS, FEED, HISTORY, PAYLOADS

PROPOSED_RULES = GateRules(
    statuses=(*STATUSES, "CANCELLED"),
    amount_precision=12,
    invalid_rows_compete=False,
    ignore_id_case=True,
    order_by_instant=True,
)


def gate_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted transactions, and rejected transactions by reason."""
    return verdicts.summarize_outcomes(_validate_feed(spark, data_dir))


def reject_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's daily rejection rate, flagging days above 1.5x the trailing seven-day rate."""
    return verdicts.reject_rate_spikes(_validate_feed(spark, data_dir))


def top_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent rejected values per reason, to help prioritize fixes."""
    return verdicts.top_rejected_values(_validate_feed(spark, data_dir))


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 50 rejected rows per reason for manual review."""
    return verdicts.sample_rejected_rows(_validate_feed(spark, data_dir))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by their current validation outcome and their outcome under PROPOSED_RULES."""
    return verdicts.rule_change_impact(FEED.read(spark, data_dir), PROPOSED_RULES)


def check_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all field validation errors for each row, so producers can fix them in one pass."""
    errors_df = fields.collect_field_errors(FEED.read(spark, data_dir))
    return errors_df.select("row_id", "missing_fields", "invalid_fields", "passes")


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which field errors co-occur and how many rows would pass if a single field were fixed."""
    return fields.rule_overlap(FEED.read(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and length of the seven event fields, before and after cleaning."""
    return fields.field_profile(FEED.read(spark, data_dir))


def suggest_vocabulary_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an allowed value within edit distance 2 for each unknown event type, source or status."""
    return fields.vocabulary_fixes(FEED.read(spark, data_dir))


def rank_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows sharing an event ID in deduplication order and identify the earliest by parsed timestamp."""
    return duplicates.rank_duplicate_rows(FEED.read(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether rows sharing an event ID conflict, and which fields differ."""
    return duplicates.find_duplicate_conflicts(FEED.read(spark, data_dir))


def shadowed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events dropped because their first row is invalid, with a valid duplicate that could replace it."""
    return duplicates.shadowed_events(FEED.read(spark, data_dir))


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that are exact duplicates of an earlier batch."""
    return duplicates.resent_batches(FEED.read(spark, data_dir))


def seen_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a persisted Bloom filter to find feed event IDs that may have been accepted already."""
    bloom_filter = IdBloomFilter(create_scratch_folder(spark, "screen"))
    bloom_filter.write(HISTORY.read(spark, data_dir))
    ids_df = FEED.read(spark, data_dir).select(
        clean_field("event_id").alias("event_id")
    )
    valid_ids_df = ids_df.where(is_uuid(col("event_id")))
    return bloom_filter.screen(
        valid_ids_df.groupBy("event_id").agg(count("*").alias("feed_rows"))
    )


def account_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events that reference an unknown, not yet opened or closed account."""
    feed_df = FEED.read(spark, data_dir)
    accounts_df = ACCOUNTS.read(spark, data_dir)
    return reconciliation.find_account_violations(feed_df, accounts_df)


def explain_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row with a previously accepted event ID as a duplicate, an update or stale."""
    feed_df = FEED.read(spark, data_dir)
    history_df = HISTORY.read(spark, data_dir)
    return reconciliation.reconcile_feed_with_history(feed_df, history_df)


def reconcile_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid event is in the batch feed, the stream or both, and which fields differ."""
    feed_df = FEED.read(spark, data_dir)
    messages_df = PAYLOADS.read(spark, data_dir)
    return reconciliation.reconcile_feed_with_stream(feed_df, messages_df)


def _validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.judge(FEED.read(spark, data_dir), ["row_id"])
