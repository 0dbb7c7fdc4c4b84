"""Reports on the accepted events."""

from pyspark.sql import DataFrame, SparkSession

from ledgergate.reports import amounts, duplicates, ledger
from ledgergate.sources.tables import ACCOUNTS, HISTORY


def event_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event's status history as validity periods (SCD Type 2) for point-in-time lookups."""
    return ledger.build_status_periods(HISTORY.read(spark, data_dir))


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions to identify invalid ones."""
    return ledger.status_changes(HISTORY.read(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily control totals by event type and source, with subtotals, counting each event once."""
    return ledger.daily_totals(HISTORY.read(spark, data_dir))


def account_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's credits, debits and closing balance for days with a posted event."""
    return ledger.compute_daily_balances(
        HISTORY.read(spark, data_dir), ACCOUNTS.read(spark, data_dir)
    )


def stale_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that are still pending after three days."""
    return ledger.stale_pending(HISTORY.read(spark, data_dir))


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal one-to-one to its original debit within the preceding 30 days."""
    return ledger.match_reversals(HISTORY.read(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate payments, resent with a new event ID or one that differs only in case."""
    return duplicates.cluster_duplicate_payments(HISTORY.read(spark, data_dir))


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose account has at least five events in the trailing ten-minute window."""
    return amounts.detect_bursts(HISTORY.read(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with an amount far above the median for their account and event type."""
    return amounts.detect_outliers(HISTORY.read(spark, data_dir))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each source's weekly amount distribution, using the first four weeks as the baseline."""
    return amounts.compute_weekly_drift(HISTORY.read(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of amounts per event type and source."""
    return amounts.approximate_quantiles(HISTORY.read(spark, data_dir))


def amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plausible amount ranges per event type and source by trimming outliers."""
    return amounts.compute_amount_limits(HISTORY.read(spark, data_dir))
