"""Health reports for the Kafka topic and its raw landing table."""

from pyspark.sql import DataFrame, SparkSession

from ledgergate.jobs.summaries import DailySketches
from ledgergate.reports import arrival, payloads, routing
from ledgergate.sources.files import child
from ledgergate.sources.scratch import create_scratch_folder
from ledgergate.sources.tables import LANDED, MESSAGES, PAYLOADS


def decode_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit data loss by comparing validation outcomes with and without typed decoding."""
    return payloads.audit_decode_loss(PAYLOADS.read(spark, data_dir))


def contract_gate_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict contract validation with the gate's lenient validation for each field."""
    return payloads.compare_contract_to_gate(PAYLOADS.read(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload keys and value types per schema version, and when each was first seen."""
    return payloads.schema_drift(PAYLOADS.read(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load skew across partitions and the most frequent key in each."""
    return routing.partition_skew(MESSAGES.read(spark, data_dir))


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose key or partition breaks per-account ordering."""
    return routing.find_misrouted_messages(PAYLOADS.read(spark, data_dir))


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily producer retry counts and delays, for sizing the deduplication window."""
    return routing.retries(MESSAGES.read(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with roughly 1% or more of all messages, without counting every account."""
    return routing.estimate_heavy_keys(MESSAGES.read(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the raw table."""
    return arrival.offset_gaps(LANDED.read(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of event-to-broker latency per source and day."""
    return arrival.ingest_lag(LANDED.read(spark, data_dir))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that arrived after a newer event for the same account, and how far behind they were."""
    return arrival.find_out_of_order_events(LANDED.read(spark, data_dir))


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages in which a source produced no events for more than an hour."""
    return arrival.source_silences(LANDED.read(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct events and accounts, and trailing-week accounts, from stored sketches."""
    sketches = DailySketches(child(create_scratch_folder(spark, "sketches"), "days"))
    sketches.write(LANDED.read(spark, data_dir))
    return sketches.per_day(spark)
