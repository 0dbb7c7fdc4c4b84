"""Queries that apply config-driven rules, JSON schemas and upgrades to the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, size

from ledgergate import config
from ledgergate.jobs import versions
from ledgergate.jobs.sweep import sweep
from ledgergate.model import MESSAGE_POSITION_COLUMNS, PAYLOAD_KEYS
from ledgergate.operators.json_schema import SchemaRegistry
from ledgergate.operators.rules import VIOLATION_COLUMNS, parse_rules
from ledgergate.operators.upgrade import Upgrades
from ledgergate.reports.rules import trial
from ledgergate.session import use_utc
from ledgergate.sources.files import child
from ledgergate.sources.scratch import create_scratch_folder
from ledgergate.sources.tables import HISTORY, PAYLOADS
from ledgergate.streaming.ingest import start_message_archive
from ledgergate.streaming.runner import await_all


def try_own_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted rows that fail or evaluate to null for each rule in `config/rules.csv`."""
    return trial(HISTORY.read(spark, data_dir), parse_rules(config.read("rules.csv")))


def sweep_accepted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce `config/rules.csv` on the accepted table and return the quarantined entries."""
    rules = parse_rules(config.read("rules.csv"))
    target_dir = create_scratch_folder(spark, "sweep")
    quarantine_df = sweep(
        use_utc(spark), HISTORY.path(data_dir), rules, target_dir
    ).quarantine
    entry_counts_df = quarantine_df.groupBy(
        "entry_id", "event_id", *VIOLATION_COLUMNS
    ).count()
    return entry_counts_df.select(
        "entry_id", "event_id", col("count").alias("copies"), *VIOLATION_COLUMNS
    )


def validate_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against its version in `config/schemas` and return invalid paths."""
    registry = SchemaRegistry(config.load_event_schemas())
    target_dir = create_scratch_folder(spark, "validated")
    outputs = versions.validate_messages(
        PAYLOADS.read(spark, data_dir), registry, target_dir
    )
    combined_df = outputs.quarantine.unionByName(
        outputs.conforming.withColumn("violations", array())
    )
    conforms = (size("violations") == 0).alias("conforms")
    return combined_df.select(
        *MESSAGE_POSITION_COLUMNS, "schema_version", "violations", conforms
    )


def upgrade_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic with all its keys, then apply `config/upgrades.json` to the stored rows."""
    upgrades = Upgrades.parse(config.read("upgrades.json"))
    scratch_dir = create_scratch_folder(spark, "upgrade")
    archive_path = child(scratch_dir, "stored")
    checkpoint_path = child(scratch_dir, "checkpoint")
    await_all(
        start_message_archive(
            PAYLOADS.stream(spark, data_dir), archive_path, checkpoint_path
        )
    )
    events_df = versions.upgrade_stored_messages(
        spark, archive_path, upgrades, child(scratch_dir, "upgraded")
    )
    return events_df.select(
        *MESSAGE_POSITION_COLUMNS, *PAYLOAD_KEYS, "upgraded_fields", "extra_keys"
    )
