"""Queries that train and apply models on the stored tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgergate.models import failure, rules, segments, source, unusual, volume
from ledgergate.sources.files import child
from ledgergate.sources.scratch import materialize, create_scratch_folder
from ledgergate.sources.tables import FEED, HISTORY, LANDED, MESSAGES

TRAINING_CUTOFF = datetime(2026, 2, 15, tzinfo=timezone.utc)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by their event type distribution."""
    return segments.segment_accounts(HISTORY.read(spark, data_dir))


def failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure probability and actual outcome of each event loaded since TRAINING_CUTOFF."""
    return failure.train_and_score_events(
        HISTORY.read(spark, data_dir), TRAINING_CUTOFF
    )


def suggest_missing_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the source of each raw row and write repairs for rows with a missing source."""
    history_df = HISTORY.read(spark, data_dir)
    landed_df = LANDED.read(spark, data_dir)
    suggestions_df = materialize(source.suggest_sources(history_df, landed_df))
    source.write_repairs(
        suggestions_df, child(create_scratch_folder(spark, "repairs"), "sources")
    )
    return suggestions_df


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the topic's message volume in the last 72 hours with a forecast from earlier hours."""
    return volume.forecast_recent_hours(MESSAGES.read(spark, data_dir))


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate validation rules from accepted events and report what each would reject in the feed."""
    return rules.suggest_rules(
        HISTORY.read(spark, data_dir), FEED.read(spark, data_dir)
    )


def score_unusual_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accepted events by how anomalous they are for their account."""
    return unusual.score_events(HISTORY.read(spark, data_dir))
