"""Stateful streaming jobs, each run until it has processed all rows of a stored table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from ledgergate.model import DUPLICATE_ID_CODE, MESSAGE_POSITION_COLUMNS, REASON_COLUMNS
from ledgergate.sources.files import child
from ledgergate.sources.scratch import create_scratch_folder
from ledgergate.sources.tables import HISTORY, LANDED, PAYLOADS
from ledgergate.streaming.gate import StreamGate, read_seen_ids
from ledgergate.streaming.positions import AccountPositions
from ledgergate.streaming.replay import replay
from ledgergate.streaming.retries import RetryFilter
from ledgergate.streaming.runner import await_all
from ledgergate.streaming.sessions import AccountSessions
from ledgergate.streaming.settlement import SettlementTimes
from ledgergate.streaming.windows import HourlyTotals, RejectAlerts

GATE_INSTALMENTS, HANDOVER_INSTALMENTS = 3, 2


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in send order through the streaming gate, restarting between chunks."""
    payloads_df = PAYLOADS.read(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "stream-gate")
    job = StreamGate(child(scratch_dir, "valid"), child(scratch_dir, "rejected"))
    start_job = partial(job.start, checkpoint=child(scratch_dir, "checkpoint"))
    replay(payloads_df, GATE_INSTALMENTS, child(scratch_dir, "inbox"), start_job)
    return job.read(spark).select(
        *MESSAGE_POSITION_COLUMNS, "event_id", "amount", *REASON_COLUMNS
    )


def stream_gate_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming gate with state seeded from batch history and return the ids in its state.

    Ids already in the accepted table (`was_known`) are not accepted again. Each id is returned
    with its counts of accepted messages and of messages rejected as duplicates.
    """
    scratch_dir = create_scratch_folder(spark, "handover")
    job = StreamGate(
        child(scratch_dir, "valid"),
        child(scratch_dir, "rejected"),
        HISTORY.path(data_dir),
    )
    start_job = partial(job.start, checkpoint=child(scratch_dir, "checkpoint"))
    replay(
        PAYLOADS.read(spark, data_dir),
        HANDOVER_INSTALMENTS,
        child(scratch_dir, "inbox"),
        start_job,
    )
    counts_df = (
        job.read(spark)
        .groupBy("event_id")
        .agg(
            count_if(col("reason_code").isNull()).alias("accepted"),
            count_if(col("reason_code") == DUPLICATE_ID_CODE).alias("duplicates"),
        )
    )
    seen_ids_df = read_seen_ids(spark, child(scratch_dir, "checkpoint"))
    return seen_ids_df.join(counts_df, "event_id", "left").fillna(0)


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries in the raw stream, keeping genuine event updates."""
    scratch_dir = create_scratch_folder(spark, "retries")
    job = RetryFilter(child(scratch_dir, "events"), child(scratch_dir, "unidentified"))
    await_all(
        *job.start(LANDED.stream(spark, data_dir), child(scratch_dir, "checkpoint"))
    )
    return job.read(spark)


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly counts and amounts by type and status, handling late and duplicate entries."""
    return _run_to_completion(HourlyTotals, HISTORY.stream(spark, data_dir))


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invalid message rate over sliding one-hour windows, alerting above 30 percent."""
    return _run_to_completion(RejectAlerts, PAYLOADS.stream(spark, data_dir))


def stream_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's posted and pending position using the latest status of each event."""
    return _run_to_completion(AccountPositions, HISTORY.stream(spark, data_dir))


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events using a 30-minute inactivity gap."""
    return _run_to_completion(AccountSessions, LANDED.stream(spark, data_dir))


def stream_settlement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pending event's time to settlement, or nulls if not settled within three days."""
    return _run_to_completion(SettlementTimes, LANDED.stream(spark, data_dir))


def _run_to_completion(job_class: type, stream_df: DataFrame) -> DataFrame:
    scratch_dir = create_scratch_folder(stream_df.sparkSession, "stream")
    job = job_class(child(scratch_dir, "table"))
    await_all(job.start(stream_df, child(scratch_dir, "checkpoint")))
    return job.read(stream_df.sparkSession)
