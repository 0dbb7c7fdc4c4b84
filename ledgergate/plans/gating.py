"""Queries that run the batch quality gate jobs in scratch directories and read back the output."""

from datetime import datetime, timezone
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    when,
)

from ledgergate.functions.money import total
from ledgergate.jobs import corrections, erasure, gating, withdrawals
from ledgergate.jobs.current_events import CurrentEvents
from ledgergate.jobs.deliveries import DeliveryGate
from ledgergate.model import (
    LANDED_POSITION_COLUMNS,
    MESSAGE_POSITION_COLUMNS,
    REASON_COLUMNS,
    TOTAL_AMOUNT_TYPE,
)
from ledgergate.operators import gate
from ledgergate.session import use_utc
from ledgergate.sources.files import child
from ledgergate.sources.outputs import GateOutputs, computed_once, write_table
from ledgergate.sources.scratch import materialize, create_scratch_folder
from ledgergate.sources.tables import (
    CORRECTIONS,
    FEED,
    HISTORY,
    LANDED,
    PAYLOADS,
    create_values_df,
)

VERDICT_COLUMNS = (
    "event_id",
    "event_type",
    "event_ts",
    "source",
    "account_id",
    "amount",
    "amount_text",
    "status",
    *REASON_COLUMNS,
)
# File format and save mode of each test write. Writes in the same format share output directories.
WRITE_FORMATS_AND_MODES = (
    ("parquet", "append"),
    ("parquet", "append"),
    ("parquet", "overwrite"),
    ("orc", "append"),
    ("json", "append"),
    ("csv", "append"),
)
# A rejection rate threshold strict enough that many healthy deliveries also exceed it.
STRICT_REJECT_TOLERANCE = Fraction(1, 6)
ERASURE_CUTOFF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and rejected outputs and return each row's validation result."""
    return _run_gate_on_feed(spark, data_dir).select("row_id", *VERDICT_COLUMNS)


def write_split_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output each feed row was written to, along with its passthrough columns."""
    passthrough_columns = ("batch_id", "received_at", "schema_version", "memo")
    return _run_gate_on_feed(spark, data_dir).select(
        "row_id", _output_name(), *passthrough_columns
    )


def quality_gate_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the typed raw table and return each row's partition, offset and result."""
    stored_outputs = gating.gate_raw_table(
        use_utc(spark), LANDED.path(data_dir), _create_scratch_outputs(spark)
    )
    return stored_outputs.verdicts().select(*LANDED_POSITION_COLUMNS, *VERDICT_COLUMNS)


def gate_messages_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic's messages as text, so rejection details quote the original values."""
    messages_df = PAYLOADS.read(spark, data_dir)
    results_df = gating.gate_messages(
        messages_df, _create_scratch_outputs(spark)
    ).verdicts()
    return results_df.select(
        *MESSAGE_POSITION_COLUMNS, "event_id", "account_id", "amount", *REASON_COLUMNS
    )


def ingest_then_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the raw table, validate it and return each message's result."""
    scratch_dir = create_scratch_folder(spark, "chain")
    messages_df = PAYLOADS.stream(spark, data_dir)
    raw_path = child(scratch_dir, "raw")
    checkpoint_path = child(scratch_dir, "checkpoint")
    outputs = GateOutputs.under(scratch_dir)
    stored_outputs = gating.ingest_and_gate(
        messages_df, raw_path, checkpoint_path, outputs, "overwrite"
    )
    return stored_outputs.verdicts().select(
        *LANDED_POSITION_COLUMNS,
        "event_id",
        "account_id",
        "event_ts",
        "amount",
        *REASON_COLUMNS
    )


def write_gate_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outputs with each of WRITE_FORMATS_AND_MODES and read back control totals."""
    scratch_dir = create_scratch_folder(spark, "formats")
    reports = []
    with computed_once(
        gate.judge(FEED.read(spark, data_dir), ["row_id"])
    ) as validated_df:
        valid_df = gate.valid_rows(validated_df)
        rejected_df = gate.rejected_rows(validated_df)
        for write_number, (file_format, mode) in enumerate(
            WRITE_FORMATS_AND_MODES, start=1
        ):
            outputs = GateOutputs.under(child(scratch_dir, file_format), file_format)
            report_df = _compute_control_totals(
                outputs.write(valid_df, rejected_df, mode).verdicts(), write_number
            )
            has_later_write = any(
                fmt == file_format for fmt, _ in WRITE_FORMATS_AND_MODES[write_number:]
            )
            reports.append(materialize(report_df) if has_later_write else report_df)
    return reduce(DataFrame.unionByName, reports)


def incremental_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed against a copy of the accepted table and append new events to the copy."""
    scratch_dir = create_scratch_folder(spark, "incremental")
    accepted_path = child(scratch_dir, "accepted")
    rejected_path = child(scratch_dir, "rejected")
    write_table(HISTORY.read(spark, data_dir), accepted_path)
    feed_df = FEED.read(spark, data_dir)
    results_df = gating.gate_against_accepted(
        feed_df, accepted_path, rejected_path, "overwrite"
    )
    return results_df.select("row_id", "event_id", "reason_code", "known_entry_id")


def upsert_current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a current events table and return each event with its merge action."""
    scratch_dir = create_scratch_folder(spark, "current")
    table = CurrentEvents(child(scratch_dir, "events"))
    table.load(HISTORY.read(spark, data_dir))
    return table.merge(
        FEED.read(spark, data_dir), child(scratch_dir, "rejected"), "overwrite"
    )


def gate_batches_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure and recovery of the delivery gate and return the final control totals.

    The first run processes the earlier deliveries. The second is interrupted between its two
    writes, and the third completes the remaining work.
    """
    feed_df = FEED.read(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "deliveries")
    mean_batch_id = feed_df.agg(avg("batch_id")).first()[0]
    DeliveryGate(scratch_dir).run(feed_df.where(col("batch_id") <= lit(mean_batch_id)))
    with DeliveryGate(scratch_dir).begin(feed_df) as interrupted_run:
        interrupted_run.write_valid()
    restarted_gate = DeliveryGate(scratch_dir)
    restarted_gate.run(feed_df)
    return restarted_gate.control_totals(spark)


def hold_bad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only deliveries with at most 25% rejected rows and return a per-delivery report."""
    scratch_dir = create_scratch_folder(spark, "hold")
    outputs = GateOutputs.under(scratch_dir)
    quarantine_path = child(scratch_dir, "quarantine")
    return gating.gate_and_quarantine(
        FEED.read(spark, data_dir), outputs, quarantine_path
    )


def replay_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, replay manual corrections and return each fix's old and new result."""
    feed_df = FEED.read(spark, data_dir)
    outputs = _create_scratch_outputs(spark)
    gating.run_gate(feed_df, outputs, tie_break=["row_id"])
    return corrections.replay_corrections(
        feed_df, CORRECTIONS.read(spark, data_dir), outputs
    ).select(
        "row_id",
        "fields_corrected",
        "old_reason",
        col("reason_code").alias("new_reason"),
        "event_id",
        gate.valid_amount().alias("amount"),
    )


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, withdraw deliveries with over 25% rejected rows and return the changes."""
    stored_outputs = gating.run_gate(
        FEED.read(spark, data_dir), _create_scratch_outputs(spark), tie_break=["row_id"]
    )
    held_df = materialize(
        gating.build_delivery_report(stored_outputs.verdicts()).where("held")
    )
    return withdrawals.withdraw_deliveries(stored_outputs, held_df)


def reinstate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partially roll back an overly strict withdrawal and return the outcomes that changed.

    All deliveries with a rejection rate above 1/6 are withdrawn. Those with a rate of at most 1/4
    are then reinstated.
    """
    stored_outputs = gating.run_gate(
        FEED.read(spark, data_dir), _create_scratch_outputs(spark), tie_break=["row_id"]
    )
    held_df = materialize(
        gating.build_delivery_report(
            stored_outputs.verdicts(), STRICT_REJECT_TOLERANCE
        ).where("held")
    )
    withdrawals.withdraw_deliveries(stored_outputs, held_df)
    return withdrawals.reinstate_deliveries(
        stored_outputs, held_df.where(~gating.exceeds_rejection_rate())
    )


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the transaction tables without accounts closed before March 2026 and return the log."""
    target_dir = create_scratch_folder(spark, "erased")
    return erasure.erase_closed_accounts(
        use_utc(spark), data_dir, target_dir, ERASURE_CUTOFF
    )


def _run_gate_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_df = FEED.read_as_stored(spark, data_dir)
    return gating.run_gate(
        feed_df, _create_scratch_outputs(spark), tie_break=["row_id"]
    ).verdicts()


def _create_scratch_outputs(spark: SparkSession) -> GateOutputs:
    return GateOutputs.under(create_scratch_folder(spark, "gate"))


def _output_name() -> Column:
    return when(gate.is_rejected(), "rejected").otherwise("valid").alias("output_name")


def _compute_control_totals(results_df: DataFrame, write_number: int) -> DataFrame:
    """Return one row of control totals per output, including empty outputs."""
    output_names_df = create_values_df(
        results_df.sparkSession, "output_name", ["valid", "rejected"]
    )
    written_df = results_df.select(_output_name(), "row_id", "memo", "amount")
    combined_df = written_df.unionByName(output_names_df, allowMissingColumns=True)
    is_valid = col("output_name") == "valid"
    return combined_df.groupBy(
        lit(write_number).alias("write_number"), "output_name"
    ).agg(
        count("row_id").alias("row_count"),
        count_distinct("row_id").alias("distinct_rows"),
        (count("row_id") - count("memo")).alias("null_memos"),
        coalesce(F.sum(length("memo")), lit(0)).alias("memo_chars"),
        when(is_valid, total("amount")).cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
    )
