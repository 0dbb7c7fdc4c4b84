"""Validate a feed, the raw table or a topic, and write the valid and rejected rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, when

from ledgergate import model
from ledgergate.model import LANDED_POSITION_COLUMNS, MESSAGE_POSITION_COLUMNS
from ledgergate.operators import gate
from ledgergate.operators.decode import decode_for_gate
from ledgergate.operators.gate import DEFAULT_RULES, GateRules
from ledgergate.operators.skew import detect_hot_keys, salted_join, skew_join
from ledgergate.sources.accepted_ids import accepted_ids
from ledgergate.sources.outputs import (
    ERROR_IF_EXISTS,
    GateOutputs,
    StoredOutputs,
    computed_once,
    write_table,
)
from ledgergate.sources.scratch import materialize
from ledgergate.sources.tables import read_parquet
from ledgergate.streaming.ingest import start_ingest
from ledgergate.streaming.runner import await_all

DEFAULT_MAX_REJECTION_RATE = Fraction(1, 4)


def run_gate(
    events_df: DataFrame,
    outputs: GateOutputs,
    mode: str = "append",
    tie_break: Sequence[str] = (),
    rules: GateRules = DEFAULT_RULES,
) -> StoredOutputs:
    """Validate the events once and write each to either the valid or the rejected output."""
    with computed_once(gate.judge(events_df, tie_break, rules)) as validated_df:
        valid_df = gate.valid_rows(validated_df, rules)
        return outputs.write(valid_df, gate.rejected_rows(validated_df), mode, rules)


def gate_raw_table(
    spark: SparkSession,
    raw_path: str,
    outputs: GateOutputs,
    mode: str = "append",
    rules: GateRules = DEFAULT_RULES,
) -> StoredOutputs:
    """Validate the ingested raw table. Both outputs keep the lineage columns."""
    raw_df = read_parquet(spark, raw_path, model.LANDED_SCHEMA)
    return run_gate(raw_df, outputs, mode, LANDED_POSITION_COLUMNS, rules)


def gate_messages(
    messages_df: DataFrame,
    outputs: GateOutputs,
    mode: str = "append",
    rules: GateRules = DEFAULT_RULES,
) -> StoredOutputs:
    """Validate messages using their original text. Rejected rows keep their key and payload."""
    message_columns = {
        name: when(gate.is_rejected(), col(name)) for name in ("msg_key", "msg_value")
    }
    # Materialize the decoded events so id sampling and hot key handling don't parse them again.
    with (
        computed_once(decode_for_gate(messages_df)) as events_df,
        computed_once(
            gate.judge(events_df, MESSAGE_POSITION_COLUMNS, rules).withColumns(
                message_columns
            )
        ) as validated_df,
    ):
        valid_df = gate.valid_rows(validated_df, rules).drop(*message_columns)
        return outputs.write(valid_df, gate.rejected_rows(validated_df), mode, rules)


def ingest_and_gate(
    messages_df: DataFrame,
    raw_path: str,
    checkpoint: str,
    outputs: GateOutputs,
    mode: str = ERROR_IF_EXISTS,
    rules: GateRules = DEFAULT_RULES,
) -> StoredOutputs:
    """Ingest new messages from a stream, then validate the entire raw table.

    Ingestion resumes from its checkpoint, so in "overwrite" mode the job can be rerun after an
    interruption at any point without losing or duplicating rows.
    """
    await_all(start_ingest(messages_df, raw_path, checkpoint))
    return gate_raw_table(messages_df.sparkSession, raw_path, outputs, mode, rules)


def gate_against_accepted(
    feed_df: DataFrame,
    accepted_path: str,
    rejected_path: str,
    mode: str = ERROR_IF_EXISTS,
    rules: GateRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate a feed, deduplicate it against the accepted table and append the valid rows.

    `mode` is the save mode for the rejected rows. The append happens last, so a run interrupted
    before it can be retried, and a rerun after it rejects the appended ids as duplicates. Returns
    the validated feed with `known_entry_id`, the id's first entry in the accepted table.

    Ids are looked up in the table's index, so a run shuffles only its feed and the rows appended
    since the last run, regardless of history size. The table is created if it does not exist.
    """
    if rules.amount_type != model.AMOUNT:
        raise ValueError("the accepted table has a fixed amount type")
    cleaned_df = gate.clean_events(feed_df)
    dedup_key = gate.dedup_key(rules)
    field_checked_df = gate.validate_fields(cleaned_df, rules)
    hot_keys = detect_hot_keys(cleaned_df, [dedup_key])
    validated_df = gate.reject_duplicate_ids(
        field_checked_df,
        gate.dedup_order_for_rules(feed_df, ["row_id"], rules),
        rules,
        like=hot_keys,
    )
    with accepted_ids(
        feed_df.sparkSession, accepted_path, ignore_case=rules.ignore_id_case
    ) as index:
        known_ids_df = index.first_entries(cleaned_df).withColumnRenamed(
            "event_id", "_id"
        )
        keyed_df = validated_df.withColumn("_id", dedup_key)
        validated_df = salted_join(
            keyed_df, known_ids_df, ["_id"], ["row_id"], hot_keys
        ).drop("_id")
        is_known = col("known_entry_id").isNotNull()
        result_df = materialize(gate.reject_as_duplicate(validated_df, is_known))
    write_table(gate.rejected_rows(result_df), rejected_path, mode)

    last_entry_id = index.last_entry_id or 0
    min_row_id = result_df.agg(F.min("row_id")).scalar()
    new_entries_df = gate.with_parsed_timestamps(
        gate.valid_rows(result_df)
    ).withColumns(
        {
            "entry_id": col("row_id") - min_row_id + last_entry_id + 1,
            "loaded_at": current_timestamp(),
        }
    )
    write_table(new_entries_df.select(*model.HISTORY_SCHEMA.names), accepted_path)
    return result_df


def gate_and_quarantine(
    feed_df: DataFrame,
    outputs: GateOutputs,
    quarantine_path: str,
    max_rejection_rate: Fraction = DEFAULT_MAX_REJECTION_RATE,
    mode: str = "append",
    rules: GateRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate a feed, quarantining the valid rows of deliveries above `max_rejection_rate`.

    Returns one row per `batch_id` with its validation metrics and whether it was quarantined.
    """
    with computed_once(gate.judge(feed_df, ["row_id"], rules)) as validated_df:
        report_df = materialize(build_delivery_report(validated_df, max_rejection_rate))
        quarantine_flags_df = report_df.select("batch_id", "held")
        valid_df = gate.valid_rows(validated_df, rules)
        flagged_df = skew_join(
            valid_df, quarantine_flags_df, ["batch_id"], ["row_id"], like=feed_df
        )
        outputs.write_like(flagged_df.where("held").drop("held"), quarantine_path, mode)
        outputs.write(
            flagged_df.where("not held").drop("held"),
            gate.rejected_rows(validated_df),
            mode,
            rules,
        )
    return report_df


def build_delivery_report(
    validated_df: DataFrame, max_rejection_rate: Fraction = DEFAULT_MAX_REJECTION_RATE
) -> DataFrame:
    """Compute validation metrics per delivery, marking those above `max_rejection_rate` as `held`."""
    input_count = col("input_rows")
    rejected_count = col("rejected_rows")
    reason_sort_key = struct(-col("count"), "reason_code")
    is_held = exceeds_rejection_rate(max_rejection_rate)
    return (
        validated_df.groupBy("batch_id", "reason_code")
        .count()
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("input_rows"),
            F.sum(when(gate.is_rejected(), col("count")).otherwise(0)).alias(
                "rejected_rows"
            ),
            F.min(when(gate.is_rejected(), reason_sort_key))["reason_code"].alias(
                "top_reason"
            ),
        )
        .withColumns(
            {
                "held": is_held,
                "published_rows": when(is_held, 0).otherwise(
                    input_count - rejected_count
                ),
            }
        )
    )


def exceeds_rejection_rate(
    max_rejection_rate: Fraction = DEFAULT_MAX_REJECTION_RATE,
) -> Column:
    """Return whether a delivery in `build_delivery_report` output exceeds `max_rejection_rate`."""
    input_count = col("input_rows")
    rejected_count = col("rejected_rows")
    return (
        rejected_count * max_rejection_rate.denominator
        > input_count * max_rejection_rate.numerator
    )
