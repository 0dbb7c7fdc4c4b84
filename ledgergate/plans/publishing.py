"""Event encoding, generation, fault injection and publishing. Topics are simulated with folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, lit

from ledgergate.jobs import gating, publishing
from ledgergate.model import (
    EVENT_FIELDS,
    LANDED_POSITION_COLUMNS,
    MESSAGE_POSITION_COLUMNS,
)
from ledgergate.operators import encode, gate, synth
from ledgergate.operators.history import entries
from ledgergate.operators.synth import Damage
from ledgergate.sources.files import child
from ledgergate.sources.outputs import GateOutputs
from ledgergate.sources.scratch import create_scratch_folder
from ledgergate.sources.tables import FEED, HISTORY, OUTBOX
from ledgergate.sources.topics import SEQUENCE_COLUMN, FolderTopic

MESSAGE_COLUMNS = ("msg_key", "msg_value")


def encode_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode outbox events as messages without validation, to test consumers against malformed events."""
    return encode.encode_unchecked(OUTBOX.read(spark, data_dir)).select(
        "outbox_id", *MESSAGE_COLUMNS
    )


def encode_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outbox event's contract violations, or its encoded message if it is valid."""
    encoded_df = encode.encode_checked(OUTBOX.read(spark, data_dir))
    return encoded_df.select("outbox_id", "violations", *MESSAGE_COLUMNS)


def keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all outbox events without validation and return each message with its key-based partition."""
    topic = _create_scratch_topic(spark)
    topic.publish(encode_unchecked(spark, data_dir), "outbox_id")
    return _read_published_messages(spark, topic, "outbox_id")


def publish_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outbox events that satisfy the contract and return the published messages and rejected events."""
    topic = _create_scratch_topic(spark)
    rejected_df = publishing.publish_events(OUTBOX.read(spark, data_dir), topic)
    no_violations = array().alias("violations")
    published_df = _read_published_messages(spark, topic, "outbox_id").select(
        "outbox_id", no_violations, *MESSAGE_COLUMNS
    )
    return published_df.unionByName(
        rejected_df.select("outbox_id", "violations"), allowMissingColumns=True
    )


def republish_gated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, route rows to the valid or rejected topic and return the messages from both."""
    valid_topic, rejected_topic = (
        _create_scratch_topic(spark, name) for name in ("valid", "rejected")
    )
    publishing.republish(FEED.read(spark, data_dir), valid_topic, rejected_topic)
    published_df = _read_published_messages(spark, valid_topic, "row_id").unionByName(
        _read_published_messages(spark, rejected_topic, "row_id")
    )
    return published_df.select(
        "row_id", col("topic").alias("destination"), *MESSAGE_COLUMNS
    )


def generate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many valid synthetic events as there are outbox rows."""
    return synth.generate_events(
        synth.generate_sequence_numbers(spark, _count_outbox_rows(spark, data_dir))
    )


def produce_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish as many synthetic events as there are outbox rows, injecting faults into 20% of them."""
    topic = _create_scratch_topic(spark)
    fault_config = Damage()
    publishing.produce(
        spark, topic, _count_outbox_rows(spark, data_dir), damage=fault_config
    )
    fault = fault_config.fault(col("seq")).alias("fault")
    return _read_published_messages(spark, topic, "seq").select(
        "seq", fault, *MESSAGE_COLUMNS
    )


def produce_ingest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end load test and count messages by injected fault and validation outcome."""
    topic = _create_scratch_topic(spark)
    fault_config = Damage()
    publishing.produce(
        spark, topic, _count_outbox_rows(spark, data_dir), damage=fault_config
    )
    scratch_dir = create_scratch_folder(spark, "chain")
    raw_path = child(scratch_dir, "raw")
    checkpoint_path = child(scratch_dir, "checkpoint")
    gate_result = gating.ingest_and_gate(
        topic.stream(spark), raw_path, checkpoint_path, GateOutputs.under(scratch_dir)
    )
    # The injected fault can be recomputed from the message's sequence number.
    published_df = topic.read_sequenced(spark).select(
        *MESSAGE_POSITION_COLUMNS, SEQUENCE_COLUMN
    )
    fault = coalesce(fault_config.fault(col(SEQUENCE_COLUMN)), lit("none"))
    return (
        gate_result.verdicts()
        .join(
            published_df.toDF(*LANDED_POSITION_COLUMNS, SEQUENCE_COLUMN),
            list(LANDED_POSITION_COLUMNS),
        )
        .groupBy(fault.alias("fault"), gate.outcome().alias("outcome"))
        .agg(count("*").alias("messages"))
    )


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted entries as strings, injecting one of the three fault types into 20% of them."""
    return _inject_history_faults(spark, data_dir, Damage())


def fault_drop_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every accepted entry with one of its seven fields removed."""
    return _inject_history_faults(
        spark, data_dir, Damage(rate=1, faults=[synth.DROPPED_FIELD])
    )


def fault_bad_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every accepted entry with its status replaced by an invalid value."""
    return _inject_history_faults(
        spark, data_dir, Damage(rate=1, faults=[synth.BAD_STATUS])
    )


def fault_bad_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every accepted entry with its amount replaced by a non-numeric string."""
    return _inject_history_faults(
        spark, data_dir, Damage(rate=1, faults=[synth.BAD_AMOUNT])
    )


def _inject_history_faults(
    spark: SparkSession, data_dir: str, fault_config: Damage
) -> DataFrame:
    accepted_df = entries(HISTORY.read(spark, data_dir), *EVENT_FIELDS)
    return synth.inject_faults(accepted_df, "entry_id", fault_config).select(
        "entry_id", "fault", *EVENT_FIELDS
    )


def _count_outbox_rows(spark: SparkSession, data_dir: str) -> int:
    return OUTBOX.read(spark, data_dir).count()


def _create_scratch_topic(
    spark: SparkSession, name: str = "transactions"
) -> FolderTopic:
    return FolderTopic(create_scratch_folder(spark, "topic"), name)


def _read_published_messages(
    spark: SparkSession, topic: FolderTopic, sequence_alias: str
) -> DataFrame:
    string_cols = [col(name).cast("string") for name in MESSAGE_COLUMNS]
    sequence_col = col(SEQUENCE_COLUMN).alias(sequence_alias)
    return topic.read_sequenced(spark).select(
        sequence_col, "topic", "msg_partition", *string_cols
    )
