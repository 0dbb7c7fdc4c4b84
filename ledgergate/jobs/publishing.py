"""Publish events to topics, keyed by account."""

from pyspark.sql import DataFrame, SparkSession

from ledgergate.operators import encode, gate, synth
from ledgergate.operators.synth import Damage, Traffic
from ledgergate.sources.outputs import computed_once
from ledgergate.sources.topics import Topic


def publish_events(
    events_df: DataFrame, topic: Topic, sequence_column: str = "outbox_id"
) -> DataFrame:
    """Publish typed events that satisfy the data contract; return the rest with `violations`."""
    encoded_df = encode.encode_checked(events_df)
    topic.publish(encoded_df.where(encode.conforms()), sequence_column)
    return encoded_df.where(~encode.conforms()).drop("msg_key", "msg_value")


def produce(
    spark: SparkSession,
    topic: Topic,
    count: int,
    traffic: Traffic = Traffic(),
    damage: Damage = Damage(),
) -> None:
    """Generate `count` synthetic events, inject faults into a fraction and publish them all."""
    sequence_df = synth.generate_sequence_numbers(
        spark, count, topic.next_sequence(spark)
    )
    topic.publish(synth.produce_messages(sequence_df, traffic, damage), "seq")


def republish(feed_df: DataFrame, valid_topic: Topic, rejected_topic: Topic) -> None:
    """Validate a feed and publish its valid and rejected rows, in `row_id` order per account."""
    encoded_df = encode.encode_validated_rows(gate.judge(feed_df, ["row_id"]))
    with computed_once(
        encoded_df.select("row_id", "reason_code", "msg_key", "msg_value")
    ) as messages_df:
        valid_topic.publish(messages_df.where(~gate.is_rejected()), "row_id")
        rejected_topic.publish(messages_df.where(gate.is_rejected()), "row_id")
