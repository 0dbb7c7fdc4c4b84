"""Produce a continuous stream of synthetic transactions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgergate.operators.synth import (
    Damage,
    Traffic,
    produce_messages,
    generate_sequence_numbers,
)
from ledgergate.sources.topics import Topic
from ledgergate.streaming.runner import start_foreach_batch


def start_producer(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    traffic: Traffic = Traffic(),
    faults: Damage = Damage(),
) -> StreamingQuery:
    """Publish one event per `traffic.interval` until stopped.

    On a folder topic, sequence numbers continue after the existing events from any producer, so
    no event is sent twice. On a broker, a restart may resend the last messages with the same
    content.
    """
    events_per_batch = max(1, timedelta(seconds=1) // traffic.interval)
    trigger_ms = events_per_batch * traffic.interval // timedelta(milliseconds=1)
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=events_per_batch
    )
    next_seq = topic.next_sequence(spark)

    def publish_batch(_: DataFrame, batch_id: int) -> None:
        nonlocal next_seq
        start_seq = max(next_seq, batch_id * events_per_batch)
        sequence_df = generate_sequence_numbers(spark, events_per_batch, start_seq)
        topic.publish(produce_messages(sequence_df, traffic, faults), "seq")
        next_seq = start_seq + events_per_batch

    return start_foreach_batch(
        rate_stream, publish_batch, checkpoint, every=f"{trigger_ms} milliseconds"
    )
