"""Queries that decode the topic, ingest it into a raw table and maintain that table."""

from datetime import datetime, timezone
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    md5,
    size,
    when,
)

from ledgergate import model
from ledgergate.functions.money import total
from ledgergate.jobs import raw_table
from ledgergate.model import (
    LANDED_POSITION_COLUMNS,
    MESSAGE_POSITION_COLUMNS,
    PAYLOAD_KEYS,
)
from ledgergate.operators import contract, decode
from ledgergate.operators.instalments import chunk_index, instalments
from ledgergate.session import use_utc
from ledgergate.sources.files import child
from ledgergate.sources.scratch import materialize, create_scratch_folder
from ledgergate.sources.tables import LANDED, MESSAGES, PAYLOADS, read_parquet
from ledgergate.sources.topics import FolderTopic
from ledgergate.streaming import ingest
from ledgergate.streaming.receipts import ReceiptedIngest, aggregate_receipts
from ledgergate.streaming.runner import await_all, run_until_idle

RAW_COLUMNS = (*LANDED_POSITION_COLUMNS, "kafka_timestamp", *PAYLOAD_KEYS)
FIRST_RUN_CUTOFF = datetime(2026, 3, 11, tzinfo=timezone.utc)
SUBSCRIPTION_START_TIME = datetime(2026, 3, 2, tzinfo=timezone.utc)
LIVE_ARRIVAL_CUTOFFS = [datetime(2026, 3, day, tzinfo=timezone.utc) for day in (8, 15)]


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed event, with null for values that cannot be cast."""
    decoded_df = decode.decode_typed(PAYLOADS.read(spark, data_dir))
    return decoded_df.select(*MESSAGE_POSITION_COLUMNS, *PAYLOAD_KEYS)


def decode_messages_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into string fields, keeping invalid amounts and timestamps for audit."""
    decoded_df = decode.decode_text(PAYLOADS.read(spark, data_dir), all_digits=True)
    return decoded_df.select(
        *MESSAGE_POSITION_COLUMNS, "msg_timestamp", "is_object", *PAYLOAD_KEYS
    )


def flatten_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message into a raw table row: typed event, timestamp, partition and offset."""
    return decode.to_raw_rows(PAYLOADS.read(spark, data_dir))


def enforce_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's violations of the strict event contract and its unknown keys."""
    return contract.validate_messages(PAYLOADS.read(spark, data_dir)).select(
        *MESSAGE_POSITION_COLUMNS,
        "schema_version",
        "violations",
        "unknown_keys",
        "conforms",
    )


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic and return each message's metadata and payload MD5 hash."""
    metadata_df = (
        FolderTopic(MESSAGES.path(data_dir))
        .stream(use_utc(spark))
        .select(
            "topic",
            *MESSAGE_POSITION_COLUMNS,
            "msg_timestamp",
            "timestamp_type",
            F.hex("msg_key").alias("key_hex"),
            md5("msg_value").alias("value_md5"),
        )
    )
    return _round_trip_through_sink(metadata_df)


def stream_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table into a checkpointed Parquet sink and return the written rows."""
    return _round_trip_through_sink(LANDED.stream(spark, data_dir)).select(*RAW_COLUMNS)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the raw table and return that table, with one row per message."""
    raw_path, checkpoint_path = _create_sink_paths(spark)
    await_all(
        ingest.start_ingest(PAYLOADS.stream(spark, data_dir), raw_path, checkpoint_path)
    )
    return read_parquet(spark, raw_path, model.LANDED_SCHEMA).select(*RAW_COLUMNS)


def live_broker_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a live topic across a query restart and return the raw table.

    Messages arrive both while the long-running query is active and while it is stopped. A
    directory simulates the broker; the job is the same with a `BrokerTopic`.
    """
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    raw_path, checkpoint_path = _create_sink_paths(spark)
    chunks = instalments(
        PAYLOADS.read(spark, data_dir), "msg_timestamp", LIVE_ARRIVAL_CUTOFFS
    )
    start_query = partial(
        ingest.start_ingest,
        topic.stream(spark),
        raw_path,
        checkpoint_path,
        "100 milliseconds",
    )

    query = start_query()
    try:
        for chunk_df in islice(chunks, 2):
            topic.append(chunk_df)
            query.processAllAvailable()
    finally:
        query.stop()
    topic.append(next(chunks))
    run_until_idle(start_query())
    return read_parquet(spark, raw_path, model.LANDED_SCHEMA).select(*RAW_COLUMNS)


def stream_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest three times on one checkpoint and summarize the raw table after each run.

    The first run reads the messages sent before FIRST_RUN_CUTOFF, the second reads the rest, and
    the third finds no new data.
    """
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    raw_path, checkpoint_path = _create_sink_paths(spark)
    chunks = [
        *instalments(
            PAYLOADS.read(spark, data_dir), "msg_timestamp", [FIRST_RUN_CUTOFF]
        ),
        None,
    ]
    reports = []
    for run_number, chunk_df in enumerate(chunks, start=1):
        if chunk_df is not None:
            topic.append(chunk_df)
        await_all(ingest.start_ingest(topic.stream(spark), raw_path, checkpoint_path))
        landed_df = read_parquet(spark, raw_path, model.LANDED_SCHEMA)
        reports.append(materialize(_summarize_landed_partitions(landed_df, run_number)))
    return reduce(DataFrame.unionByName, reports)


def join_running_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic from its latest offsets and return the aggregated receipts per restart.

    At subscription time the topic holds a backlog up to SUBSCRIPTION_START_TIME. Chunk 1 (up to
    FIRST_RUN_CUTOFF) and chunk 2 each arrive while the ingest is stopped. The receipts are
    reconciled against the raw table.
    """
    messages_df = PAYLOADS.read(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "join")
    message_chunk = _count_cutoffs_reached(
        MESSAGES.read(spark, data_dir), [SUBSCRIPTION_START_TIME, FIRST_RUN_CUTOFF]
    )
    topic = FolderTopic(child(scratch_dir, "topic"))
    checkpoint_path = child(scratch_dir, "checkpoint")
    job = ReceiptedIngest(child(scratch_dir, "raw"), child(scratch_dir, "receipts"))
    batch_boundaries = []
    for chunk_number in range(3):
        topic.append(messages_df.where(message_chunk == chunk_number))
        await_all(job.start(topic.subscribe(spark, checkpoint_path), checkpoint_path))
        batch_boundaries.append(job.next_batch(spark))
    if discrepancies := job.discrepancies(spark).take(1):
        raise RuntimeError(f"the raw table differs from a receipt: {discrepancies[0]}")
    receipt_chunk = chunk_index(col("batch"), batch_boundaries)
    return aggregate_receipts(
        job.receipts(spark).withColumn("instalment", receipt_chunk), "instalment"
    )


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, routing events as on-time, late, future-dated or missing a timestamp."""
    output_path, checkpoint_path = _create_sink_paths(spark)
    await_all(
        ingest.start_late_routing(
            PAYLOADS.stream(spark, data_dir), output_path, checkpoint_path
        )
    )
    routed_df = ingest.read_routed(spark, output_path)
    return routed_df.select(
        *LANDED_POSITION_COLUMNS, "kafka_timestamp", "event_id", "event_ts", "lane"
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages with no event to a dead-letter table and return each one's failure reason."""
    output_path = create_scratch_folder(spark, "dead-letters")
    raw_table.write_dead_letters(PAYLOADS.read(spark, data_dir), output_path)
    dead_letters_df = spark.read.parquet(output_path)
    return dead_letters_df.select(
        *MESSAGE_POSITION_COLUMNS, "msg_timestamp", "problem", "value_bytes"
    )


def backfill_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw table from the topic by partition and offset and return the merged table."""
    output_path = child(create_scratch_folder(spark, "backfill"), "merged")
    messages_df = PAYLOADS.read(spark, data_dir)
    raw_table.backfill(
        spark, LANDED.path(data_dir), messages_df, output_path, "overwrite"
    )
    return spark.read.parquet(output_path).select(*RAW_COLUMNS, "origin")


def compact_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the raw table by day and return daily control totals."""
    target_dir = create_scratch_folder(spark, "compacted")
    return raw_table.compact(use_utc(spark), LANDED.path(data_dir), target_dir)


def _count_cutoffs_reached(messages_df: DataFrame, cutoffs: list[datetime]) -> Column:
    """Count the cutoff timestamps that a message's partition has reached as of its offset."""
    offset = col("msg_offset")
    first_offsets = array(
        *[F.min(when(col("msg_timestamp") >= cutoff, offset)) for cutoff in cutoffs]
    )
    cutoff_offsets = dict(
        messages_df.groupBy("msg_partition").agg(first_offsets).collect()
    )
    offsets_by_partition = map_from_arrays(
        lit(list(cutoff_offsets)).cast("array<int>"),
        lit(list(cutoff_offsets.values())).cast("array<array<long>>"),
    )
    return size(
        F.filter(
            offsets_by_partition[col("msg_partition")],
            lambda cutoff_offset: offset >= cutoff_offset,
        )
    )


def _create_sink_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_folder(spark, "ingest")
    return child(scratch_dir, "rows"), child(scratch_dir, "checkpoint")


def _round_trip_through_sink(stream_df: DataFrame) -> DataFrame:
    output_path, checkpoint_path = _create_sink_paths(stream_df.sparkSession)
    await_all(ingest.append_to_parquet(stream_df, output_path, checkpoint_path))
    return read_parquet(stream_df.sparkSession, output_path, stream_df.schema)


def _summarize_landed_partitions(landed_df: DataFrame, run_number: int) -> DataFrame:
    return landed_df.groupBy(
        lit(run_number).alias("run_number"), "kafka_partition"
    ).agg(
        count("*").alias("landed_rows"),
        count_distinct("kafka_offset").alias("distinct_offsets"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        total("amount").alias("total_amount"),
    )
