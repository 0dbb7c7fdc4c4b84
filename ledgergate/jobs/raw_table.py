"""Backfill, compaction and dead-letter jobs for the raw table. None of them modify their input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, length, lit, to_date
from pyspark.sql.types import StructType

from ledgergate import model
from ledgergate.functions.money import total
from ledgergate.functions.once import with_pushdown_barrier
from ledgergate.operators.decode import (
    PARSED_COLUMNS,
    parse_payloads,
    payload_error_reason,
    to_raw_rows,
)
from ledgergate.sources import files
from ledgergate.sources.outputs import ERROR_IF_EXISTS, write_table
from ledgergate.sources.tables import read_parquet

COMPACTED_SCHEMA = StructType([*model.LANDED_SCHEMA]).add("landed_day", "date")


def landed_day():
    return to_date("kafka_timestamp").alias("landed_day")


def backfill(
    spark: SparkSession,
    raw_path: str,
    messages_df: DataFrame,
    merged_path: str,
    mode: str = ERROR_IF_EXISTS,
) -> None:
    """Write a deduplicated copy of the raw table, backfilled with any missing messages.

    The `origin` column marks each row as `landed` or `backfill`. Only missing messages are decoded.
    The job is idempotent in "overwrite" mode.
    """
    files.require_disjoint_paths(spark, raw_path, merged_path)
    raw_df = read_parquet(spark, raw_path, model.LANDED_SCHEMA)
    ingested_offsets_df = (
        raw_df.select(*model.LANDED_POSITION_COLUMNS)
        .distinct()
        .toDF(*model.MESSAGE_POSITION_COLUMNS)
    )
    missing_df = to_raw_rows(
        messages_df.join(
            ingested_offsets_df, list(model.MESSAGE_POSITION_COLUMNS), "left_anti"
        )
    )
    merged_df = (
        raw_df.distinct()
        .withColumn("origin", lit("landed"))
        .unionByName(missing_df.withColumn("origin", lit("backfill")))
    )
    write_table(merged_df, merged_path, mode)


def compact(spark: SparkSession, raw_path: str, compacted_path: str) -> DataFrame:
    """Write the raw table deduplicated and partitioned by arrival date, and return control totals.

    Rebalancing coalesces small partitions and splits large ones, so each day has as few files as
    its size allows. Dynamic partition overwrite replaces only the days present in the input.
    """
    files.require_disjoint_paths(spark, raw_path, compacted_path)
    raw_df = read_parquet(spark, raw_path, model.LANDED_SCHEMA)
    rebalanced_df = (
        raw_df.distinct().select("*", landed_day()).hint("rebalance", "landed_day")
    )
    writer = rebalanced_df.write.partitionBy("landed_day").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(str(compacted_path), mode="overwrite")

    input_counts_df = raw_df.groupBy(landed_day()).agg(count("*").alias("rows_before"))
    output_totals_df = (
        read_parquet(spark, compacted_path, COMPACTED_SCHEMA)
        .groupBy("landed_day")
        .agg(
            count("*").alias("rows_after"),
            count_distinct("event_id").alias("distinct_ids"),
            total("amount").alias("total_amount"),
        )
    )
    return input_counts_df.join(output_totals_df, "landed_day")


def write_dead_letters(messages_df: DataFrame, path: str, mode: str = "append") -> None:
    """Write messages that don't parse as events, byte for byte, with the reason in `problem`."""
    classified_df = parse_payloads(messages_df).withColumn(
        "problem", with_pushdown_barrier(payload_error_reason())
    )
    dead_letters_df = classified_df.dropna(subset=["problem"]).drop(*PARSED_COLUMNS)
    write_table(
        dead_letters_df.withColumn("value_bytes", length("msg_value").cast("long")),
        path,
        mode,
    )
