"""Persisted sketches and Bloom filters for approximate queries without scanning source rows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgergate.jobs.raw_table import landed_day
from ledgergate.operators.skew import skew_join
from ledgergate.sources import files
from ledgergate.sources.outputs import ERROR_IF_EXISTS, write_table
from ledgergate.sources.tables import create_values_df

# 2**14 registers: at most 8 KiB per sketch, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14

WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
IDS_PER_BLOCK = 16


@dataclass(frozen=True)
class DailySketches:
    """HyperLogLog sketches of event ids and accounts, stored as one row per arrival date."""

    path: str

    def write(self, raw_df: DataFrame, mode: str = ERROR_IF_EXISTS) -> None:
        def build_sketch(column: str) -> Column:
            # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
            hashed = when(col(column).isNotNull(), xxhash64(column))
            return hll_sketch_agg(hashed, SKETCH_PRECISION).alias(f"{column}_sketch")

        sketches_df = raw_df.groupBy(landed_day()).agg(
            count("*").alias("row_count"),
            build_sketch("event_id"),
            build_sketch("account_id"),
        )
        write_table(sketches_df, self.path, mode)

    def between(
        self, spark: SparkSession, start_date: date, end_date: date
    ) -> DataFrame:
        """Return one row with the row count and distinct estimates for an inclusive date range."""
        sketches_df = spark.read.parquet(self.path).where(
            col("landed_day").between(start_date, end_date)
        )
        return sketches_df.agg(
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            _estimate_distinct_count(col("event_id_sketch")).alias("event_ids"),
            _estimate_distinct_count(col("account_id_sketch")).alias("accounts"),
        )

    def per_day(self, spark: SparkSession) -> DataFrame:
        """Return daily estimates, including distinct accounts over a trailing 7-day window."""
        is_same_day = col("days_later") == 0
        return (
            spark.read.parquet(self.path)
            .withColumn("days_later", explode(sequence(lit(0), lit(6))))
            .groupBy(date_add("landed_day", "days_later").alias("landed_day"))
            .agg(
                F.sum(when(is_same_day, col("row_count"))).alias("row_count"),
                _estimate_distinct_count(
                    when(is_same_day, col("event_id_sketch"))
                ).alias("event_ids"),
                _estimate_distinct_count(
                    when(is_same_day, col("account_id_sketch"))
                ).alias("accounts"),
                _estimate_distinct_count(col("account_id_sketch")).alias("accounts_7d"),
            )
            .where(col("row_count").isNotNull())
        )


@dataclass(frozen=True)
class IdBloomFilter:
    """A blocked Bloom filter of event ids, stored as a table with one row per 256-bit block.

    Each id sets two bits in each of the four words of one block. The filter uses two bytes per id,
    with a false positive rate of about 1 in 600 and no false negatives. It grows with the number
    of ids, so it is built by an aggregation and probed by a join rather than held on one node.
    """

    path: str

    def write(self, accepted_df: DataFrame, mode: str = ERROR_IF_EXISTS) -> None:
        spark = accepted_df.sparkSession
        ids_df = accepted_df.select("event_id")
        block_count = ids_df.count() // IDS_PER_BLOCK + 1
        word_aggs = [
            bit_or(_bit_mask(word_column)).alias(word_column)
            for word_column in WORD_COLUMNS
        ]
        write_table(
            ids_df.groupBy(_block_index(block_count)).agg(*word_aggs),
            self._blocks,
            mode,
        )
        write_table(
            create_values_df(spark, "block_count", [block_count]), self._size, mode
        )

    def screen(self, ids_df: DataFrame) -> DataFrame:
        """Probe the filter by `event_id` and add `maybe_seen`; false means definitely not seen."""
        spark = ids_df.sparkSession
        block_count = spark.read.parquet(self._size).first().block_count
        probes_df = ids_df.select("*", _block_index(block_count))
        joined_df = skew_join(
            probes_df, spark.read.parquet(self._blocks), ["block"], ["event_id"]
        )
        maybe_seen = lit(True)
        for word_column in WORD_COLUMNS:
            maybe_seen &= (
                col(word_column)
                .bitwiseAND(_bit_mask(word_column))
                .eqNullSafe(_bit_mask(word_column))
            )
        return joined_df.select(*ids_df.columns, maybe_seen.alias("maybe_seen"))

    @property
    def _blocks(self) -> str:
        return files.child(self.path, "blocks")

    @property
    def _size(self) -> str:
        return files.child(self.path, "size")


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def _block_index(block_count: int) -> Column:
    return pmod(xxhash64("event_id"), lit(block_count)).alias("block")


def _bit_mask(word_column: str) -> Column:
    """Return the id's two-bit mask for a word. Only the low six bits of a shift amount are used."""
    one = lit(1).cast("long")
    shifts = [F.hash("event_id", lit(word_column), lit(seed)) for seed in (0, 1)]
    first_bit, second_bit = (call_function("shiftleft", one, shift) for shift in shifts)
    return first_bit.bitwiseOR(second_bit)
