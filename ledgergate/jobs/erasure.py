"""Erase the rows of closed accounts from otherwise append-only tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, nullif, trim, upper

from ledgergate.model import LANDED_POSITION_COLUMNS
from ledgergate.operators.skew import skew_join
from ledgergate.sources import files
from ledgergate.sources.outputs import computed_once, read_table, write_table
from ledgergate.sources.revisions import write_once
from ledgergate.sources.scratch import materialize
from ledgergate.sources.tables import (
    ACCOUNTS,
    CORRECTIONS,
    FEED,
    HISTORY,
    LANDED,
    Table,
)

ERASURE_LOG_FILE = "erasure_log.parquet"
# A key expression and a single-column lookup table. Rows whose key is in the table are erased.
ErasureReason = tuple[Column, DataFrame]


def erase_closed_accounts(
    spark: SparkSession, source_dir: str, target_dir: str, cutoff: datetime
) -> DataFrame:
    """Copy the raw, feed, correction and accepted tables without accounts closed before `cutoff`.

    The copies in `target_dir` supersede the tables in `source_dir`, which are not modified. Erased
    rows are never written to `target_dir`, even temporarily. Account matching ignores case and
    leading or trailing spaces. A correction is also erased if it references a closed account or
    an erased feed row. The job is idempotent, even after an interrupted run.

    Returns the erasure log, which is written to `ERASURE_LOG_FILE` in `target_dir`. It lists each
    erased record's key, its number of `copies` and the `rows_left` in its table, but no account ids.
    """
    files.require_disjoint_paths(spark, source_dir, target_dir)
    tables = (ACCOUNTS, FEED, LANDED, HISTORY, CORRECTIONS)
    sources = {
        table.name: read_table(spark, table.path(source_dir)) for table in tables
    }
    write_once(
        target_dir,
        list(sources.values()),
        cutoff,
        partial(_write_erased_tables, sources, cutoff),
    )
    return read_table(spark, files.child(target_dir, ERASURE_LOG_FILE))


def _write_erased_tables(
    sources: Mapping[str, DataFrame], cutoff: datetime, folder: str
) -> None:
    closed_accounts_df = sources[ACCOUNTS.name].where(col("closed_at") < cutoff)
    closed_ids_df = materialize(
        closed_accounts_df.select(_normalize_account_id("account_id"))
        .dropna()
        .distinct()
    )

    def erase_rows(
        table: Table, key_columns: list[str], *reasons: ErasureReason
    ) -> DataFrame:
        source_df = sources[table.name]
        output_path = table.path(folder)
        with computed_once(
            _mark_for_erasure(source_df, key_columns, reasons)
        ) as flagged_df:
            write_table(flagged_df.where("not _erased").drop("_erased"), output_path)
            record_key = concat_ws(":", *key_columns).alias("record_key")
            erased_counts_df = materialize(
                flagged_df.where("_erased").groupBy(record_key).count()
            )
        return erased_counts_df.select(
            lit(table.name).alias("table_name"),
            "record_key",
            col("count").alias("copies"),
            lit(read_table(closed_ids_df.sparkSession, output_path).count())
            .cast("long")
            .alias("rows_left"),
        )

    by_account = (_normalize_account_id("account_id"), closed_ids_df)
    feed_log_df = erase_rows(FEED, ["row_id"], by_account)
    by_feed_row = (col("row_id"), feed_log_df.select(col("record_key").cast("long")))
    log_dfs = [
        feed_log_df,
        erase_rows(LANDED, list(LANDED_POSITION_COLUMNS), by_account),
        erase_rows(HISTORY, ["entry_id"], by_account),
        erase_rows(
            CORRECTIONS,
            ["correction_id"],
            (_normalize_account_id("new_value"), closed_ids_df),
            by_feed_row,
        ),
    ]
    write_table(
        reduce(DataFrame.unionByName, log_dfs), files.child(folder, ERASURE_LOG_FILE)
    )


def _mark_for_erasure(
    source_df: DataFrame, key_columns: list[str], reasons: Sequence[ErasureReason]
) -> DataFrame:
    flagged_df = source_df.withColumn("_erased", lit(False))
    for join_key, erasure_keys_df in reasons:
        keyed_df, skew_reference_df = (
            df.withColumn("_key", join_key) for df in (flagged_df, source_df)
        )
        lookup_df = erasure_keys_df.toDF("_key").withColumn("_hit", lit(True))
        flagged_df = skew_join(
            keyed_df, lookup_df, ["_key"], key_columns, like=skew_reference_df
        )
        flagged_df = flagged_df.withColumn(
            "_erased", col("_erased") | col("_hit").isNotNull()
        )
        flagged_df = flagged_df.drop("_key", "_hit")
    return flagged_df


def _normalize_account_id(column: str) -> Column:
    """Trim and uppercase an account id, returning null for null or blank values."""
    return nullif(upper(trim(column)), lit(""))
