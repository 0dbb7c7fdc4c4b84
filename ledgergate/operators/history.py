"""Views of the accepted table, which holds one entry for each status an event has had.

The table is append-only, so loading a run twice duplicates its entries.
"""

from pyspark.sql import DataFrame

from ledgergate.operators.skew import first_per_key, last_per_key

ENTRY_ORDER = ("event_ts", "entry_id")


def entries(history_df: DataFrame, *columns) -> DataFrame:
    """Return the deduplicated entries, with `entry_id` and the given columns."""
    return history_df.select("entry_id", *columns).distinct()


def first_entries(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest entry for each event."""
    entries_df = history_df.select("event_id", *ENTRY_ORDER, *columns)
    return first_per_key(entries_df, ["event_id"], ENTRY_ORDER)


def get_latest_entries(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest entry for each event."""
    entries_df = history_df.select("event_id", *ENTRY_ORDER, *columns)
    return last_per_key(entries_df, ["event_id"], ENTRY_ORDER)
