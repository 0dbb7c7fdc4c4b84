"""Reconcile valid events against accounts, accepted history and the message stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ledgergate.functions.checks import matching_condition_names
from ledgergate.model import MESSAGE_POSITION_COLUMNS
from ledgergate.operators import gate
from ledgergate.operators import sliced_window as sliced
from ledgergate.operators.decode import decode_text
from ledgergate.operators.history import ENTRY_ORDER, entries
from ledgergate.operators.skew import skew_join
from ledgergate.operators.sliced_window import SlicedWindow

# Timestamps are not compared because the feed and the stream format them differently.
COMPARED_FIELDS = ("event_type", "source", "account_id", "amount", "status")


def find_account_violations(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return valid events whose account is unknown, not yet opened or already closed."""
    event_ts = col("event_ts")
    violation = (
        when(col("lifetime").isNull(), "unknown_account")
        .when(event_ts < col("lifetime.opened_at"), "before_opening")
        .when(event_ts > col("lifetime.closed_at"), "after_closing")
    )
    accepted = gate.get_accepted_events(
        feed, ["row_id"], ["event_ts", "account_id", "amount"]
    )
    events = gate.with_parsed_timestamps(accepted)
    lifetimes = accounts.select(
        "account_id", struct("opened_at", "closed_at").alias("lifetime")
    )
    return (
        skew_join(
            events, lifetimes, ["account_id"], ["row_id"], like=gate.clean_events(feed)
        )
        .withColumn("problem", violation)
        .select(
            "row_id", "account_id", event_ts.alias("event_time"), "amount", "problem"
        )
        .dropna(subset=["problem"])
    )


def reconcile_feed_with_history(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each valid row that has a previously accepted id with the entry as of its event time.

    This is an as-of join: rows and entries are unioned into one timeline per id, and a running
    maximum forward-fills the latest entry. An equi-join would pair each row with all entries of
    its id.
    """
    entry = col("entry")
    event_ts = col("event_ts")

    def build_timeline(history_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        state = struct(*ENTRY_ORDER, "status", "amount")
        accepted = history_df.select(
            "event_id", event_ts, state.alias("entry"), "entry_id"
        )
        incoming = gate.with_parsed_timestamps(feed_df).select(
            "event_id", event_ts, "row_id", "status", "amount"
        )
        return accepted.unionByName(incoming, allowMissingColumns=True)

    cleaned = gate.clean_events(feed)
    valid_df = gate.valid_rows(gate.validate_fields(cleaned))
    # History entries have a null row id, so they sort before feed rows with the same timestamp.
    order = ["event_ts", "row_id", "entry_id"]
    timeline = SlicedWindow(
        build_timeline(history, cleaned), ["event_id"], order
    ).measure(
        build_timeline(
            entries(history, "event_id", "event_ts", "status", "amount"), valid_df
        ),
        in_force=sliced.running_max(entry),
        last_accepted_ts=sliced.aggregate_over_key(F.max, entry["event_ts"]),
    )
    relation = (
        when(event_ts < col("last_accepted_ts"), "stale")
        .when(col("amount") != col("in_force.amount"), "other_amount")
        .when(col("status") != col("in_force.status"), "new_status")
        .otherwise("repeat")
    )
    return timeline.dropna(subset=["row_id", "last_accepted_ts"]).select(
        "row_id",
        "event_id",
        event_ts.alias("event_time"),
        "status",
        col("in_force.entry_id").alias("accepted_entry_id"),
        col("in_force.status").alias("accepted_status"),
        relation.alias("relation"),
    )


def reconcile_feed_with_stream(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Report whether each valid id is in the feed, the stream or both, and which fields differ."""

    def prepare_join_side(name: str, events: DataFrame, tie_break) -> DataFrame:
        accepted = gate.get_accepted_events(events, tie_break, COMPARED_FIELDS)
        return accepted.select("event_id", struct(*COMPARED_FIELDS).alias(name))

    batch, stream = col("feed"), col("stream")
    match_state = (
        when(stream.isNull(), "feed_only")
        .when(batch.isNull(), "stream_only")
        .when(batch == stream, "equal")
        .otherwise("different")
    )
    differing = matching_condition_names(
        {field: batch[field] != stream[field] for field in COMPARED_FIELDS}
    )
    joined = prepare_join_side("feed", feed, ["row_id"]).join(
        prepare_join_side("stream", decode_text(messages), MESSAGE_POSITION_COLUMNS),
        "event_id",
        "full",
    )
    return joined.select(
        "event_id",
        match_state.alias("match_state"),
        differing.alias("differing_fields"),
        batch["amount"].alias("feed_amount"),
        stream["amount"].alias("stream_amount"),
    )
