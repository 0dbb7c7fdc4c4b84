"""Accounting reports on accepted events."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from ledgergate.functions.checks import holds
from ledgergate.functions.money import is_credit, total
from ledgergate.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
)
from ledgergate.model import DEBIT_TYPES, TOTAL_AMOUNT_TYPE, EXPECTED_STATUS_TRANSITIONS
from ledgergate.operators import sliced_window as sliced
from ledgergate.operators.history import (
    ENTRY_ORDER,
    get_latest_entries,
    entries,
    first_entries,
)
from ledgergate.operators.sliced_window import SlicedWindow
from ledgergate.sources.scratch import materialize

GRAINS = {
    "type_source": ("event_type", "source"),
    "type": ("event_type",),
    "source": ("source",),
    "day": (),
}


def build_status_periods(history: DataFrame) -> DataFrame:
    """Collapse each event's consecutive same-status entries into periods, the last open-ended."""
    window = SlicedWindow(history, ["event_id"], ENTRY_ORDER)
    with_previous = window.measure(
        entries(history, "event_id", "event_ts", "status"),
        place=sliced.position(),
        size=sliced.key_row_count(),
        before=sliced.previous("status"),
    )
    period_starts = with_previous.where(~holds(col("status") == col("before.status")))
    periods = window.measure(
        period_starts,
        number=sliced.position(),
        after=sliced.lead_row("event_ts", "place"),
    )
    return periods.select(
        "event_id",
        col("number").cast("int").alias("period_number"),
        "status",
        col("before.status").alias("previous_status"),
        col("event_ts").alias("valid_from"),
        col("after.event_ts").alias("valid_to"),
        (coalesce("after.place", col("size") + 1) - col("place")).alias("entries"),
    )


def status_changes(history: DataFrame) -> DataFrame:
    """Summarize each status transition: its count, duration range and whether it is `usual`."""
    with_previous = SlicedWindow(history, ["event_id"], ENTRY_ORDER).measure(
        entries(history, "event_id", "event_ts", "status"),
        before=sliced.previous("status", "event_ts"),
    )
    old = col("from_status")
    new = col("to_status")
    elapsed_seconds = floor_div(
        micros_between("before.event_ts", "event_ts"), MICROS_PER_SECOND
    )
    is_expected = reduce(
        or_,
        [(old == start) & (new == end) for start, end in EXPECTED_STATUS_TRANSITIONS],
    )
    return (
        with_previous.withColumns(
            {"from_status": col("before.status"), "to_status": col("status")}
        )
        .where(old != new)
        .groupBy(old, new)
        .agg(
            count("*").alias("changes"),
            F.min(elapsed_seconds).alias("min_seconds"),
            F.max(elapsed_seconds).alias("max_seconds"),
            F.min("event_id").alias("example_event_id"),
        )
        .withColumn("usual", is_expected)
    )


def daily_totals(history: DataFrame) -> DataFrame:
    """Aggregate the latest entry of each event by day, at each grain in GRAINS."""
    status = col("status")
    dimensions = GRAINS["type_source"]
    grains = [
        struct(
            lit(grain).alias("grain"),
            *[
                (col(name) if name in group_cols else lit("ALL")).alias(name)
                for name in dimensions
            ],
        )
        for grain, group_cols in GRAINS.items()
    ]
    return (
        get_latest_entries(history, *dimensions, "account_id", "amount", "status")
        .select("event_ts", "account_id", "amount", status, inline(array(*grains)))
        .groupBy(to_date("event_ts").alias("event_day"), "grain", *dimensions)
        .agg(
            count("*").alias("events"),
            count_distinct("account_id").alias("accounts"),
            count_if(status == "FAILED").alias("failed_events"),
            total(col("amount"), status == "POSTED").alias("posted_amount"),
        )
    )


def compute_daily_balances(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute credits, debits and closing balance per account for each day with a posted event.

    Aggregating first limits the join and running sum to one row per account and day, even for
    high-volume accounts.
    """
    daily = (
        get_latest_entries(history, "account_id", "event_type", "amount", "status")
        .where(col("status") == "POSTED")
        .groupBy("account_id", to_date("event_ts").alias("event_day"))
        .agg(
            total(col("amount"), is_credit()).alias("credits"),
            total(col("amount"), ~is_credit()).alias("debits"),
        )
    )
    running_window = Window.partitionBy("account_id").orderBy("event_day")
    cumulative_net = F.sum(col("credits") - col("debits")).over(running_window)
    closing_balance = coalesce("opening_balance", lit(0)) + cumulative_net
    return daily.join(accounts, "account_id", "left").select(
        *daily.columns, closing_balance.cast(TOTAL_AMOUNT_TYPE).alias("closing_balance")
    )


def stale_pending(
    history: DataFrame, max_pending_micros: int = 72 * MICROS_PER_HOUR
) -> DataFrame:
    """Return pending events that first became pending over `max_pending_micros` before the last load."""
    is_pending = col("status") == "PENDING"
    events = history.groupBy("event_id").agg(
        F.max(struct(*ENTRY_ORDER, "account_id", "source", "amount", "status")).alias(
            "current"
        ),
        F.min(when(is_pending, col("event_ts"))).alias("pending_since"),
    )
    pending_micros = micros_between(
        "pending_since", history.agg(F.max("loaded_at")).scalar()
    )
    return (
        events.select(
            "event_id", "current.*", "pending_since", pending_micros.alias("waited")
        )
        .where(is_pending & (col("waited") > max_pending_micros))
        .select(
            "event_id",
            "account_id",
            "source",
            "amount",
            "pending_since",
            floor_div(col("waited"), MICROS_PER_DAY).cast("int").alias("days_pending"),
        )
    )


def match_reversals(
    history: DataFrame, max_age_micros: int = 30 * MICROS_PER_DAY
) -> DataFrame:
    """Match each reversal to the latest open debit of its account and amount, within `max_age_micros`.

    Matching is last in, first out. A running sum gives each row its stack depth, and a
    reversal's debit is the previous row at the same depth. Consuming an expired debit is
    safe, since it has also expired for every later reversal.
    """
    keys = ["account_id", "amount"]
    is_reversal = col("event_type") == "reversal"
    transactions = first_entries(history, *keys, "event_type", "status").where(
        (col("status") != "FAILED") & col("event_type").isin("reversal", *DEBIT_TYPES)
    )
    with_open_debits = SlicedWindow(history, keys, ENTRY_ORDER).measure(
        transactions,
        open_debits=sliced.running_sum(when(is_reversal, -1).otherwise(1)),
        any_reversal=sliced.aggregate_over_key(F.max, is_reversal),
    )
    depth = (col("open_debits") + is_reversal.cast("int")).alias("depth")
    with_depth = materialize(
        with_open_debits.where("any_reversal").select(
            *keys, *ENTRY_ORDER, "event_id", "event_type", depth
        )
    )
    paired = SlicedWindow(with_depth, [*keys, "depth"], ENTRY_ORDER).measure(
        with_depth, debit=sliced.previous("event_id", "event_ts")
    )
    gap = micros_between("debit.event_ts", "event_ts")
    return paired.where(is_reversal).select(
        col("event_id").alias("reversal_event_id"),
        *keys,
        when(gap <= max_age_micros, col("debit.event_id")).alias("debit_event_id"),
        when(gap <= max_age_micros, floor_div(gap, MICROS_PER_SECOND)).alias(
            "gap_seconds"
        ),
    )
