"""Reports on accepted event amounts: distributions, anomalies and drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_trunc,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgergate.functions.times import MICROS_PER_MINUTE, floor_div
from ledgergate.model import AMOUNT, TOTAL_AMOUNT_TYPE
from ledgergate.operators import sliced_window as sliced
from ledgergate.operators.history import entries, first_entries
from ledgergate.operators.skew import skew_join
from ledgergate.operators.sliced_window import SlicedWindow
from ledgergate.sources.scratch import ScratchTable, materialize

CHANNEL_KEYS = ("event_type", "source")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
DRIFT_BIN_EDGES = (10, 25, 50, 100, 250, 500, 1000, 5000)
# Prevents floating-point error from dropping a value that lies exactly on a limit.
LIMIT_TOLERANCE = 1e-9

ENTER, PROBE, LEAVE = range(3)


def detect_bursts(
    history_df: DataFrame,
    window_micros: int = 10 * MICROS_PER_MINUTE,
    min_events: int = 5,
) -> DataFrame:
    """Find events whose account has at least `min_events` events in the trailing `window_micros`.

    Uses a sweep line: each event is added to a running total at its timestamp and subtracted
    `window_micros` later. This has constant cost per event, whereas a sliding window frame would
    re-aggregate the whole burst for each of its events.
    """
    event_micros = unix_micros("event_ts")
    amount = col("amount")

    def build_marker(marker_micros: Column, kind: int, sign: int) -> Column:
        return struct(
            marker_micros.alias("at"),
            lit(kind).alias("kind"),
            lit(sign).alias("events"),
            (amount * sign).cast(AMOUNT).alias("amount"),
            when(lit(kind == PROBE), col("event_id")).alias("event_id"),
        )

    def explode_markers(events_df: DataFrame) -> DataFrame:
        markers = array(
            build_marker(event_micros, ENTER, 1),
            build_marker(event_micros, PROBE, 0),
            build_marker(event_micros + window_micros, LEAVE, -1),
        )
        return events_df.select("account_id", "entry_id", inline(markers))

    totals_df = SlicedWindow(
        explode_markers(history_df), ["account_id"], ["at", "kind", "entry_id"]
    ).measure(
        explode_markers(first_entries(history_df, "account_id", "amount")),
        window_events=sliced.running_sum(col("events")),
        window_amount=sliced.running_sum(amount),
    )
    return totals_df.where(
        (col("kind") == PROBE) & (col("window_events") >= min_events)
    ).select(
        "event_id",
        "account_id",
        timestamp_micros("at").alias("event_ts"),
        "window_events",
        col("window_amount").cast(TOTAL_AMOUNT_TYPE),
    )


def detect_outliers(
    history_df: DataFrame, min_events: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Find amounts over `mad_threshold` median absolute deviations above their account and type's median."""
    keys = ["account_id", "event_type"]
    amount = col("amount")
    median = col("median_amount")
    mad = col("median_deviation")
    events_df = first_entries(history_df, *keys, "amount")
    events_df = _with_median(events_df, history_df, keys, "amount", "median_amount")
    deviations_df = materialize(
        events_df.where(col("size") >= min_events).select(
            "event_id",
            "entry_id",
            *keys,
            amount,
            median,
            F.abs(amount - median).alias("distance"),
        )
    )
    return (
        _with_median(deviations_df, deviations_df, keys, "distance", "median_deviation")
        .where((mad > 0) & (amount - median > mad_threshold * mad))
        .select("event_id", *keys, amount, median, mad.try_cast(AMOUNT))
    )


def compute_weekly_drift(history_df: DataFrame, baseline_weeks: int = 4) -> DataFrame:
    """Compute the population stability index of each source's weekly amounts against the first weeks."""
    week_start = date_trunc("week", "loaded_at").cast("date").alias("week_start")
    bin_index = sum(
        (col("amount") >= edge).cast("int") for edge in DRIFT_BIN_EDGES
    ).alias("bin")
    bin_cols = [f"bin_{index}" for index in range(len(DRIFT_BIN_EDGES) + 1)]
    weekly_df = materialize(
        entries(history_df, "source", week_start, bin_index)
        .groupBy("source", "week_start")
        .agg(
            F.count("*").alias("entries"),
            *[
                count_if(col("bin") == index).alias(name)
                for index, name in enumerate(bin_cols)
            ],
        )
    )
    baseline_weeks_df = (
        weekly_df.select("week_start")
        .distinct()
        .orderBy("week_start")
        .limit(baseline_weeks)
    )
    baseline_end = baseline_weeks_df.agg(F.max("week_start")).scalar()
    weekly_df = weekly_df.withColumn("early", col("week_start") <= baseline_end)
    # Window partitions stay small: each has one row per week for its source.
    source_window = Window.partitionBy("source")
    baseline_counts = {
        f"baseline_{name}": F.sum(when(col("early"), col(name)).otherwise(0)).over(
            source_window
        )
        for name in ("entries", *bin_cols)
    }

    def smoothed_proportion(bin_col: str, prefix: str = "") -> Column:
        return (col(prefix + bin_col) + 1) / (col(prefix + "entries") + len(bin_cols))

    proportions = [
        (smoothed_proportion(name), smoothed_proportion(name, "baseline_"))
        for name in bin_cols
    ]
    psi = sum(
        (current - baseline) * log(current / baseline)
        for current, baseline in proportions
    )
    return (
        weekly_df.withColumns(baseline_counts)
        .where(~col("early"))
        .select(
            "source", "week_start", "entries", "baseline_entries", psi.alias("drift")
        )
    )


def approximate_quantiles(history_df: DataFrame) -> DataFrame:
    """Estimate the amount QUANTILES per event type and source using mergeable sketches."""
    cents = (col("amount") * 100).cast("long")
    estimates = percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY)
    stats_df = (
        entries(history_df, *CHANNEL_KEYS, "amount")
        .groupBy(*CHANNEL_KEYS)
        .agg(
            F.count("*").alias("entries"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            estimates.alias("cents"),
        )
    )
    quantile_cols = {
        name: (col("cents")[index].cast(TOTAL_AMOUNT_TYPE) / 100).cast(AMOUNT)
        for index, name in enumerate(QUANTILES)
    }
    return stats_df.withColumns(quantile_cols).drop("cents")


def compute_amount_limits(history_df: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the range of positive amounts per event type and source after sigma clipping.

    Each iteration drops amounts whose logarithm is more than `num_stddevs` standard deviations
    from the mean of the remaining log amounts, until every group converges. Iterations scan a
    histogram of distinct amounts rather than the entries, and keep one row of state per group.
    """
    positive_df = entries(history_df.where(col("amount") > 0), *CHANNEL_KEYS, "amount")
    histogram_df = materialize(positive_df.groupBy(*CHANNEL_KEYS, "amount").count())
    stats_table = ScratchTable(
        histogram_df.groupBy(*CHANNEL_KEYS).agg(
            F.sum("count").alias("entries"),
            F.sum("count").alias("kept_entries"),
            lit(0).alias("rounds"),
            F.min("amount").alias("lower_limit"),
            F.max("amount").alias("upper_limit"),
            log(F.min("amount")).alias("mean"),
            lit(float("inf")).alias("reach"),
        )
    )
    has_converged = _is_within_limits("lower_limit") & _is_within_limits("upper_limit")
    while True:
        trimmed_df = _trim_outliers(histogram_df, stats_table.rows, num_stddevs)
        stats_table, previous_table = (
            ScratchTable(trimmed_df, unsettled=count_if(~has_converged)),
            stats_table,
        )
        previous_table.release()
        if not stats_table.measured["unsettled"]:
            return stats_table.rows.drop("mean", "reach")


def _trim_outliers(
    histogram_df: DataFrame, stats_df: DataFrame, num_stddevs: float
) -> DataFrame:
    """Drop amounts whose log is further than `reach` from `mean`, then recompute the group statistics."""
    amount, count = col("amount"), col("count")
    is_inlier = amount.between(
        col("lower_limit"), col("upper_limit")
    ) & _is_within_limits("amount")
    # Centre on the previous mean to keep the sums of squares numerically stable.
    offset = log(amount) - col("mean")
    mean_shift, mean_square = (
        F.sum(count * term) / F.sum(count) for term in (offset, offset * offset)
    )
    stddev = sqrt(greatest(mean_square - mean_shift * mean_shift, lit(0.0)))
    was_trimmed = F.sum(count) < F.max("kept_entries")
    return (
        skew_join(histogram_df, stats_df, CHANNEL_KEYS, ["amount"])
        .where(is_inlier)
        .groupBy(*CHANNEL_KEYS, "entries")
        .agg(
            F.sum(count).alias("kept_entries"),
            (F.max("rounds") + was_trimmed.cast("int")).alias("rounds"),
            F.min(amount).alias("lower_limit"),
            F.max(amount).alias("upper_limit"),
            (F.max("mean") + mean_shift).alias("mean"),
            (num_stddevs * stddev + LIMIT_TOLERANCE).alias("reach"),
        )
    )


def _is_within_limits(amount_col: str) -> Column:
    return F.abs(log(amount_col) - col("mean")) <= col("reach")


def _with_median(
    df: DataFrame,
    sample_df: DataFrame,
    keys: list[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add each key's row count as `size` and the lower median of `value_col` as `output_col`."""
    window = SlicedWindow(sample_df, keys, [value_col, "entry_id"])
    ranked_df = window.measure(df, place=sliced.position(), size=sliced.key_row_count())
    median_value = when(col("place") == floor_div(col("size") + 1, 2), col(value_col))
    return window.measure(
        ranked_df, **{output_col: sliced.aggregate_over_key(F.max, median_value)}
    )
