"""Unsupervised anomaly detection: rank events by deviation from their account's baseline.

An event's score is its surprisal, in nats, summed over its source, type, time of day and amount.
The account baseline is leave-one-out, so an outlier cannot mask itself. It is also smoothed
towards the global baseline, so an account is not anomalous just because it is new.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
)

from ledgergate.models.features import (
    DAY_PART_FEATURE,
    SOURCE_FEATURE,
    EVENT_TYPE_FEATURE,
    Feature,
)
from ledgergate.operators import sliced_window as sliced
from ledgergate.operators.history import first_entries
from ledgergate.operators.skew import skew_join
from ledgergate.operators.sliced_window import SlicedWindow
from ledgergate.sources.scratch import materialize

CATEGORICAL_FEATURES = {
    "source": SOURCE_FEATURE,
    "type": EVENT_TYPE_FEATURE,
    "time": DAY_PART_FEATURE,
}
OUTPUT_EVENT_COLUMNS = (
    "event_id",
    "account_id",
    "event_type",
    "source",
    "event_ts",
    "amount",
)
# Weight of the global baseline in each account's baseline, as a number of events.
PRIOR_PSEUDO_COUNT = 5.0
# Log amounts are heavy-tailed, so they are modelled with a Student's t-distribution.
DEGREES_OF_FREEDOM = 6
MIN_VARIANCE = 0.01


def score_events(history_df: DataFrame) -> DataFrame:
    """Return each event with its four surprisals, their sum `score`, `main_cause` and `rank`."""
    features = [feature.column() for feature in CATEGORICAL_FEATURES.values()]
    log_amount = log1p(F.abs("amount")).alias("size")
    first_entries_df = first_entries(
        history_df, "account_id", "event_type", "source", "amount"
    )
    events_df = materialize(
        first_entries_df.select(*OUTPUT_EVENT_COLUMNS, *features, log_amount)
    )
    global_stats = events_df.agg(*_baseline_aggregates()).first()
    account_stats_df = events_df.groupBy("account_id").agg(
        struct(*_baseline_aggregates()).alias("habits")
    )

    surprisals = {
        name: _categorical_surprisal(feature, global_stats)
        for name, feature in CATEGORICAL_FEATURES.items()
    }
    surprisals["amount"] = _amount_surprisal(global_stats)
    surprisal_cols = {name: F.col(f"{name}_surprise") for name in surprisals}
    causes = [
        struct(col.alias("surprise"), lit(name).alias("name"))
        for name, col in surprisal_cols.items()
    ]
    scored_df = (
        skew_join(events_df, account_stats_df, ["account_id"], ["event_id"])
        .select(
            *OUTPUT_EVENT_COLUMNS,
            *[value.alias(f"{name}_surprise") for name, value in surprisals.items()],
        )
        .withColumn("main_cause", greatest(*causes)["name"])
        .withColumn("score", F.round(sum(surprisal_cols.values()), 9))
    )
    return _rank_by_score(materialize(scored_df))


def _rank_by_score(scored_df: DataFrame) -> DataFrame:
    """Rank all events globally. The sliced window splits the constant key like any hot key."""
    keyed_df = scored_df.withColumns({"_all": lit(0), "_usualness": -F.col("score")})
    window = SlicedWindow(keyed_df, ["_all"], ["_usualness", "event_id"])
    return window.measure(keyed_df, rank=sliced.position()).select(
        *scored_df.columns, "rank"
    )


def _baseline_aggregates() -> list[Column]:
    """Return aggregates for category counts and per-type sums of log amounts and their squares."""

    def sum_by_level(feature: Feature, value: Column) -> Column:
        level = F.col(feature.name)
        sums = [F.sum(when(level == index, value)) for index in range(feature.levels)]
        return array(*[coalesce(value_sum, lit(0.0)) for value_sum in sums])

    log_amount = F.col("size")
    return [
        count("*").alias("events"),
        *[
            sum_by_level(feature, lit(1.0)).alias(feature.name)
            for feature in CATEGORICAL_FEATURES.values()
        ],
        sum_by_level(EVENT_TYPE_FEATURE, log_amount).alias("sizes"),
        sum_by_level(EVENT_TYPE_FEATURE, log_amount * log_amount).alias("squares"),
    ]


def _categorical_surprisal(feature: Feature, global_stats: Row) -> Column:
    level = F.col(feature.name)
    prior = (lit(global_stats[feature.name])[level] + 1) / (
        global_stats.events + feature.levels
    )
    same_level_count = F.col("habits")[feature.name][level] - 1
    other_count = F.col("habits.events") - 1
    return -log(
        (same_level_count + PRIOR_PSEUDO_COUNT * prior)
        / (other_count + PRIOR_PSEUDO_COUNT)
    )


def _amount_surprisal(global_stats: Row) -> Column:
    event_type = F.col(EVENT_TYPE_FEATURE.name)
    log_amount = F.col("size")
    other_count = F.col("habits")[EVENT_TYPE_FEATURE.name][event_type] - 1

    def smoothed_moment(name: str, event_value: Column) -> Column:
        prior = (
            lit(global_stats[name])[event_type]
            / lit(global_stats[EVENT_TYPE_FEATURE.name])[event_type]
        )
        other_sum = F.col("habits")[name][event_type] - event_value
        return (other_sum + PRIOR_PSEUDO_COUNT * prior) / (
            other_count + PRIOR_PSEUDO_COUNT
        )

    mean = smoothed_moment("sizes", log_amount)
    variance = greatest(
        smoothed_moment("squares", log_amount * log_amount) - mean * mean,
        lit(MIN_VARIANCE),
    )
    squared_z_score = (log_amount - mean) ** 2 / variance
    return (DEGREES_OF_FREEDOM + 1) / 2 * log1p(squared_z_score / DEGREES_OF_FREEDOM)
