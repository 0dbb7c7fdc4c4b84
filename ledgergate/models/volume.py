"""Forecast the topic's hourly message volume and flag anomalous recent hours.

The forecast is the daily seasonality scaled by a day-of-week factor. It moves towards the
hour-of-week means to the extent that they deviate from it by more than noise explains. All
earlier hours are used for training, with exponentially decaying weights. After the first
aggregation there is one row per hour, under 9,000 a year, so the windows here are small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    when,
)

from ledgergate.functions.times import MICROS_PER_HOUR, slot
from ledgergate.sources.scratch import materialize

HOURS_PER_WEEK = 168
HALF_LIFE_HOURS = 2 * HOURS_PER_WEEK
# The z-score for a two-sided 95 percent interval.
Z_95 = 1.96
# Anscombe transform: sqrt(Poisson count + 3/8) has a standard deviation of about 0.5.
ANSCOMBE, POISSON_SPREAD = 3 / 8, 0.5
# Converts the median absolute deviation of normal errors to their standard deviation.
MAD_TO_STDDEV = 1.4826
# The weighted median requires integer weights, so they are scaled by this factor and rounded.
WEIGHT_SCALE = 2**40


def count_messages_by_hour(messages_df: DataFrame, min_hours: int) -> DataFrame:
    """Return `messages` and `age` per `hour` of the topic's lifetime, for at least `min_hours`."""
    hour, last_hour = col("hour"), col("last")
    counts_df = materialize(
        messages_df.groupBy(
            slot("msg_timestamp", MICROS_PER_HOUR).alias("hour")
        ).count()
    )
    bounds_df = counts_df.agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
    spine_df = bounds_df.withColumn(
        "hour", explode(sequence(least("first", last_hour - min_hours + 1), last_hour))
    )
    return spine_df.join(counts_df, "hour", "left").select(
        hour,
        (last_hour - hour).alias("age"),
        (hour >= col("first")).alias("topic_existed"),
        coalesce("count", lit(0)).alias("messages"),
    )


def forecast_recent_hours(messages_df: DataFrame, recent_hours: int = 72) -> DataFrame:
    """Return recent hourly counts with an out-of-sample forecast and its prediction interval."""
    count = col("messages")
    is_recent = col("age") < recent_hours
    hourly_df = (
        count_messages_by_hour(messages_df, recent_hours)
        .repartition(1)
        .withColumn("past", when(col("topic_existed") & ~is_recent, count))
    )
    centre = sqrt(col("expected") + ANSCOMBE)
    margin = Z_95 * col("spread")
    lower_bound = greatest(centre - margin, lit(0.0)) ** 2 - ANSCOMBE
    return (
        _with_error_stddev(_with_forecast(hourly_df))
        .where(is_recent)
        .select(
            timestamp_micros(col("hour") * MICROS_PER_HOUR).alias("hour_start"),
            count,
            "expected",
            greatest(lower_bound, lit(0.0)).alias("lower_bound"),
            ((centre + margin) ** 2 - ANSCOMBE).alias("upper_bound"),
        )
        .withColumn("unusual", ~count.between(col("lower_bound"), col("upper_bound")))
    )


def _with_forecast(hourly_df: DataFrame) -> DataFrame:
    """Add the forecast, `expected`, and the weight it gives the hour-of-week mean, `trust`."""
    hour = col("hour")
    training_count = col("past")
    hour_of_day_mean = col("rhythm")
    baseline = col("pattern")
    hour_of_week_mean = col("own")
    global_window = Window.partitionBy()
    hour_of_day = Window.partitionBy(pmod(hour, lit(24)))
    hour_of_week = Window.partitionBy(pmod(hour, lit(HOURS_PER_WEEK)))
    weekday = Window.partitionBy(pmod(floor(hour / 24), lit(7)))
    variance = greatest(
        _weighted_mean(training_count**2, hour_of_week)
        - _weighted_mean(training_count, hour_of_week) ** 2,
        lit(0.0),
    )
    degrees_of_freedom = _effective_sample_size(hour_of_week) - 1
    seasonal_stats = {
        "rhythm": coalesce(
            _weighted_mean(training_count, hour_of_day),
            _weighted_mean(training_count, global_window),
            lit(0.0),
        ),
        "own": _weighted_mean(training_count, hour_of_week),
        "noise": when(degrees_of_freedom > 0.01, variance / degrees_of_freedom),
    }
    day_factor = try_divide(
        _weighted_mean(training_count, weekday),
        _weighted_mean(hour_of_day_mean, weekday),
    )
    mean_squared_deviation = _weighted_mean(
        (hour_of_week_mean - baseline) ** 2, global_window
    )
    explained_by_noise = try_divide(
        _weighted_mean(col("noise"), global_window), mean_squared_deviation
    )
    return (
        hourly_df.withColumns(seasonal_stats)
        .withColumn("pattern", hour_of_day_mean * coalesce(day_factor, lit(1.0)))
        .withColumn("trust", greatest(1 - explained_by_noise, lit(0.0)))
        .withColumn(
            "expected",
            baseline
            + coalesce(col("trust") * (hour_of_week_mean - baseline), lit(0.0)),
        )
    )


def _with_error_stddev(hourly_df: DataFrame) -> DataFrame:
    """Add `spread`, the standard deviation of the forecast error on the square-root scale."""
    training_count = col("past")
    blend_weight = col("trust")
    global_window = Window.partitionBy()
    abs_error = F.abs(
        sqrt(training_count + ANSCOMBE) - sqrt(col("expected") + ANSCOMBE)
    )
    # Correct for optimism: fitting shrinks in-sample errors as much as it inflates errors on new hours.
    effective_weeks = greatest(
        _effective_sample_size(global_window) / HOURS_PER_WEEK, lit(2.0)
    )
    optimism_factor = sqrt(
        (effective_weeks + blend_weight) / (effective_weeks - blend_weight)
    )
    integer_weight = coalesce(F.round(_weight() * WEIGHT_SCALE).cast("long"), lit(0))
    stddev = (
        MAD_TO_STDDEV
        * percentile(abs_error, 0.5, integer_weight).over(global_window)
        * optimism_factor
    )
    return hourly_df.withColumn("spread", greatest(stddev, lit(POISSON_SPREAD)))


def _weight() -> Column:
    """Return an hour's exponential decay weight, or null if it is outside the training set."""
    return when(col("past").isNotNull(), F.pow(0.5, col("age") / HALF_LIFE_HOURS))


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    weight = when(value.isNotNull(), _weight())
    return try_divide(F.sum(weight * value).over(window), F.sum(weight).over(window))


def _effective_sample_size(window: WindowSpec) -> Column:
    """Return the number of equally weighted hours that would give an equally precise mean."""
    return try_divide(
        F.sum(_weight()).over(window) ** 2, F.sum(_weight() ** 2).over(window)
    )
