"""Segments of accounts by the mix of event types they use: k-means.

K-means is only as good as its start, so many tries are seeded by k-means++ and improved side by
side, and the best is refined to the end. Every step is one aggregation over all accounts, which
the tries share. Draws are hashes and sums are decimal, so a seed gives the same segments on any
cluster.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    from_json,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    try_divide,
)

from ledgergate.functions.draws import FRACTION_STEPS, SeededRandom
from ledgergate.model import EVENT_TYPES
from ledgergate.operators.history import entries
from ledgergate.sources.scratch import materialize

SHARE_COLUMNS = [f"share_{number}" for number in range(len(EVENT_TYPES))]
NUM_RESTARTS = 20
# The tries are compared once a step improves none of them by more than this share.
CONVERGENCE_TOLERANCE = 0.01
# Refinement stops once no more than this share of accounts would still change segment.
SETTLED = 0.005


def build_account_profiles(history: DataFrame, min_entries: int = 5) -> DataFrame:
    """Each account's number of `entries` and the share of each event type among them."""
    kind = col("event_type")
    shares = [
        (count_if(kind == word) / F.count("*")).alias(name)
        for name, word in zip(SHARE_COLUMNS, EVENT_TYPES)
    ]
    return (
        entries(history.where(kind.isin(*EVENT_TYPES)), "account_id", kind)
        .groupBy("account_id")
        .agg(F.count("*").alias("entries"), *shares)
        .where(col("entries") >= min_entries)
    )


def segment_accounts(history: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Each account's `segment`, and its `distance` from the mean profile of that segment."""
    profiles = materialize(build_account_profiles(history))
    accounts = profiles.count()
    centres = np.zeros((segments, len(SHARE_COLUMNS)))
    if accounts:
        centres = _fit_best_centroids(
            profiles, _init_centroids(profiles, segments, seed)
        )
    while True:
        [means], _ = _update_centroids(profiles, centres[None])
        assigned = profiles.withColumn(
            "segment", _nearest_centroid(_array_literal(centres), segments)
        )
        moving = assigned.where(
            col("segment") != _nearest_centroid(_array_literal(means), segments)
        )
        if moving.count() <= SETTLED * accounts:
            distance = sqrt(
                _squared_distances(_array_literal(means), segments)[col("segment")]
            )
            return assigned.select(
                "account_id", "entries", "segment", distance.alias("distance")
            )
        centres = means


def _init_centroids(profiles: DataFrame, segments: int, seed: int) -> np.ndarray:
    """Centres by try and segment. Each is drawn in proportion to its squared distance so far.

    In a race of exponential clocks, each account wins in proportion to the speed of its own.
    """
    tries = np.empty((NUM_RESTARTS, 0, len(SHARE_COLUMNS)))
    draws = SeededRandom(struct("account_id", "try"), seed)
    for known in range(segments):
        speed = (
            array_min(_squared_distances(col("centres"), known)) if known else lit(1.0)
        )
        time = -log(
            draws.integer(f"centre {known}", 1, FRACTION_STEPS) / FRACTION_STEPS
        )
        finish = coalesce(try_divide(time, speed), lit(float("inf")))
        first = F.min(struct(finish, *SHARE_COLUMNS))
        winners = _explode_restarts(profiles, tries).groupBy("try").agg(first)
        drawn = [winner[1:] for _, winner in sorted(winners.collect())]
        tries = np.concatenate([tries, np.array(drawn)[:, None]], axis=1)
    return tries


def _fit_best_centroids(profiles: DataFrame, tries: np.ndarray) -> np.ndarray:
    before = np.full(len(tries), np.inf)
    while True:
        tries, costs = _update_centroids(profiles, tries)
        if (costs >= (1 - CONVERGENCE_TOLERANCE) * before).all():
            return tries[costs.argmin()]
        before = costs


def _update_centroids(
    profiles: DataFrame, tries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The mean profile of each try's segments, and each try's sum of squared distances.

    A segment without accounts keeps its centre.
    """
    exact = "decimal(16,15)"
    distances = col("distances")
    averages = [avg(col(name).cast(exact)).cast("double") for name in SHARE_COLUMNS]
    segments = (
        _explode_restarts(profiles, tries)
        .withColumn("distances", _squared_distances(col("centres"), tries.shape[1]))
        .groupBy("try", _argmin(distances))
        .agg(F.sum(array_min(distances).cast(exact)).cast("double"), *averages)
    )
    means, costs = tries.copy(), np.zeros(len(tries))
    for attempt, segment, cost, *mean in sorted(segments.collect()):
        means[attempt, segment] = mean
        costs[attempt] += cost
    return means, costs


def _explode_restarts(profiles: DataFrame, tries: np.ndarray) -> DataFrame:
    return profiles.select(
        "*", posexplode(_array_literal(tries)).alias("try", "centres")
    )


def _array_literal(values: np.ndarray) -> Column:
    """Nested arrays as one value, so that steps with other centres reuse the generated code."""
    nested = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), nested)


def _squared_distances(centres: Column, count: int) -> Column:
    def from_centre(centre: Column) -> Column:
        gaps = [col(name) - centre[place] for place, name in enumerate(SHARE_COLUMNS)]
        return sum(gap * gap for gap in gaps)

    return array(*[from_centre(centres[segment]) for segment in range(count)])


def _nearest_centroid(centres: Column, count: int) -> Column:
    return _argmin(_squared_distances(centres, count))


def _argmin(values: Column) -> Column:
    return (array_position(values, array_min(values)) - 1).cast("int")
