"""Logistic regression that predicts the probability that a new transaction will fail.

Spark aggregates the training events into counts per combination of feature levels. There are only
a few thousand combinations at any scale, and their counts are sufficient statistics for the fit,
so training scans the events once instead of once per iteration.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, struct

from ledgergate.models.features import (
    AMOUNT_BAND_FEATURE,
    DAY_PART_FEATURE,
    SOURCE_FEATURE,
    EVENT_TYPE_FEATURE,
)
from ledgergate.operators.history import ENTRY_ORDER
from ledgergate.sources.scratch import materialize

FEATURES = (SOURCE_FEATURE, EVENT_TYPE_FEATURE, AMOUNT_BAND_FEATURE, DAY_PART_FEATURE)
# L2 regularization strength per feature; shrinks weights with little evidence toward zero.
L2_PENALTIES = (1.0, 10.0, 10.0, 10.0)
INTERCEPT_PENALTY = 0.01
MAX_NEWTON_ITERATIONS = 50


@dataclass(frozen=True)
class FailureModel:
    """Fitted coefficients: an intercept and one weight per level of each feature in FEATURES."""

    intercept: float
    weights: tuple[list[float], ...]

    @classmethod
    def fit(cls, events_df: DataFrame) -> "FailureModel":
        """Fit the model on events with a boolean `failed` label."""
        counts_df = events_df.groupBy(*[feature.column() for feature in FEATURES]).agg(
            count("*").alias("events"), count_if("failed").alias("failures")
        )
        counts = counts_df.toArrow().sort_by(
            [(feature.name, "ascending") for feature in FEATURES]
        )
        one_hot_blocks = [
            np.eye(feature.levels)[counts[feature.name].to_numpy()]
            for feature in FEATURES
        ]
        block_sizes = [1, *[feature.levels for feature in FEATURES]]
        coefficients = _fit_penalised_logit(
            np.hstack([np.ones((counts.num_rows, 1)), *one_hot_blocks]),
            counts["events"].to_numpy(),
            counts["failures"].to_numpy(),
            np.repeat([INTERCEPT_PENALTY, *L2_PENALTIES], block_sizes),
        )
        intercept, *weights = np.split(coefficients, np.cumsum(block_sizes)[:-1])
        return cls(intercept.item(), tuple(block.tolist() for block in weights))

    def probability(self) -> Column:
        feature_weights = zip(FEATURES, self.weights)
        terms = [lit(weights)[feature.column()] for feature, weights in feature_weights]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def label_settled_events(history_df: DataFrame) -> DataFrame:
    """Return the first entry of each event that is no longer pending, with a `failed` label."""
    first_entry = F.min(
        struct(*ENTRY_ORDER, "loaded_at", "event_type", "source", "amount")
    )
    last_status = F.max(struct(*ENTRY_ORDER, "status"))["status"]
    return (
        history_df.groupBy("event_id")
        .agg(first_entry.alias("first"), last_status.alias("status"))
        .where(col("status") != "PENDING")
        .select("event_id", "first.*", (col("status") == "FAILED").alias("failed"))
    )


def train_and_score_events(history_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the events first loaded before the cutoff and score the rest."""
    events_df = materialize(label_settled_events(history_df))
    is_training = col("loaded_at") < cutoff
    probability = (
        FailureModel.fit(events_df.where(is_training))
        .probability()
        .alias("failure_probability")
    )
    return events_df.where(~is_training).select("event_id", "failed", probability)


def _fit_penalised_logit(design_matrix, trials, successes, penalties) -> np.ndarray:
    """Fit with damped Newton steps, since a full step can overshoot when far from the optimum."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(MAX_NEWTON_ITERATIONS):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (successes - trials * probs) - penalties * weights
        neg_hessian = (
            design_matrix.T * (trials * probs * (1 - probs))
        ) @ design_matrix + np.diag(penalties)
        step = np.linalg.solve(neg_hessian, gradient)
        step_norm = np.abs(step).max()
        weights += step / max(step_norm, 1.0)
        if step_norm < 1e-8:
            return weights
    raise ArithmeticError(
        f"the failure model did not converge in {MAX_NEWTON_ITERATIONS} steps"
    )
