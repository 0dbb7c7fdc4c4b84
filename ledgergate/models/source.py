"""Infer a transaction's most likely source, to impute raw rows where it is missing.

The prior is the frequency of each source for the event's type. It is then multiplied by the
source's lift over that prior for the event's amount band, hour and account.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    lit,
)

from ledgergate.functions.checks import is_missing
from ledgergate.model import EVENT_TYPES, LANDED_POSITION_COLUMNS, SOURCES
from ledgergate.models.features import (
    AMOUNT_BAND_FEATURE,
    HOUR_FEATURE,
    SOURCE_FEATURE,
    EVENT_TYPE_FEATURE,
)
from ledgergate.operators.history import entries
from ledgergate.operators.skew import skew_join
from ledgergate.sources.outputs import ERROR_IF_EXISTS, write_table
from ledgergate.sources.scratch import materialize

# Grouping keys and smoothing for each lift: the expected count at which it gets half weight.
EVIDENCE_SPECS = {
    "by_amount": ((EVENT_TYPE_FEATURE.name, AMOUNT_BAND_FEATURE.name), 5.0),
    "by_hour": ((HOUR_FEATURE.name,), 20.0),
    "by_account": (("account_id",), 1.0),
}
SOURCE_INDICES = range(len(SOURCES))


def suggest_sources(history_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the most likely source and its probability per landed position with a known type."""
    features = [
        EVENT_TYPE_FEATURE.column(),
        AMOUNT_BAND_FEATURE.column(),
        HOUR_FEATURE.column(),
    ]
    labeled_df = history_df.where(col("source").isin(*SOURCES))
    training_df = entries(labeled_df, "account_id", *features, SOURCE_FEATURE.column())
    training_df = materialize(training_df.drop("entry_id"))
    prior = _source_priors_by_type(training_df)

    events_df = landed_df.where(col("event_type").isin(*EVENT_TYPES)).select(
        *LANDED_POSITION_COLUMNS, "source", "account_id", *features
    )
    features_df = events_df.distinct()
    for name, (keys, smoothing) in EVIDENCE_SPECS.items():
        lifts_df = _compute_lifts(
            training_df.withColumn("prior", prior), keys, smoothing, name
        )
        features_df = skew_join(
            features_df, lifts_df, keys, LANDED_POSITION_COLUMNS, like=events_df
        )

    def source_score(index: int) -> Column:
        score = prior[index]
        for name in EVIDENCE_SPECS:
            score *= coalesce(col(name)[index], lit(1.0))
        return score

    max_score = array_max("odds")
    best_source = element_at(
        lit(list(SOURCES)), array_position("odds", max_score).cast("int")
    )
    return features_df.withColumn(
        "odds", array(*map(source_score, SOURCE_INDICES))
    ).select(
        *LANDED_POSITION_COLUMNS,
        "source",
        best_source.alias("suggested_source"),
        (max_score / sum(col("odds")[index] for index in SOURCE_INDICES)).alias(
            "confidence"
        ),
    )


def write_repairs(
    suggestions_df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS
) -> None:
    """Write the suggestions for rows with a missing source, separately from the raw table."""
    write_table(suggestions_df.where(is_missing(col("source"))), path, mode)


def _source_priors_by_type(training_df: DataFrame) -> Column:
    """Return the smoothed source distribution for a row's type. Collects at most 63 counts."""
    counts = [[0.5] * len(SOURCES) for _ in range(EVENT_TYPE_FEATURE.levels)]
    for event_type, source, count in (
        training_df.groupBy(EVENT_TYPE_FEATURE.name, SOURCE_FEATURE.name)
        .count()
        .collect()
    ):
        counts[event_type][source - 1] += count
    return lit([[count / sum(row) for count in row] for row in counts])[
        col(EVENT_TYPE_FEATURE.name)
    ]


def _compute_lifts(
    training_df: DataFrame, keys: Sequence[str], smoothing: float, output_col: str
) -> DataFrame:
    """Compute the smoothed ratio of observed to prior-expected entries per key and source."""

    def lift(index: int) -> Column:
        observed = count_if(col(SOURCE_FEATURE.name) == index + 1)
        expected = F.sum(col("prior")[index])
        return (observed + smoothing) / (expected + smoothing)

    return training_df.groupBy(*keys).agg(
        array(*map(lift, SOURCE_INDICES)).alias(output_col)
    )
