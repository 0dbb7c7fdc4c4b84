"""Learn candidate validation rules from accepted events and evaluate them on a feed before adoption.

A rule is a Spark SQL predicate on a valid row that nearly all accepted entries satisfy. Each
learner collects only a bounded summary to the driver: either quantiles per known event type, or
the values that reach a minimum share of rows, which limits how many there can be.
"""

from dataclasses import dataclass
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from ledgergate.model import EVENT_TYPES, EVENT_FIELDS, SOURCES
from ledgergate.operators import gate
from ledgergate.operators.history import entries
from ledgergate.sources.scratch import materialize

# SQL expressions for format properties that usually have low cardinality.
FORMAT_EXPRESSIONS = {
    "account_format": "regexp_replace(account_id, '[0-9]', '9')",
    "id_version": "substring(event_id, 15, 1)",
    "id_case": "if(event_id = lower(event_id), 'lower', 'upper')",
}
AGE_HOURS_SQL = "(unix_seconds(arrived_at) - unix_seconds(event_ts)) / 3600"
QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class Rule:
    """A SQL `condition` that rows of `event_type` should satisfy; None applies it to all rows."""

    kind: str
    event_type: str | None
    condition: str


def learn_rules(
    accepted_df: DataFrame, min_share: float = 0.01, tail_fraction: float = 0.002
) -> list[Rule]:
    """Learn rules that allow values seen in at least `min_share` of rows, and tail-trimmed ranges."""
    row_count = accepted_df.count()
    if not row_count:
        return []
    return [
        *_learn_format_rules(accepted_df, min_share * row_count),
        *_learn_range_rules(accepted_df, tail_fraction),
        *_learn_source_rules(accepted_df, min_share),
    ]


def suggest_rules(history_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the learned rules with violation counts for accepted entries and valid feed rows."""
    entries_df = entries(
        history_df, *EVENT_FIELDS, col("loaded_at").alias("arrived_at")
    )
    accepted_df = materialize(
        entries_df.drop("entry_id").withColumn("side", lit("history"))
    )
    valid_df = gate.with_parsed_timestamps(
        gate.get_accepted_events(feed_df, ["row_id"], [*EVENT_FIELDS, "received_at"])
    )
    incoming_df = valid_df.select(
        *EVENT_FIELDS, col("received_at").alias("arrived_at"), lit("feed").alias("side")
    )
    rules = learn_rules(accepted_df)
    # If no rules were learned, a placeholder preserves the output schema; the limit then drops it.
    rule_stats = array(
        *map(_rule_violation_stats, rules or [Rule("none", None, "true")])
    )
    stats_df = accepted_df.unionByName(incoming_df).agg(rule_stats.alias("trials"))
    return stats_df.select(inline("trials")).limit(len(rules))


def _rule_violation_stats(rule: Rule) -> Column:
    """Build a struct of the rule and its applicable-row and violation counts for history and feed."""
    is_applicable = (
        col("event_type") == rule.event_type if rule.event_type else lit(True)
    )
    columns = [
        lit(rule.kind).alias("rule_kind"),
        lit(rule.event_type or "ALL").alias("event_type"),
        lit(rule.condition).alias("condition"),
    ]
    for side in ("history", "feed"):
        in_scope = is_applicable & (col("side") == side)
        columns.append(count_if(in_scope).alias(f"{side}_rows"))
        columns.append(
            count_if(in_scope & ~expr(rule.condition)).alias(f"{side}_violations")
        )
    return struct(*columns)


def _learn_format_rules(accepted_df: DataFrame, min_rows: float) -> list[Rule]:
    format_structs = [
        struct(lit(kind).alias("kind"), expr(sql_expr).alias("value"))
        for kind, sql_expr in FORMAT_EXPRESSIONS.items()
    ]
    frequent_formats = (
        accepted_df.select(inline(array(*format_structs)))
        .groupBy("kind", "value")
        .count()
        .where(col("count") >= min_rows)
        .collect()
    )
    allowed_values = {
        kind: sorted(row.value for row in frequent_formats if row.kind == kind)
        for kind in FORMAT_EXPRESSIONS
    }
    return [
        Rule(kind, None, _build_in_predicate(FORMAT_EXPRESSIONS[kind], values))
        for kind, values in allowed_values.items()
        if values
    ]


def _learn_range_rules(accepted_df: DataFrame, tail_fraction: float) -> list[Rule]:
    def quantile_bounds(sql_expr: str) -> Column:
        return percentile_approx(
            expr(sql_expr), [tail_fraction, 1 - tail_fraction], QUANTILE_ACCURACY
        )

    min_age, max_age = accepted_df.agg(quantile_bounds(AGE_HOURS_SQL)).first()[0]
    rules = [
        Rule(
            "event_age",
            None,
            f"{AGE_HOURS_SQL} between {floor(min_age)} and {ceil(max_age)}",
        )
    ]
    for event_type, (low, high) in _aggregate_by_known_type(
        accepted_df, quantile_bounds("amount")
    ):
        rules.append(
            Rule("amount_range", event_type, f"amount between {low} and {high}")
        )
    return rules


def _learn_source_rules(accepted_df: DataFrame, min_share: float) -> list[Rule]:
    share_exprs = [avg((col("source") == source).cast("int")) for source in SOURCES]
    rules = []
    for event_type, *shares in _aggregate_by_known_type(accepted_df, *share_exprs):
        if frequent_sources := [
            source for source, share in zip(SOURCES, shares) if share >= min_share
        ]:
            rules.append(
                Rule(
                    "allowed_sources",
                    event_type,
                    _build_in_predicate("source", frequent_sources),
                )
            )
    return rules


def _aggregate_by_known_type(accepted_df: DataFrame, *aggregates: Column) -> list[Row]:
    known_types_df = accepted_df.where(col("event_type").isin(*EVENT_TYPES))
    return sorted(known_types_df.groupBy("event_type").agg(*aggregates).collect())


def _build_in_predicate(sql_expr: str, values: list[str]) -> str:
    literals = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return f"{sql_expr} in ({', '.join(literals)})"
