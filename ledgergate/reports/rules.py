"""Dry-run user-defined rules against a table before enforcing them."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    expr,
    inline,
    lit,
    reverse,
    struct,
)

from ledgergate.operators.rules import rules_from_rows, compile_rules, with_rule_columns


def trial(df: DataFrame, rules: Iterable[Sequence | Mapping]) -> DataFrame:
    """Return one row per rule, with its 1-based `rule_number`, its `code` and four row counts.

    `broken_rows` violate the rule. `reported_rows` violate it and no earlier rule, so they would
    get its code. `sole_rows` violate only this rule; zero means the other rules already cover it.
    For `undecided_rows` its condition is null, and a high count suggests a mistake in the rule.

    Duplicate rows are counted separately, and an empty table gives zeros. All rules are evaluated
    in one pass over the columns they reference, and only counts are shuffled. Raises ValueError
    if there are no rules.
    """
    rules = rules_from_rows(rules)
    if not compile_rules(rules, df):
        raise ValueError("there is no rule to try")
    conditions = array(*[expr(rule.condition) for rule in rules])
    evaluated = with_rule_columns(df, {"_truths": conditions}).select(
        col("_truths").alias("truths"),
        array_position("_truths", True).alias("first"),
        (len(rules) + 1 - array_position(reverse("_truths"), True)).alias("last"),
    )

    def count_violations(number: int, code: str) -> Column:
        is_violated = col("truths")[number - 1]
        is_first = col("first") == number
        return struct(
            lit(number).alias("rule_number"),
            lit(code).alias("code"),
            count_if(is_violated).alias("broken_rows"),
            count_if(is_first).alias("reported_rows"),
            count_if(is_first & (col("last") == number)).alias("sole_rows"),
            count_if(is_violated.isNull()).alias("undecided_rows"),
        )

    by_rule = array(
        *[
            count_violations(number, rule.code)
            for number, rule in enumerate(rules, start=1)
        ]
    )
    return evaluated.agg(by_rule.alias("rules")).select(inline("rules"))
