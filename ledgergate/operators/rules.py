"""Parse user-defined validation rules and compile them into column expressions."""

import csv
import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from io import StringIO
from string import Formatter
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    expr,
    lit,
    when,
)
from pyspark.sql.types import BooleanType

from ledgergate.functions.checks import holds
from ledgergate.session import using

VIOLATION_COLUMNS = ("reason_code", "reason_detail", "broken_codes")


class Rule(NamedTuple):
    """A rule that a row violates when the SQL `condition` is true; null is not a violation.

    Expressions that cannot be evaluated, such as `int('x')` or a division by zero, return null
    so that one bad row cannot fail the job. Integers wrap around on overflow.

    `message` interpolates values in braces, as in `invalid amount: {amount}`; nulls render as
    `null`. In the gate, `before` optionally gives the reason code of the built-in rule that this
    one precedes.
    """

    code: str
    condition: str
    message: str
    before: str | None = None


class CompiledRule(NamedTuple):
    """A rule that rejects rows where `broken` is true, with this `code` and `detail`."""

    code: str
    broken: Column
    detail: Column


class RuleError(ValueError):
    def __init__(self, rule: object, problem: str):
        super().__init__(f"rule {rule!r}: {problem}")


def rules_from_rows(rows: Iterable[Sequence | Mapping]) -> list[Rule]:
    """Build rules in order from rows that hold the `Rule` fields by position or by name."""
    rules = []
    for row in rows:
        try:
            rules.append(Rule(**row) if isinstance(row, Mapping) else Rule(*row))
        except TypeError as error:
            raise RuleError(
                row, f"its fields must be {', '.join(Rule._fields)}"
            ) from error
    return rules


def parse_rules(text: str) -> list[Rule]:
    """Parse rules from a JSON array or from CSV with a header row."""
    is_json = text.lstrip().startswith("[")
    return rules_from_rows(
        json.loads(text) if is_json else csv.DictReader(StringIO(text))
    )


def compile_rules(
    rules: Iterable[Sequence | Mapping],
    df: DataFrame,
    taken_codes: Collection[str] = (),
) -> list[CompiledRule]:
    """Validate the rules against the schema of `df` and compile them, without reading any data.

    Raises a RuleError for the first rule that has a duplicate code, references an unknown column,
    or has a condition that is malformed, non-boolean, non-deterministic or aggregates over rows.
    """
    columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in df.schema
    ]
    empty_df = df.sparkSession.range(0).select(*columns)
    seen_codes = set(taken_codes)
    compiled = []
    for rule in rules_from_rows(rules):
        if not all(isinstance(text, str) and text.strip() for text in rule[:3]):
            raise RuleError(
                rule.code or rule, "it needs a code, a condition and a message"
            )
        if rule.code in seen_codes:
            raise RuleError(rule.code, "its code is taken already")
        seen_codes.add(rule.code)
        try:
            compiled.append(_compile_rule(rule, empty_df))
        except (AnalysisException, ValueError) as error:
            raise RuleError(rule.code, str(error).strip().splitlines()[0]) from error
    return compiled


def with_rule_violations(df: DataFrame, rules: Sequence[CompiledRule]) -> DataFrame:
    """Add VIOLATION_COLUMNS: the first violation's code and message, and all codes in order."""
    null_string = lit(None).cast("string")
    codes = [when(rule.broken, rule.code) for rule in rules]
    violation_exprs = (
        coalesce(*codes, null_string),
        coalesce(*[when(rule.broken, rule.detail) for rule in rules], null_string),
        array_compact(array(*codes, null_string)),
    )
    return with_rule_columns(df, dict(zip(VIOLATION_COLUMNS, violation_exprs)))


def with_rule_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add user-defined columns with ANSI mode disabled, so evaluation errors return null.

    An expression keeps the mode it was resolved under, so the rest of the job stays in ANSI mode.
    """
    with using(df.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        return df.withColumns(columns)


def _compile_rule(rule: Rule, empty_df: DataFrame) -> CompiledRule:
    condition = expr(rule.condition)
    detail = concat(*_parse_message_template(rule.message))
    if [column.dataType for column in empty_df.select(condition).schema] != [
        BooleanType()
    ]:
        raise ValueError("its condition is no truth value")
    # Spark only accepts deterministic, row-level expressions inside an aggregate function.
    empty_df.agg(F.max(condition), F.max(detail))
    return CompiledRule(rule.code, holds(condition), detail)


def _parse_message_template(template: str) -> Iterable[Column]:
    for literal_text, expression, format_spec, conversion in Formatter().parse(
        template
    ):
        if format_spec or conversion:
            raise ValueError(f"its message must format {expression} by a SQL function")
        yield lit(literal_text)
        if expression is not None:
            yield coalesce(expr(expression).cast("string"), lit("null"))
