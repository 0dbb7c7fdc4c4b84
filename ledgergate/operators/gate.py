"""The data quality gate: clean events, validate their fields and reject duplicate ids.

The gate outputs a single *validated* table: the cleaned input plus `reason_code` and
`reason_detail`, both null on valid rows. The valid and rejected tables are filters on it.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    elt,
    lit,
    lower,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, TimestampNTZType, TimestampType

from ledgergate import model
from ledgergate.functions import checks
from ledgergate.functions.cleaning import CLEANERS, clean_field
from ledgergate.functions.once import with_pushdown_barrier
from ledgergate.functions.times import WIRE_FORMAT, parse_event_timestamp
from ledgergate.model import EVENT_FIELDS, REASON_COLUMNS
from ledgergate.operators.rules import (
    CompiledRule,
    Rule,
    RuleError,
    rules_from_rows,
    compile_rules,
    with_rule_columns,
)
from ledgergate.operators.skew import SkewHint, first_per_key, flag_first_per_key


@dataclass(frozen=True)
class GateRules:
    """Validation and deduplication settings for the gate.

    By default all rows take part in deduplication, even invalid ones; ids are case-sensitive; and
    the row with the lowest `event_ts`, compared without parsing, is kept.

    `own_rules` are custom rules, evaluated on the cleaned row with `amount` as a decimal and
    `event_ts` as a timestamp, each null if malformed. They run after the built-in field rules,
    unless `before` names one to precede, and always before the duplicate check.
    """

    event_types: Sequence[str] = model.EVENT_TYPES
    sources: Sequence[str] = model.SOURCES
    statuses: Sequence[str] = model.STATUSES
    amount_precision: int = model.AMOUNT.precision
    invalid_rows_compete: bool = True
    ignore_id_case: bool = False
    order_by_instant: bool = False
    own_rules: Sequence[Rule] = ()

    @property
    def vocabularies(self) -> dict[str, Sequence[str]]:
        return {
            "event_type": self.event_types,
            "source": self.sources,
            "status": self.statuses,
        }

    @property
    def amount_type(self) -> DecimalType:
        return DecimalType(self.amount_precision, 2)

    def as_json(self) -> str:
        custom_rules = [rule._asdict() for rule in rules_from_rows(self.own_rules)]
        return json.dumps(
            {**vars(self), "own_rules": custom_rules}, indent=1, default=sorted
        )

    @classmethod
    def parse(cls, text: str) -> "GateRules":
        """Parse a JSON object with any of these fields. Raise on an unknown name or wrong type."""
        defaults = json.loads(cls().as_json())
        settings = json.loads(text)
        for name, value in settings.items():
            if name not in defaults:
                raise ValueError(
                    f"the gate has no setting {name}, only {', '.join(defaults)}"
                )
            if type(value) is not type(defaults[name]):
                raise ValueError(
                    f"the setting {name} must be like {json.dumps(defaults[name])}"
                )
            if isinstance(value, list):
                settings[name] = tuple(
                    rules_from_rows(value) if name == "own_rules" else value
                )
        return cls(**settings)


DEFAULT_RULES = GateRules()


def clean_events(events_df: DataFrame) -> DataFrame:
    """Normalise the id, enum and amount columns, keeping every row and every other column.

    Cleaning is not idempotent: `$$5` is invalid, but a second pass would turn it into `5.00`.
    """
    input_columns = {name.lower() for name in events_df.columns}
    missing_columns = [field for field in EVENT_FIELDS if field not in input_columns]
    if missing_columns:
        raise ValueError(
            f"events lack the required columns: {', '.join(missing_columns)}"
        )
    return events_df.withColumns({field: clean_field(field) for field in CLEANERS})


def missing_fields() -> dict[str, Column]:
    """Return a missing-value check for each field of a cleaned row."""
    return {field: checks.is_missing(col(field)) for field in EVENT_FIELDS}


def field_validity_checks(
    events_df: DataFrame, rules: GateRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return a validity check for each field of a cleaned row."""
    ts_type = events_df.select("event_ts").schema[0].dataType
    is_timestamp_type = isinstance(ts_type, (TimestampType, TimestampNTZType))
    validators = {
        "event_id": checks.is_event_id,
        "event_ts": Column.isNotNull if is_timestamp_type else checks.is_time,
        "account_id": lambda value: ~checks.is_missing(value),
        "amount": lambda value: checks.is_amount(value, rules.amount_precision),
    }
    return {
        field: (
            validators[field](col(field))
            if field in validators
            else checks.is_one_of(col(field), rules.vocabularies[field])
        )
        for field in EVENT_FIELDS
    }


def first_missing_field() -> Column:
    return coalesce(
        *[when(is_missing, field) for field, is_missing in missing_fields().items()]
    )


def build_field_rules(
    events_df: DataFrame, rules: GateRules = DEFAULT_RULES
) -> list[CompiledRule]:
    """Build the field validation rules for a cleaned row, in order of precedence."""
    validity_checks = field_validity_checks(events_df, rules)
    presence_rules = [
        CompiledRule(
            model.MISSING_FIELD_CODE, is_missing, lit(f"missing field: {field}")
        )
        for field, is_missing in missing_fields().items()
    ]
    validity_rules = [
        CompiledRule(
            code, ~validity_checks[field], _format_reason_detail("invalid", field)
        )
        for field, code in model.INVALID_FIELD_CODES.items()
    ]
    return presence_rules + validity_rules


def validate_fields(
    cleaned_df: DataFrame, rules: GateRules = DEFAULT_RULES
) -> DataFrame:
    """Add the reason columns for the first field rule that each row fails. Supports streaming."""
    ordered_rules = build_field_rules(cleaned_df, rules)
    if rules.own_rules:
        cleaned_df, ordered_rules = _with_custom_rules(cleaned_df, ordered_rules, rules)
    first_failed_index = coalesce(
        *[when(rule.broken, n) for n, rule in enumerate(ordered_rules, start=1)]
    )
    reasons = {
        "reason_code": elt("_broken", *[lit(rule.code) for rule in ordered_rules]),
        "reason_detail": elt("_broken", *[rule.detail for rule in ordered_rules]),
    }
    return (
        cleaned_df.drop(*REASON_COLUMNS)
        .withColumn("_broken", with_pushdown_barrier(first_failed_index))
        .withColumns(reasons)
        .drop("_broken", "_own_details")
    )


def reject_as_duplicate(validated_df: DataFrame, condition: Column) -> DataFrame:
    """Reject rows matching `condition` as duplicates, preserving any existing rejection reason."""
    reasons = (
        lit(model.DUPLICATE_ID_CODE),
        _format_reason_detail("duplicate", "event_id"),
    )
    return validated_df.withColumns(
        {
            name: coalesce(name, when(condition, reason))
            for name, reason in zip(REASON_COLUMNS, reasons)
        }
    )


def dedup_order(
    tie_break: Sequence[str], event_ts: Column | None = None
) -> list[Column]:
    """Return the sort order for duplicates: by event time, nulls last, then by `tie_break`."""
    event_ts = col("event_ts") if event_ts is None else event_ts
    return [event_ts.isNull(), event_ts, *map(col, tie_break)]


def dedup_order_for_rules(
    events_df: DataFrame, tie_break: Sequence[str], rules: GateRules
) -> list[Column]:
    """Return the `dedup_order` configured by `rules`."""
    return dedup_order(
        tie_break, parse_event_timestamp(events_df) if rules.order_by_instant else None
    )


def dedup_key(rules: GateRules) -> Column:
    """Return a cleaned row's deduplication key: its id, lowercased if `rules` ignore case."""
    return lower("event_id") if rules.ignore_id_case else col("event_id")


def reject_duplicate_ids(
    validated_df: DataFrame,
    order_by: Sequence[Column],
    rules: GateRules = DEFAULT_RULES,
    within: Sequence[str] = (),
    like: SkewHint | None = None,
) -> DataFrame:
    """Reject all but the first row of each id, per group of the `within` columns.

    Rows with a malformed id are already rejected, so they are excluded from deduplication.
    """
    event_id = dedup_key(rules)
    if not rules.invalid_rows_compete:
        order_by = [is_rejected(), *order_by]
    keys = [*map(col, within), event_id]
    has_valid_id = checks.is_event_id(col("event_id"))
    flagged_df = flag_first_per_key(
        validated_df, keys, order_by, "_first", competes=has_valid_id, like=like
    )
    return reject_as_duplicate(flagged_df, ~col("_first")).drop("_first")


def judge(
    events_df: DataFrame,
    tie_break: Sequence[str] = (),
    rules: GateRules = DEFAULT_RULES,
    within: Sequence[str] = (),
    like: SkewHint | None = None,
) -> DataFrame:
    """Clean and validate events, and reject duplicates.

    `tie_break` names columns that identify a row, such as its position. Without them a row hash
    breaks ties, so the result does not depend on input partitioning. Ids are sampled eagerly to
    detect hot keys; if that is expensive, pass a cheaper table with similar cleaned ids as `like`.
    """
    cleaned_df = clean_events(events_df)
    validated_df = validate_fields(cleaned_df, rules)
    if not tie_break:
        row_json = to_json(struct("*"), {"timestampFormat": WIRE_FORMAT})
        validated_df = validated_df.withColumn("_row_hash", xxhash64(row_json))
        tie_break = ["_row_hash"]
    order_by = dedup_order_for_rules(events_df, tie_break, rules)
    like = cleaned_df if like is None else like
    return reject_duplicate_ids(validated_df, order_by, rules, within, like).drop(
        "_row_hash"
    )


def is_rejected() -> Column:
    return col("reason_code").isNotNull()


def outcome() -> Column:
    """Return a validated row's reason code, or VALID if it has none."""
    return coalesce("reason_code", lit(model.VALID))


def valid_amount(rules: GateRules = DEFAULT_RULES) -> Column:
    """Return a validated row's amount as a decimal, or null if the row is rejected."""
    return when(~is_rejected(), col("amount").try_cast(rules.amount_type))


def valid_rows(validated_df: DataFrame, rules: GateRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid rows, with a decimal amount and without the reason columns."""
    amount = col("amount").try_cast(rules.amount_type)
    return (
        validated_df.where(~is_rejected())
        .drop(*REASON_COLUMNS)
        .withColumn("amount", amount)
    )


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows, with a string amount and the two reason columns last."""
    return validated_df.where(is_rejected())


def union_valid_and_rejected(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union both tables. Valid rows populate `amount` and rejected rows populate `amount_text`."""
    rejected_df = rejected_df.withColumnRenamed("amount", "amount_text")
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def with_parsed_timestamps(valid_df: DataFrame) -> DataFrame:
    """Parse the `event_ts` of valid rows into a timestamp."""
    return valid_df.withColumn("event_ts", parse_event_timestamp(valid_df))


def split_events(
    events_df: DataFrame,
    tie_break: Sequence[str] = (),
    rules: GateRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Split events into valid and rejected rows. Every input row is in exactly one output."""
    validated_df = judge(events_df, tie_break, rules)
    return valid_rows(validated_df, rules), rejected_rows(validated_df)


def get_accepted_events(
    events_df: DataFrame, tie_break: Sequence[str], fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return the id, `tie_break` and `fields` of the valid rows. `fields` must include `amount`.

    Use when rejected rows are not needed: duplicates are dropped map-side before the only shuffle.
    """
    validated_df = validate_fields(clean_events(events_df))
    sort_key = struct(*dedup_order(tie_break)).alias("_order")
    columns = dict.fromkeys(["event_id", *tie_break, *fields, "reason_code"])
    candidates_df = validated_df.select(*columns, sort_key)
    return valid_rows(
        first_per_key(candidates_df, ["event_id"], ["_order"]).drop("_order")
    )


def _with_custom_rules(
    events_df: DataFrame, built_in_rules: Sequence[CompiledRule], rules: GateRules
) -> tuple[DataFrame, list[CompiledRule]]:
    """Return the events with custom rule failure details, and all rules in order of precedence."""
    is_valid_amount = checks.is_amount(col("amount"), rules.amount_precision)
    typed_cols = {
        "amount": when(is_valid_amount, col("amount").try_cast(rules.amount_type)),
        "event_ts": parse_event_timestamp(events_df),
    }
    typed_df = events_df.withColumns({"_as_text": struct(*typed_cols), **typed_cols})
    custom_rules = rules_from_rows(rules.own_rules)
    compiled_rules = compile_rules(
        custom_rules, typed_df, taken_codes=(*model.REASON_CODES, model.VALID)
    )

    rules_before = {code: [] for code in model.REASON_CODES}
    for index, rule in enumerate(custom_rules):
        before_code = rule.before or model.DUPLICATE_ID_CODE
        detail = col("_own_details")[index]
        if before_code not in rules_before:
            raise RuleError(
                rule.code, f"the gate has no rule {before_code} to come before"
            )
        rules_before[before_code].append(
            CompiledRule(rule.code, detail.isNotNull(), detail)
        )
    ordered_rules = [
        r for rule in built_in_rules for r in (*rules_before.pop(rule.code, ()), rule)
    ]

    details = array(*[when(rule.broken, rule.detail) for rule in compiled_rules])
    original_cols = {name: col("_as_text")[name] for name in typed_cols}
    evaluated_df = with_rule_columns(
        typed_df, {"_own_details": details, **original_cols}
    ).drop("_as_text")
    return evaluated_df, ordered_rules + rules_before[model.DUPLICATE_ID_CODE]


def _format_reason_detail(problem: str, field: str) -> Column:
    return concat(lit(f"{problem} {field}: "), col(field).cast("string"))
