"""Shared DuckDB SQL fragments used to build the reference queries.

The reference queries read each stored table through a view of the same name, in a UTC session. They
favour clarity over performance and share only field names and allowed values with the Spark code.
"""

from ledgergate.model import EVENT_FIELDS, PAYLOAD_KEYS, STATUSES, ALLOWED_VALUES

UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
FIELD_COLUMNS = ", ".join(EVENT_FIELDS)
PAYLOAD_COLUMNS = ", ".join(PAYLOAD_KEYS)


def quote_literals(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def matching_names(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


def parse_timestamp(expr: str, arrival_ts: str = "'1970-01-01'") -> str:
    trimmed = f"trim({expr}, ' ')"
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d([T ]{TIME_PATTERN})?') THEN try_cast({trimmed} AS TIMESTAMPTZ)
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d') THEN try_cast({trimmed} || '-01' AS TIMESTAMPTZ)
        WHEN regexp_full_match({trimmed}, '\d{{4}}') THEN try_cast({trimmed} || '-01-01' AS TIMESTAMPTZ)
        WHEN regexp_full_match({trimmed}, '{TIME_PATTERN}') THEN try_cast({arrival_ts}::DATE || ' ' || {trimmed} AS TIMESTAMPTZ)
    END"""


def format_iso_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"


def micros_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def json_object(values: dict[str, str]) -> str:
    members = ", ".join(
        f"""'"{key}":' || to_json({value})::VARCHAR""" for key, value in values.items()
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


STRIPPED_AMOUNT = (
    r"regexp_replace(replace(trim(amount::VARCHAR, ' '), ',', ''), '^\$', '')"
)


def clean_table(table: str) -> str:
    return rf"""(SELECT * REPLACE (
        trim(event_id, ' ') AS event_id,
        lower(trim(event_type, ' ')) AS event_type,
        lower(trim(source, ' ')) AS source,
        trim(account_id, ' ') AS account_id,
        upper(trim(status, ' ')) AS status,
        {STRIPPED_AMOUNT} || CASE
            WHEN regexp_full_match({STRIPPED_AMOUNT}, '\d+') THEN '.00'
            WHEN regexp_full_match({STRIPPED_AMOUNT}, '\d+\.\d') THEN '0'
            ELSE '' END AS amount
    ) FROM {table})"""


def missing(field: str) -> str:
    return f"(coalesce(trim({field}::VARCHAR, ' '), '') = '')"


def is_valid_field(
    field: str, statuses=STATUSES, whole_digits: int = 8, typed_time: bool = False
) -> str:
    allowed_by_field = {**ALLOWED_VALUES, "status": statuses}
    checks = {
        "event_id": rf"regexp_full_match(event_id, '{UUID_PATTERN}\n?')",
        "event_ts": (
            "event_ts IS NOT NULL"
            if typed_time
            else f"{parse_timestamp('event_ts')} IS NOT NULL"
        ),
        "account_id": f"NOT {missing('account_id')}",
        "amount": rf"""regexp_full_match(amount, '\d+\.\d\d\n?')
            AND length(ltrim(split_part(amount, '.', 1), '0')) <= {whole_digits}""",
        **{
            name: f"{name} IN ({quote_literals(allowed)})"
            for name, allowed in allowed_by_field.items()
        },
    }
    return f"coalesce({checks[field]}, false)"


FIRST_MISSING = (
    "CASE "
    + " ".join(f"WHEN {missing(field)} THEN '{field}'" for field in EVENT_FIELDS)
    + " END"
)


def validate_fields(table: str, **rules) -> str:
    """Build a subquery of cleaned rows with a `fault` struct holding the first field error's code and detail."""
    invalid_cases = " ".join(
        f"""WHEN NOT {is_valid_field(field, **rules)}
            THEN {{code: 'INVALID_{field.upper()}', detail: 'invalid {field}: ' || {field}::VARCHAR}}"""
        for field in (
            "event_id",
            "event_ts",
            "amount",
            "event_type",
            "source",
            "status",
        )
    )
    return f"""(SELECT *, CASE
        WHEN {FIRST_MISSING} IS NOT NULL
            THEN {{code: 'MISSING_REQUIRED_FIELD', detail: 'missing field: ' || {FIRST_MISSING}}}
        {invalid_cases} END AS fault
    FROM {clean_table(table)})"""


def judged(table: str, order_by: str, group: str = "event_id", **rules) -> str:
    """Build a subquery of validation results; valid rows populate `amount` and rejected rows `amount_text`."""
    return f"""(SELECT * EXCLUDE (amount),
        CASE WHEN reason_code IS NULL THEN try_cast(amount AS DECIMAL(10, 2)) END AS amount,
        CASE WHEN reason_code IS NOT NULL THEN amount END AS amount_text,
        coalesce(reason_code, 'VALID') AS outcome
    FROM (SELECT *,
        coalesce(fault.code, CASE WHEN copy_number > 1 THEN 'DUPLICATE_EVENT_ID' END) AS reason_code,
        coalesce(fault.detail, CASE WHEN copy_number > 1 THEN 'duplicate event_id: ' || event_id END) AS reason_detail
    FROM (SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY {order_by}) AS copy_number
    FROM {validate_fields(table, **rules)})))"""


FEED_ORDER = "event_ts NULLS LAST, row_id"
CLEANED_FEED = clean_table("txn_feed")
VALIDATED_FEED = judged("txn_feed", FEED_ORDER)

PARSED_PAYLOADS = """(SELECT *, CASE WHEN json_valid(text) THEN
        CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM (SELECT *, try(decode(msg_value)) AS text FROM txn_messages))"""
NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def extract_json_text(key: str) -> str:
    value = f"(body ->> '{key}')"
    return rf"""CASE WHEN json_type(body, '{key}') = 'DOUBLE'
        THEN regexp_replace({value}, '\.0$', '') ELSE {value} END"""


TEXT_MESSAGES = f"""(SELECT *, body IS NOT NULL AS is_object,
    {", ".join(f"{extract_json_text(key)} AS {key}" for key in PAYLOAD_KEYS)} FROM {PARSED_PAYLOADS})"""

_TYPED_EXPRESSIONS = {
    **{key: f"body ->> '{key}'" for key in PAYLOAD_KEYS},
    "event_ts": f"""CASE WHEN json_type(body, 'event_ts') IN ('UBIGINT', 'BIGINT')
        THEN to_timestamp((body ->> 'event_ts')::BIGINT) ELSE {parse_timestamp("body ->> 'event_ts'", "msg_timestamp")} END""",
    "amount": r"""CASE
        WHEN regexp_full_match(replace(body ->> 'amount', ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(replace(body ->> 'amount', ',', '') AS DECIMAL(10, 2)) END""",
}
RAW_ROWS = f"""(SELECT msg_partition AS kafka_partition, msg_offset AS kafka_offset,
    msg_timestamp AS kafka_timestamp, {", ".join(f"{value} AS {key}" for key, value in _TYPED_EXPRESSIONS.items())}
    FROM {PARSED_PAYLOADS})"""

LANDED_ORDER = "event_ts NULLS LAST, kafka_partition, kafka_offset"
VALIDATED_RAW_ROWS = judged(RAW_ROWS, LANDED_ORDER, typed_time=True)
VALIDATED_TEXT_MESSAGES = judged(
    TEXT_MESSAGES, "event_ts NULLS LAST, msg_partition, msg_offset"
)


def conforms(field: str) -> str:
    """Build a predicate that checks a TEXT_MESSAGES field against the event contract."""
    checks = {
        "event_id": f"regexp_full_match(event_id, '{UUID_PATTERN}')",
        "event_ts": rf"""regexp_full_match(event_ts, '\d{{4}}-\d\d-\d\d[T ]{TIME_PATTERN}')
            AND {parse_timestamp('event_ts')} IS NOT NULL""",
        "account_id": "account_id <> ''",
        "amount": r"regexp_full_match(amount, '[+-]?\d{1,10}(\.\d\d?)?')",
        **{
            name: f"{name} IN ({quote_literals(allowed)})"
            for name, allowed in ALLOWED_VALUES.items()
        },
    }
    type_check = (
        "true" if field == "amount" else f"json_type(body, '{field}') = 'VARCHAR'"
    )
    return f"coalesce({type_check} AND {checks[field]}, false)"


DISTINCT_HISTORY = "(SELECT DISTINCT * FROM txn_history)"
DISTINCT_LANDED = "(SELECT DISTINCT * FROM txn_landed)"
FIRST_ENTRIES = """(SELECT * FROM txn_history
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ts, entry_id) = 1)"""
CURRENT_ENTRIES = """(SELECT * FROM txn_history
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ts DESC, entry_id DESC) = 1)"""


def total(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER (WHERE {where}), 0)::DECIMAL(20, 2)"


def day(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"
