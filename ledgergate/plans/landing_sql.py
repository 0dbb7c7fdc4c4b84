"""DuckDB reference SQL defining the expected results of the `landing` queries."""

from ledgergate.model import EVENT_FIELDS, PAYLOAD_KEYS
from ledgergate.plans import shared_sql as sql
from ledgergate.plans.shared_sql import PAYLOAD_COLUMNS, RAW_ROWS, TEXT_MESSAGES

_RAW_COLUMNS = f"kafka_partition, kafka_offset, kafka_timestamp, {PAYLOAD_COLUMNS}"
_KNOWN_KEYS = f"[{sql.quote_literals(PAYLOAD_KEYS)}]"

DECODE_JSON = f"SELECT kafka_partition AS msg_partition, kafka_offset AS msg_offset, {PAYLOAD_COLUMNS} FROM {RAW_ROWS}"

DECODE_MESSAGES_TEXT = f"SELECT msg_partition, msg_offset, msg_timestamp, is_object, {PAYLOAD_COLUMNS} FROM {TEXT_MESSAGES}"

FLATTEN_WITH_LINEAGE = f"SELECT {PAYLOAD_COLUMNS}, kafka_timestamp, kafka_partition, kafka_offset FROM {RAW_ROWS}"

_VIOLATION_CONDITIONS = {
    "schema_version": "json_type(body, 'schema_version') <> 'VARCHAR'",
    **{field: f"NOT {sql.conforms(field)}" for field in EVENT_FIELDS},
}
ENFORCE_CONTRACT = f"""
SELECT msg_partition, msg_offset,
    CASE WHEN is_object AND json_type(body, 'schema_version') IS NULL THEN '1.0'
        WHEN json_type(body, 'schema_version') = 'VARCHAR' THEN schema_version END AS schema_version,
    CASE WHEN is_object THEN {sql.matching_names(_VIOLATION_CONDITIONS)} ELSE ['payload'] END AS violations,
    list_sort(list_filter(coalesce(json_keys(body), []), lambda key: key NOT IN {_KNOWN_KEYS})) AS unknown_keys,
    violations = [] AND unknown_keys = [] AS conforms
FROM {TEXT_MESSAGES}"""

STREAM_SOURCE = """
SELECT topic, msg_partition, msg_offset, msg_timestamp, timestamp_type,
    hex(msg_key) AS key_hex, md5(msg_value) AS value_md5
FROM txn_messages"""

STREAM_PARQUET_SINK = f"SELECT {_RAW_COLUMNS} FROM txn_landed"

STREAM_INGEST = f"SELECT {_RAW_COLUMNS} FROM {RAW_ROWS}"

LIVE_BROKER_INGEST = STREAM_INGEST

STREAM_INGEST_RESUME = f"""
SELECT run_number, kafka_partition, count(*) AS landed_rows, count(DISTINCT kafka_offset) AS distinct_offsets,
    min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset, {sql.total("amount")} AS total_amount
FROM {RAW_ROWS}, (VALUES (1), (2), (3)) AS runs(run_number)
WHERE run_number > 1 OR kafka_timestamp < TIMESTAMPTZ '2026-03-11 00:00:00+00'
GROUP BY run_number, kafka_partition"""

JOIN_RUNNING_TOPIC = f"""
WITH clocked AS (
    SELECT msg_partition AS kafka_partition, msg_offset AS kafka_offset, msg_value,
        max(msg_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS reached,
        (reached >= TIMESTAMPTZ '2026-03-02')::INTEGER + (reached >= TIMESTAMPTZ '2026-03-11')::INTEGER AS instalment
    FROM txn_messages
), staged AS (
    SELECT *, max(kafka_offset) FILTER (WHERE instalment = 0) OVER (PARTITION BY kafka_partition) AS joined_after
    FROM clocked
)
SELECT instalment, kafka_partition, joined_after, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
    count(*) AS messages,
    count(*) FILTER (WHERE {" AND ".join(f"{key} IS NULL" for key in PAYLOAD_KEYS)}) AS empty_rows,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM staged JOIN {RAW_ROWS} USING (kafka_partition, kafka_offset)
WHERE instalment > 0 GROUP BY ALL"""

STREAM_LATE_ROUTING = f"""
SELECT kafka_partition, kafka_offset, kafka_timestamp, event_id, event_ts,
    CASE WHEN event_ts IS NULL THEN 'undated'
        WHEN event_ts > kafka_timestamp + INTERVAL 5 MINUTE THEN 'future'
        WHEN event_ts < kafka_timestamp - INTERVAL 1 HOUR THEN 'late'
        ELSE 'on_time' END AS lane
FROM {RAW_ROWS}"""

DEAD_LETTER_MESSAGES = f"""
SELECT msg_partition, msg_offset, msg_timestamp,
    CASE WHEN msg_value IS NULL THEN 'null_value'
        WHEN octet_length(msg_value) = 0 THEN 'empty_value'
        WHEN text IS NULL THEN 'not_utf8'
        WHEN NOT json_valid(text) THEN 'not_json'
        WHEN body IS NULL THEN 'not_object'
        WHEN NOT list_has_any(json_keys(body), {_KNOWN_KEYS}) THEN 'no_event_field' END AS problem,
    octet_length(msg_value) AS value_bytes
FROM {sql.PARSED_PAYLOADS} WHERE problem IS NOT NULL"""

BACKFILL_LANDED = f"""
SELECT {_RAW_COLUMNS}, 'landed' AS origin FROM {sql.DISTINCT_LANDED}
UNION ALL
SELECT {_RAW_COLUMNS}, 'backfill' FROM {RAW_ROWS} ANTI JOIN txn_landed USING (kafka_partition, kafka_offset)"""

COMPACT_LANDED = f"""
SELECT {sql.day("kafka_timestamp")} AS landed_day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    count(DISTINCT event_id) AS distinct_ids, {sql.total("amount")} AS total_amount
FROM (SELECT {_RAW_COLUMNS}, count(*) AS copies FROM txn_landed GROUP BY ALL) GROUP BY landed_day"""
