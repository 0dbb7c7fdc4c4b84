"""DuckDB SQL reference implementations of the queries in `topic`, excluding approximate ones."""

from ledgergate.model import EVENT_FIELDS, PAYLOAD_KEYS, SOURCES
from ledgergate.plans import shared_sql as sql
from ledgergate.plans.shared_sql import DISTINCT_LANDED, TEXT_MESSAGES

_NORMALIZED_SOURCE = "lower(trim(source, ' '))"

DECODE_LOSS_AUDIT = f"""
SELECT typed.outcome AS typed_outcome, texts.outcome AS text_outcome, count(*) AS messages,
    count(*) FILTER (WHERE coalesce(typed.amount::VARCHAR, typed.amount_text) IS NULL
        AND coalesce(texts.amount::VARCHAR, texts.amount_text) IS NOT NULL) AS nulled_amounts,
    count(*) FILTER (WHERE typed.event_ts IS NULL AND texts.event_ts IS NOT NULL) AS nulled_times
FROM {sql.VALIDATED_RAW_ROWS} AS typed
JOIN {sql.VALIDATED_TEXT_MESSAGES} AS texts ON kafka_partition = msg_partition AND kafka_offset = msg_offset
GROUP BY 1, 2"""

_STRICT_CHECKS = ", ".join(
    f"{sql.conforms(field)} AS strict_{field}" for field in EVENT_FIELDS
)
CONTRACT_GATE_DISAGREEMENT = (
    f"WITH objects AS {sql.clean_table(f'(SELECT *, {_STRICT_CHECKS} FROM {TEXT_MESSAGES} WHERE is_object)')}"
) + " UNION ALL ".join(
    f"""
SELECT '{field}' AS field_name, count(*) FILTER (WHERE strict AND lenient) AS both_accept,
    count(*) FILTER (WHERE strict AND NOT lenient) AS contract_only,
    count(*) FILTER (WHERE NOT strict AND lenient) AS gate_only,
    count(*) FILTER (WHERE NOT strict AND NOT lenient) AS both_refuse
FROM (SELECT strict_{field} AS strict, {sql.is_valid_field(field)} AS lenient FROM objects)"""
    for field in EVENT_FIELDS
)

SCHEMA_DRIFT = f"""
SELECT CASE WHEN json_type(body, 'schema_version') = 'VARCHAR' THEN body ->> 'schema_version'
        ELSE '(none)' END AS declared_version,
    member.key AS key_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN {sql.NUMBER_TYPES} THEN 'number'
        ELSE lower(member.type) END AS json_type,
    count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
    member.key IN ({sql.quote_literals(PAYLOAD_KEYS)}) AS known
FROM {sql.PARSED_PAYLOADS}, json_each(body) AS member GROUP BY 1, 2, 3"""

PARTITION_SKEW = """
WITH top AS (
    SELECT msg_partition, decode(msg_key) AS top_key, count(*) AS top_key_messages
    FROM txn_messages WHERE msg_key IS NOT NULL GROUP BY msg_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY count(*) DESC, msg_key) = 1
)
SELECT msg_partition, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) / avg(count(*)) OVER () AS load_ratio, count(*) - count(msg_key) AS null_keys,
    count(DISTINCT msg_key) AS distinct_keys, max(top_key) AS top_key,
    coalesce(max(top_key_messages), 0) AS top_key_messages
FROM txn_messages LEFT JOIN top USING (msg_partition) GROUP BY msg_partition"""

KEY_ROUTING_AUDIT = f"""
WITH homes AS (
    SELECT msg_key, msg_partition AS home_partition FROM txn_messages GROUP BY msg_key, msg_partition
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY count(*) DESC, msg_partition) = 1
)
SELECT msg_partition, msg_offset,
    CASE WHEN msg_key IS NULL AND account IS NOT NULL THEN 'no_key'
        WHEN msg_key <> encode(account) THEN 'wrong_key'
        WHEN msg_partition <> home_partition THEN 'stray_partition' END AS problem,
    home_partition
FROM (SELECT *, nullif(trim(account_id, ' '), '') AS account FROM {TEXT_MESSAGES})
LEFT JOIN homes USING (msg_key) WHERE problem IS NOT NULL"""

PRODUCER_RETRIES = f"""
SELECT {sql.day("first_sent")} AS sent_day, count(*) AS originals,
    count(*) FILTER (WHERE copies > 1) AS retried, sum(copies - 1)::BIGINT AS retries,
    max(copies) AS most_copies,
    max({sql.micros_between("first_sent", "last_sent")} // 1000000) AS longest_seconds
FROM (
    SELECT count(*) AS copies, min(msg_timestamp) AS first_sent, max(msg_timestamp) AS last_sent
    FROM txn_messages WHERE octet_length(msg_value) > 0 GROUP BY msg_key, msg_value
) GROUP BY sent_day"""

OFFSET_GAPS = f"""
SELECT kafka_partition, lag(kafka_offset) OVER in_order + 1 AS first_missing, kafka_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_offsets,
    lag(kafka_timestamp) OVER in_order AS time_before, kafka_timestamp AS time_after
FROM {DISTINCT_LANDED} WINDOW in_order AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_offsets > 0"""

INGEST_LAG = f"""
SELECT source, landed_day, len(lags) AS messages, len(list_filter(lags, lambda lag: lag < 0)) AS negative_lags,
    lags[(50 * messages + 99) // 100] AS p50_us, lags[(95 * messages + 99) // 100] AS p95_us,
    lags[(99 * messages + 99) // 100] AS p99_us, lags[-1] AS max_us
FROM (
    SELECT CASE WHEN {_NORMALIZED_SOURCE} IN ({sql.quote_literals(SOURCES)}) THEN {_NORMALIZED_SOURCE} ELSE 'other' END AS source,
        {sql.day("kafka_timestamp")} AS landed_day,
        list_sort(list({sql.micros_between("event_ts", "kafka_timestamp")})) AS lags
    FROM {DISTINCT_LANDED} WHERE event_ts IS NOT NULL GROUP BY 1, 2
)"""

OUT_OF_ORDER_EVENTS = f"""
SELECT kafka_partition, kafka_offset, account_id, event_ts,
    max(event_ts) OVER (PARTITION BY account_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
    {sql.micros_between("event_ts", "newest_before")} AS behind_us
FROM {DISTINCT_LANDED} WHERE account_id IS NOT NULL AND event_ts <= kafka_timestamp QUALIFY behind_us > 0"""

SOURCE_SILENCES = f"""
SELECT source, lag(event_ts) OVER (PARTITION BY source ORDER BY event_ts) AS silent_from, event_ts AS silent_until,
    {sql.micros_between("silent_from", "event_ts")} // 1000000 AS silent_seconds
FROM (
    SELECT DISTINCT {_NORMALIZED_SOURCE} AS source, event_ts FROM txn_landed
    WHERE event_ts BETWEEN kafka_timestamp - INTERVAL 24 HOUR AND kafka_timestamp + INTERVAL 24 HOUR
) WHERE source IN ({sql.quote_literals(SOURCES)}) QUALIFY event_ts > silent_from + INTERVAL 1 HOUR"""
