"""DuckDB SQL reference queries for the results of `streams` once all input is processed."""

from ledgergate.plans import shared_sql as sql

STREAM_QUALITY_GATE = f"""
SELECT msg_partition, msg_offset, event_id, amount, reason_code, reason_detail
FROM {sql.judged(sql.TEXT_MESSAGES, "msg_timestamp, msg_partition, msg_offset")}"""

STREAM_GATE_HANDOVER = f"""
SELECT event_id, bool_or(outcome IS NULL) AS was_known,
    CASE WHEN was_known THEN 0 ELSE count(*) FILTER (WHERE outcome = 'VALID') END AS accepted,
    count(*) FILTER (WHERE outcome IN ('VALID', 'DUPLICATE_EVENT_ID')) - accepted AS duplicates
FROM (
    SELECT event_id, outcome FROM {sql.judged(sql.TEXT_MESSAGES, "msg_timestamp, msg_partition, msg_offset")}
    WHERE {sql.is_valid_field("event_id")}
    UNION ALL SELECT event_id, NULL FROM txn_history
) GROUP BY event_id"""

STREAM_DROP_RETRIES = f"""
SELECT DISTINCT {sql.FIELD_COLUMNS} FROM txn_landed WHERE event_id IS NOT NULL AND event_ts IS NOT NULL"""

STREAM_WINDOW_TOTALS = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, event_type, status, count(*) AS entries,
    {sql.total("amount")} AS total_amount, max(amount) AS max_amount
FROM {sql.DISTINCT_HISTORY} GROUP BY ALL"""

STREAM_REJECT_ALERTS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, msg_timestamp) - to_minutes(15 * step) AS window_start,
    count(*) AS messages, count(fault) AS faulty, faulty / messages AS fault_rate,
    messages >= 10 AND 10 * faulty > 3 * messages AS alert
FROM {sql.validate_fields(sql.TEXT_MESSAGES)}, range(4) AS steps(step) GROUP BY window_start"""

STREAM_ACCOUNT_STATE = f"""
SELECT account_id, count(*) AS events, max(event_ts) AS last_event_ts,
    {sql.total("CASE WHEN event_type IN ('deposit', 'reversal') THEN amount ELSE -amount END", "status = 'POSTED'")}
        AS posted_net,
    count(*) FILTER (WHERE status = 'PENDING') AS pending_events,
    {sql.total("amount", "status = 'PENDING'")} AS pending_amount
FROM {sql.CURRENT_ENTRIES} GROUP BY account_id"""

STREAM_ACCOUNT_SESSIONS = f"""
WITH gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY account_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM {sql.DISTINCT_LANDED} WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY account_id ORDER BY event_ts) AS session FROM gaps
)
SELECT account_id, min(event_ts) AS session_start, max(event_ts) AS session_last, count(*) AS messages,
    {sql.total("amount")} AS total_amount
FROM numbered GROUP BY account_id, session"""

STREAM_SETTLEMENT_TIMES = f"""
WITH pending AS (
    SELECT event_id, min(event_ts) AS pending_ts FROM txn_landed
    WHERE status = 'PENDING' AND event_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY event_id
)
SELECT pending.event_id, pending_ts, event_ts AS settled_ts, status AS settled_status,
    {sql.micros_between("pending_ts", "event_ts")} // 1000000 AS wait_seconds
FROM pending LEFT JOIN (SELECT * FROM txn_landed WHERE status IN ('POSTED', 'FAILED')) AS settling
    ON settling.event_id = pending.event_id AND event_ts BETWEEN pending_ts AND pending_ts + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY pending.event_id ORDER BY event_ts, status = 'POSTED') = 1"""
