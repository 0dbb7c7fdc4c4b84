"""DuckDB reference SQL for the queries in `gating`."""

from ledgergate.model import EVENT_FIELDS
from ledgergate.plans import shared_sql as sql
from ledgergate.plans.shared_sql import FEED_ORDER, VALIDATED_FEED, FIELD_COLUMNS

_VERDICT_COLUMNS = """event_id, event_type, event_ts, source, account_id, amount, amount_text, status,
    reason_code, reason_detail"""
_OUTPUT_NAME = "CASE WHEN reason_code IS NULL THEN 'valid' ELSE 'rejected' END"

QUALITY_GATE = f"SELECT row_id, {_VERDICT_COLUMNS} FROM {VALIDATED_FEED}"

WRITE_SPLIT_OUTPUTS = f"""
SELECT row_id, {_OUTPUT_NAME} AS output_name, batch_id, received_at, schema_version, memo
FROM {VALIDATED_FEED}"""

QUALITY_GATE_LANDED = f"""
SELECT kafka_partition, kafka_offset, {_VERDICT_COLUMNS}
FROM {sql.judged("txn_landed", sql.LANDED_ORDER, typed_time=True)}"""

GATE_MESSAGES_TEXT = f"""
SELECT msg_partition, msg_offset, event_id, account_id, amount, reason_code, reason_detail
FROM {sql.VALIDATED_TEXT_MESSAGES}"""

INGEST_THEN_GATE = f"""
SELECT kafka_partition, kafka_offset, event_id, account_id, event_ts, amount, reason_code, reason_detail
FROM {sql.VALIDATED_RAW_ROWS}"""

WRITE_GATE_OUTPUTS = f"""
WITH once AS (
    SELECT output_name, count(row_id) AS row_count, count(row_id) - count(memo) AS null_memos,
        coalesce(sum(length(memo)), 0) AS memo_chars, {sql.total("amount")} AS amount
    FROM (VALUES ('valid'), ('rejected')) AS outputs(output_name)
    LEFT JOIN {VALIDATED_FEED} ON output_name = {_OUTPUT_NAME}
    GROUP BY output_name
)
SELECT write_number, output_name, row_count * times AS row_count, row_count AS distinct_rows,
    null_memos * times AS null_memos, (memo_chars * times)::BIGINT AS memo_chars,
    CASE WHEN output_name = 'valid' THEN amount * times END::DECIMAL(20, 2) AS total_amount
FROM once, (VALUES (1, 1), (2, 2), (3, 1), (4, 1), (5, 1), (6, 1)) AS writes(write_number, times)"""

INCREMENTAL_GATE = f"""
SELECT row_id, event_id,
    coalesce(reason_code, CASE WHEN known_entry_id IS NOT NULL THEN 'DUPLICATE_EVENT_ID' END) AS reason_code,
    known_entry_id
FROM {VALIDATED_FEED}
LEFT JOIN (SELECT event_id, min(entry_id) AS known_entry_id FROM txn_history GROUP BY event_id) USING (event_id)"""

UPSERT_CURRENT_EVENTS = f"""
WITH target AS {sql.CURRENT_ENTRIES},
changes AS (
    SELECT * FROM (
        SELECT * REPLACE ({sql.parse_timestamp("event_ts", "received_at")} AS event_ts, try_cast(amount AS DECIMAL(10, 2)) AS amount)
        FROM {sql.validate_fields("txn_feed")} WHERE fault IS NULL
    ) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ts DESC, row_id DESC) = 1
),
actions AS (
    SELECT event_id, CASE WHEN target.entry_id IS NULL THEN 'inserted'
        WHEN changes.event_ts > target.event_ts THEN 'updated' ELSE 'kept' END AS merge_action
    FROM target FULL JOIN changes USING (event_id)
)
SELECT {FIELD_COLUMNS}, merge_action FROM target JOIN actions USING (event_id) WHERE merge_action = 'kept'
UNION ALL
SELECT {FIELD_COLUMNS}, merge_action FROM changes JOIN actions USING (event_id) WHERE merge_action <> 'kept'"""

GATE_BATCHES_RESTARTABLE = f"""
SELECT batch_id, count(*) - count(reason_code) AS valid_rows, count(reason_code) AS rejected_rows,
    count(*) FILTER (WHERE reason_code = 'DUPLICATE_EVENT_ID') AS duplicate_rows,
    {sql.total("amount")} AS valid_amount
FROM {sql.judged("txn_feed", FEED_ORDER, group="batch_id, event_id")} GROUP BY batch_id"""

HOLD_BAD_BATCHES = f"""
WITH judged AS {VALIDATED_FEED},
top AS (
    SELECT batch_id, reason_code AS top_reason FROM judged WHERE reason_code IS NOT NULL
    GROUP BY batch_id, reason_code
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, reason_code) = 1
)
SELECT batch_id, count(*) AS input_rows, count(reason_code) AS rejected_rows, top_reason,
    4 * rejected_rows > input_rows AS held,
    CASE WHEN held THEN 0 ELSE input_rows - rejected_rows END AS published_rows
FROM judged LEFT JOIN top USING (batch_id) GROUP BY batch_id, top_reason"""

_CORRECTED_COLUMNS = ", ".join(
    f"""CASE WHEN bool_or(field_name = '{field}') THEN max(new_value) FILTER (WHERE field_name = '{field}')
        ELSE max(txn_feed.{field}) END AS {field}"""
    for field in EVENT_FIELDS
)
REPLAY_CORRECTIONS = f"""
WITH original AS {VALIDATED_FEED},
fixes AS (
    SELECT * FROM txn_corrections WHERE field_name IN ({sql.quote_literals(EVENT_FIELDS)})
    QUALIFY row_number() OVER (
        PARTITION BY row_id, field_name ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
),
corrected AS (
    SELECT row_id, count(*)::INT AS fields_corrected, max(original.reason_code) AS old_reason, {_CORRECTED_COLUMNS}
    FROM txn_feed JOIN fixes USING (row_id) JOIN original USING (row_id)
    WHERE original.reason_code IS NOT NULL GROUP BY row_id
)
SELECT row_id, fields_corrected, old_reason,
    coalesce(reason_code, CASE WHEN taken THEN 'DUPLICATE_EVENT_ID' END) AS new_reason,
    event_id, CASE WHEN new_reason IS NULL THEN amount END AS amount
FROM {sql.judged("corrected", FEED_ORDER)}
LEFT JOIN (SELECT event_id, true AS taken FROM original WHERE reason_code IS NULL) USING (event_id)"""

WITHDRAW_DELIVERIES = f"""
WITH before AS {VALIDATED_FEED},
held AS (SELECT batch_id FROM before GROUP BY batch_id HAVING 4 * count(reason_code) > count(*)),
remaining AS (SELECT * FROM txn_feed ANTI JOIN held USING (batch_id)),
after AS {sql.judged("remaining", FEED_ORDER)}
SELECT row_id, before.batch_id, before.event_id, before.outcome AS old_outcome,
    coalesce(after.outcome, 'WITHDRAWN') AS new_outcome,
    (coalesce(after.amount, 0) - coalesce(before.amount, 0))::DECIMAL(10, 2) AS amount_change
FROM before LEFT JOIN after USING (row_id)
WHERE before.outcome IS DISTINCT FROM after.outcome"""

REINSTATE_DELIVERIES = f"""
WITH shares AS (
    SELECT batch_id, count(reason_code) AS rejected, count(*) AS delivered FROM {VALIDATED_FEED} GROUP BY batch_id
),
spared AS (SELECT txn_feed.* FROM txn_feed JOIN shares USING (batch_id) WHERE 6 * rejected <= delivered),
tolerated AS (SELECT txn_feed.* FROM txn_feed JOIN shares USING (batch_id) WHERE 4 * rejected <= delivered),
before AS {sql.judged("spared", FEED_ORDER)},
after AS {sql.judged("tolerated", FEED_ORDER)}
SELECT row_id, after.batch_id, after.event_id, coalesce(before.outcome, 'WITHDRAWN') AS old_outcome,
    after.outcome AS new_outcome,
    (coalesce(after.amount, 0) - coalesce(before.amount, 0))::DECIMAL(10, 2) AS amount_change
FROM after LEFT JOIN before USING (row_id)
WHERE before.outcome IS DISTINCT FROM after.outcome"""


def _is_due_for_erasure(column: str) -> str:
    return f"coalesce(upper(trim({column}, ' ')) IN (SELECT name FROM due), false)"


ERASE_CLOSED_ACCOUNTS = f"""
WITH due AS (
    SELECT upper(trim(account_id, ' ')) AS name FROM bank_accounts
    WHERE closed_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' AND name <> ''
), records AS (
    SELECT 'txn_landed' AS table_name, kafka_partition || ':' || kafka_offset AS record_key,
        {_is_due_for_erasure("account_id")} AS erased FROM txn_landed
    UNION ALL SELECT 'txn_feed', row_id::VARCHAR, {_is_due_for_erasure("account_id")} FROM txn_feed
    UNION ALL SELECT 'txn_history', entry_id::VARCHAR, {_is_due_for_erasure("account_id")} FROM txn_history
    UNION ALL SELECT 'txn_corrections', correction_id::VARCHAR, {_is_due_for_erasure("new_value")}
        OR row_id IN (SELECT row_id FROM txn_feed WHERE {_is_due_for_erasure("account_id")}) FROM txn_corrections
)
SELECT table_name, record_key, count(*) AS copies, any_value(rows_left) AS rows_left
FROM (SELECT *, count(*) FILTER (WHERE NOT erased) OVER (PARTITION BY table_name) AS rows_left FROM records)
WHERE erased GROUP BY table_name, record_key"""
