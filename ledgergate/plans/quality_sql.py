"""DuckDB reference SQL for the `quality` queries, except the random sample and the Bloom filter check."""

from ledgergate.model import (
    EVENT_FIELDS,
    REASON_CODES,
    SOURCES,
    STATUSES,
    ALLOWED_VALUES,
)
from ledgergate.plans import shared_sql as sql
from ledgergate.plans.shared_sql import CLEANED_FEED, FEED_ORDER, VALIDATED_FEED

_FEED_WITH_VALID_UUID = f"(SELECT * FROM {CLEANED_FEED} WHERE regexp_full_match(event_id, '{sql.UUID_PATTERN}'))"
_NON_ID_FIELDS = [field for field in EVENT_FIELDS if field != "event_id"]

GATE_OUTCOME_SUMMARY = f"""
SELECT outcome, count(row_id) AS row_count,
    count(row_id) / greatest((SELECT count(*) FROM txn_feed), 1) AS row_share,
    count(DISTINCT nullif(account_id, '')) AS accounts,
    CASE WHEN outcome = 'VALID' THEN {sql.total("amount")} END AS total_amount
FROM (SELECT unnest(['VALID', {sql.quote_literals(REASON_CODES)}]) AS outcome)
LEFT JOIN {VALIDATED_FEED} USING (outcome) GROUP BY outcome"""

REJECT_RATE_SPIKES = f"""
WITH days AS (
    SELECT CASE WHEN source IN ({sql.quote_literals(SOURCES)}) THEN source ELSE 'other' END AS source,
        {sql.day("received_at")} AS received_day, count(*) AS input_rows, count(reason_code) AS rejected_rows
    FROM {VALIDATED_FEED} GROUP BY 1, 2
)
SELECT today.*, today.rejected_rows / today.input_rows AS reject_rate,
    sum(past.rejected_rows) / sum(past.input_rows) AS baseline_rate,
    coalesce(today.input_rows >= 20
        AND 2 * today.rejected_rows * sum(past.input_rows) > 3 * sum(past.rejected_rows) * today.input_rows,
        false) AS spike
FROM days AS today LEFT JOIN days AS past
    ON past.source = today.source AND today.received_day - past.received_day BETWEEN 1 AND 7
GROUP BY today.source, today.received_day, today.input_rows, today.rejected_rows"""

TOP_REJECTED_VALUES = f"""
SELECT reason_code,
    row_number() OVER (PARTITION BY reason_code ORDER BY count(*) DESC, reason_detail)::INT AS place,
    reason_detail, count(*) AS row_count, count(DISTINCT batch_id) AS batches, min(row_id) AS example_row_id,
    count(*) / sum(count(*)) OVER (PARTITION BY reason_code) AS reason_share
FROM {VALIDATED_FEED} WHERE reason_code IS NOT NULL
GROUP BY reason_code, reason_detail QUALIFY place <= 10"""

_VALIDATED_WITH_PROPOSED_RULES = sql.judged(
    "txn_feed",
    f"{sql.parse_timestamp('event_ts', 'received_at')}, row_id",
    group="fault IS NULL, lower(event_id)",
    statuses=(*STATUSES, "CANCELLED"),
    whole_digits=10,
)
RULE_CHANGE_IMPACT = f"""
SELECT earlier.outcome AS old_outcome, later.outcome AS new_outcome, count(*) AS row_count,
    min(row_id) AS example_row_id
FROM {VALIDATED_FEED} AS earlier JOIN {_VALIDATED_WITH_PROPOSED_RULES} AS later USING (row_id) GROUP BY 1, 2"""

CHECK_ALL_RULES = f"""
SELECT row_id, {sql.matching_names({field: sql.missing(field) for field in EVENT_FIELDS})} AS missing_fields,
    {sql.matching_names({field: f"NOT {sql.missing(field)} AND NOT {sql.is_valid_field(field)}" for field in EVENT_FIELDS})}
        AS invalid_fields,
    missing_fields = [] AND invalid_fields = [] AS passes
FROM {CLEANED_FEED}"""

RULE_OVERLAP = f"""
WITH faults AS (SELECT missing_fields || invalid_fields AS faulty FROM ({CHECK_ALL_RULES}) WHERE NOT passes),
fields AS (SELECT unnest([{sql.quote_literals(EVENT_FIELDS)}]) AS name)
SELECT a.name AS field_a, b.name AS field_b,
    count(*) FILTER (WHERE list_has_all(faulty, [a.name, b.name])) AS both_rows,
    count(*) FILTER (WHERE list_sort(faulty) = list_sort(list_distinct([a.name, b.name]))) AS only_rows,
    both_rows / nullif(count(*) FILTER (WHERE list_contains(faulty, a.name)), 0) AS share_of_a
FROM fields AS a CROSS JOIN fields AS b LEFT JOIN faults ON true GROUP BY 1, 2"""

FIELD_PROFILE = f"WITH clean AS {CLEANED_FEED}" + " UNION ALL ".join(f"""
SELECT '{field}' AS field_name, count(*) - count(raw.{field}) AS null_rows,
    count(*) FILTER (WHERE trim(raw.{field}, ' ') = '') AS blank_rows,
    count(DISTINCT raw.{field}) AS distinct_raw, max(length(raw.{field}))::INT AS max_length,
    count(*) FILTER (WHERE raw.{field} <> clean.{field}) AS changed_rows,
    count(DISTINCT clean.{field}) AS distinct_cleaned,
    (SELECT {field} FROM clean WHERE {field} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
    (SELECT coalesce(max(n), 0) FROM (SELECT count({field}) AS n FROM clean GROUP BY {field})) AS top_rows
FROM txn_feed AS raw JOIN clean USING (row_id)""" for field in EVENT_FIELDS)

_UNKNOWN_VALUES = " UNION ALL ".join(
    f"""SELECT '{field}' AS field_name, {field} AS bad_value, count(*) AS row_count, [{sql.quote_literals(allowed)}] AS words
    FROM {CLEANED_FEED} WHERE {field} NOT IN ('', {sql.quote_literals(allowed)}) GROUP BY {field}"""
    for field, allowed in ALLOWED_VALUES.items()
)
# DuckDB computes Levenshtein distance in bytes. All allowed values are ASCII, so each non-ASCII
# character can be replaced with a single-byte placeholder that appears in no allowed value.
SUGGEST_VOCABULARY_FIXES = rf"""
SELECT field_name, bad_value, row_count, CASE WHEN edits <= 2 THEN word END AS suggestion,
    CASE WHEN edits <= 2 THEN edits END::INT AS distance
FROM (
    SELECT *, levenshtein(regexp_replace(bad_value, '[^\x00-\x7f]', '?', 'g'), word) AS edits
    FROM (SELECT *, unnest(words) AS word FROM ({_UNKNOWN_VALUES}))
) QUALIFY row_number() OVER (PARTITION BY field_name, bad_value ORDER BY edits, word) = 1"""

RANK_DUPLICATES = f"""
SELECT row_id, event_id, count(*) OVER (PARTITION BY event_id) AS copies,
    row_number() OVER by_text AS copy_number, first(row_id) OVER by_text AS first_row_id,
    first(row_id) OVER (PARTITION BY event_id ORDER BY {sql.parse_timestamp("event_ts", "received_at")} NULLS LAST, row_id) AS earliest_row_id
FROM {_FEED_WITH_VALID_UUID} WINDOW by_text AS (PARTITION BY event_id ORDER BY {FEED_ORDER}) QUALIFY copies > 1"""

DUPLICATE_CONFLICTS = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
    count(DISTINCT [{", ".join(_NON_ID_FIELDS)}]) AS versions,
    {sql.matching_names({field: f"count(DISTINCT [{field}]) > 1" for field in _NON_ID_FIELDS})} AS differing_fields
FROM {_FEED_WITH_VALID_UUID} GROUP BY event_id HAVING copies > 1"""

SHADOWED_EVENTS = f"""
WITH judged AS {VALIDATED_FEED},
rescues AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS good_copies FROM judged
    WHERE reason_code = 'DUPLICATE_EVENT_ID'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY copy_number) = 1
)
SELECT event_id, blocker.row_id AS blocking_row_id, blocker.reason_code AS blocking_reason, good_copies,
    rescues.row_id AS rescue_row_id, rescues.account_id, rescues.amount_text::DECIMAL(10, 2) AS amount
FROM rescues JOIN judged AS blocker USING (event_id)
WHERE blocker.copy_number = 1 AND blocker.reason_code IS NOT NULL"""

RESENT_BATCHES = f"""
SELECT batch_id, row_count, min(batch_id) OVER (PARTITION BY content) AS original_batch_id,
    original_batch_id <> batch_id AS resent
FROM (SELECT batch_id, count(*) AS row_count, list_sort(list([{sql.FIELD_COLUMNS}])) AS content
    FROM txn_feed GROUP BY batch_id)"""

ACCOUNT_REFERENCE_CHECK = f"""
SELECT row_id, account_id, event_time, amount,
    CASE WHEN accounts.account_id IS NULL THEN 'unknown_account'
        WHEN event_time < opened_at THEN 'before_opening'
        WHEN event_time > closed_at THEN 'after_closing' END AS problem
FROM (SELECT *, {sql.parse_timestamp("event_ts", "received_at")} AS event_time FROM {VALIDATED_FEED} WHERE reason_code IS NULL)
LEFT JOIN bank_accounts AS accounts USING (account_id) WHERE problem IS NOT NULL"""

_FIELD_MISMATCHES = {
    field: f"feed.{field} <> stream.{field}"
    for field in ("event_type", "source", "account_id", "amount", "status")
}
EXPLAIN_KNOWN_IDS = f"""
WITH incoming AS (
    SELECT row_id, event_id, {sql.parse_timestamp("event_ts", "received_at")} AS event_time, status,
        try_cast(amount AS DECIMAL(10, 2)) AS amount
    FROM {sql.validate_fields("txn_feed")} WHERE fault IS NULL
),
known AS (SELECT event_id, max(event_ts) AS last_accepted_ts FROM txn_history GROUP BY event_id)
SELECT row_id, incoming.event_id, event_time, incoming.status,
    entry.entry_id AS accepted_entry_id, entry.status AS accepted_status,
    CASE WHEN event_time < last_accepted_ts THEN 'stale'
        WHEN incoming.amount <> entry.amount THEN 'other_amount'
        WHEN incoming.status <> entry.status THEN 'new_status' ELSE 'repeat' END AS relation
FROM incoming JOIN known USING (event_id)
LEFT JOIN txn_history AS entry
    ON entry.event_id = incoming.event_id AND entry.event_ts <= event_time
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY entry.event_ts DESC, entry_id DESC) = 1"""

RECONCILE_FEED_STREAM = f"""
SELECT event_id,
    CASE WHEN stream.amount IS NULL THEN 'feed_only' WHEN feed.amount IS NULL THEN 'stream_only'
        WHEN {" OR ".join(_FIELD_MISMATCHES.values())} THEN 'different' ELSE 'equal' END AS match_state,
    {sql.matching_names(_FIELD_MISMATCHES)} AS differing_fields, feed.amount AS feed_amount, stream.amount AS stream_amount
FROM (SELECT * FROM {VALIDATED_FEED} WHERE reason_code IS NULL) AS feed
FULL JOIN (SELECT * FROM {sql.VALIDATED_TEXT_MESSAGES} WHERE reason_code IS NULL) AS stream USING (event_id)"""
