"""DuckDB reference SQL for the `ledger` queries, except the approximate quantiles."""

from ledgergate.plans import shared_sql as sql
from ledgergate.plans.shared_sql import CURRENT_ENTRIES, DISTINCT_HISTORY, FIRST_ENTRIES

_IS_CREDIT = "event_type IN ('deposit', 'reversal')"

EVENT_STATUS_HISTORY = f"""
WITH changes AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY event_id ORDER BY event_ts, entry_id) AS changed
    FROM {DISTINCT_HISTORY}
),
periods AS (
    SELECT event_id, period_number, status, min(event_ts) AS valid_from, count(*) AS entries
    FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY event_id ORDER BY event_ts, entry_id)::INT AS period_number
        FROM changes)
    GROUP BY ALL
)
SELECT event_id, period_number, status, lag(status) OVER in_order AS previous_status, valid_from,
    lead(valid_from) OVER in_order AS valid_to, entries
FROM periods WINDOW in_order AS (PARTITION BY event_id ORDER BY period_number)"""

STATUS_CHANGES = f"""
SELECT from_status, status AS to_status, count(*) AS changes,
    min(wait // 1000000) AS min_seconds, max(wait // 1000000) AS max_seconds,
    min(event_id) AS example_event_id,
    from_status || '>' || status IN ('PENDING>POSTED', 'PENDING>FAILED', 'POSTED>REVERSED') AS usual
FROM (
    SELECT *, lag(status) OVER in_order AS from_status,
        {sql.micros_between("lag(event_ts) OVER in_order", "event_ts")} AS wait
    FROM {DISTINCT_HISTORY} WINDOW in_order AS (PARTITION BY event_id ORDER BY event_ts, entry_id)
) WHERE from_status <> status GROUP BY from_status, status"""

DAILY_TOTALS = f"""
SELECT event_day, ['type_source', 'type', 'source', 'day'][grouping(kind, channel) + 1] AS grain,
    coalesce(kind, 'ALL') AS event_type, coalesce(channel, 'ALL') AS source, count(*) AS events,
    count(DISTINCT account_id) AS accounts, count(*) FILTER (WHERE status = 'FAILED') AS failed_events,
    {sql.total("amount", "status = 'POSTED'")} AS posted_amount
FROM (SELECT {sql.day("event_ts")} AS event_day, event_type AS kind, source AS channel, account_id, amount, status
    FROM {CURRENT_ENTRIES})
GROUP BY event_day, CUBE (kind, channel)"""

ACCOUNT_DAILY_BALANCES = f"""
SELECT account_id, event_day, credits, debits,
    (coalesce(opening_balance, 0) + sum(credits - debits) OVER (PARTITION BY account_id ORDER BY event_day))
        ::DECIMAL(20, 2) AS closing_balance
FROM (
    SELECT account_id, {sql.day("event_ts")} AS event_day, {sql.total("amount", _IS_CREDIT)} AS credits,
        {sql.total("amount", f"NOT {_IS_CREDIT}")} AS debits
    FROM {CURRENT_ENTRIES} WHERE status = 'POSTED' GROUP BY 1, 2
) LEFT JOIN bank_accounts USING (account_id)"""

STALE_PENDING = f"""
SELECT event_id, account_id, source, amount, pending_since,
    ({sql.micros_between("pending_since", "as_of")} // 86400000000)::INT AS days_pending
FROM {CURRENT_ENTRIES}
JOIN (SELECT event_id, min(event_ts) AS pending_since FROM txn_history WHERE status = 'PENDING' GROUP BY event_id)
    USING (event_id)
CROSS JOIN (SELECT max(loaded_at) AS as_of FROM txn_history)
WHERE status = 'PENDING' AND pending_since < as_of - INTERVAL 72 HOUR"""

# Process reversals in order for each account and amount, tracking the debits already matched.
MATCH_REVERSALS = f"""
WITH RECURSIVE events AS (SELECT * FROM {FIRST_ENTRIES} WHERE status <> 'FAILED'),
debits AS (SELECT * FROM events WHERE event_type IN ('withdrawal', 'transfer', 'purchase', 'fee charge')),
reversals AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, amount ORDER BY event_ts, entry_id) AS turn
    FROM events WHERE event_type = 'reversal'
),
turns AS (
    SELECT DISTINCT account_id, amount, 0::BIGINT AS turn, []::VARCHAR[] AS taken FROM reversals
    UNION ALL
    SELECT reversal.account_id, reversal.amount, reversal.turn, list_append(turns.taken, coalesce((
        SELECT arg_max(debit.event_id, (debit.event_ts, debit.entry_id)) FROM debits AS debit
        WHERE debit.account_id = reversal.account_id AND debit.amount = reversal.amount
            AND (debit.event_ts, debit.entry_id) < (reversal.event_ts, reversal.entry_id)
            AND debit.event_ts >= reversal.event_ts - INTERVAL 720 HOUR
            AND NOT list_contains(turns.taken, debit.event_id)), ''))
    FROM turns JOIN reversals AS reversal
        ON reversal.account_id = turns.account_id AND reversal.amount = turns.amount AND reversal.turn = turns.turn + 1
)
SELECT reversal.event_id AS reversal_event_id, reversal.account_id, reversal.amount, debit.event_id AS debit_event_id,
    {sql.micros_between("debit.event_ts", "reversal.event_ts")} // 1000000 AS gap_seconds
FROM reversals AS reversal JOIN turns USING (account_id, amount, turn)
LEFT JOIN debits AS debit ON debit.event_id = taken[-1]"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT a.event_id AS one, b.event_id AS other FROM txn_history AS a
    JOIN txn_history AS b ON lower(a.event_id) = lower(b.event_id) AND a.event_id <> b.event_id
    UNION
    SELECT a.event_id, b.event_id FROM txn_history AS a JOIN txn_history AS b USING (account_id, event_type, amount)
    WHERE abs({sql.micros_between("a.event_ts", "b.event_ts")}) <= 60000000 AND a.event_id <> b.event_id
),
reach AS (
    SELECT one AS event_id, one AS reached FROM links
    UNION
    SELECT event_id, other FROM reach JOIN links ON one = reached
)
SELECT event_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY event_id"""

ACCOUNT_VELOCITY = f"""
SELECT event_id, account_id, event_ts, count(*) OVER recent AS window_events,
    (sum(amount) OVER recent)::DECIMAL(20, 2) AS window_amount
FROM {FIRST_ENTRIES}
WINDOW recent AS (PARTITION BY account_id ORDER BY epoch_us(event_ts) RANGE 600000000 PRECEDING)
QUALIFY window_events >= 5"""

AMOUNT_OUTLIERS = f"""
WITH events AS {FIRST_ENTRIES},
medians AS (
    SELECT account_id, event_type, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM events GROUP BY ALL HAVING count(*) >= 10
),
spreads AS (
    SELECT account_id, event_type, median_amount,
        list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(10, 2) AS median_deviation
    FROM events JOIN medians USING (account_id, event_type) GROUP BY 1, 2, 3
)
SELECT event_id, account_id, event_type, amount, median_amount, median_deviation
FROM events JOIN spreads USING (account_id, event_type)
WHERE median_deviation > 0 AND amount - median_amount > 10 * median_deviation"""

AMOUNT_DRIFT = f"""
WITH binned AS (
    SELECT source, date_trunc('week', loaded_at AT TIME ZONE 'UTC')::DATE AS week_start,
        len(list_filter([10, 25, 50, 100, 250, 500, 1000, 5000], lambda edge: amount >= edge)) AS bin,
        dense_rank() OVER (ORDER BY week_start) <= 4 AS early
    FROM {DISTINCT_HISTORY}
),
cells AS (
    SELECT source, week_start, number,
        count(*) FILTER (WHERE week_start = week) AS entries, count(*) FILTER (WHERE early) AS baseline_entries,
        (count(*) FILTER (WHERE week_start = week AND bin = number) + 1) / (entries + 9) AS share,
        (count(*) FILTER (WHERE early AND bin = number) + 1) / (baseline_entries + 9) AS baseline_share
    FROM (SELECT DISTINCT source, week_start FROM binned WHERE NOT early)
    JOIN (SELECT source, week_start AS week, bin, early FROM binned) USING (source)
    CROSS JOIN range(9) AS bins(number) GROUP BY 1, 2, 3
)
SELECT source, week_start, entries, baseline_entries,
    sum((share - baseline_share) * ln(share / baseline_share)) AS drift
FROM cells GROUP BY ALL"""

AMOUNT_LIMITS = f"""
WITH RECURSIVE passes AS (
    SELECT event_type, source, count(*) AS entries, 0 AS rounds, list(amount) AS kept
    FROM {DISTINCT_HISTORY} WHERE amount > 0 GROUP BY event_type, source
    UNION ALL
    SELECT event_type, source, entries, rounds + 1, remaining FROM (
        SELECT *, list_filter(kept, lambda amount: abs(ln(amount) - mean) <= 3 * spread + 1e-9) AS remaining
        FROM (SELECT *, list_avg(logs) AS mean, list_stddev_pop(logs) AS spread
            FROM (SELECT *, list_transform(kept, lambda amount: ln(amount)) AS logs FROM passes))
    ) WHERE len(remaining) < len(kept)
)
SELECT event_type, source, entries, len(kept) AS kept_entries, rounds,
    list_min(kept) AS lower_limit, list_max(kept) AS upper_limit
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY event_type, source)"""
