"""Reference DuckDB SQL for the analysis queries, used by the tests to validate the Spark results."""

from tiepoint.audit.sql import IS_OPEN
from tiepoint.ledger.sql import (
    GRAIN,
    PAYABLE_ENTRIES,
    PAYABLE_TIEOUT,
    RECORDS,
    SIGNED_AMOUNT,
    SIGNED_EVENTS,
    STAGED_EVENTS,
    STAGED_JOURNAL,
    STAGED_MERCHANTS,
)

EXCEPTION_SUPPORT_RECORDS = f"""
SELECT side, record_id, tieout_key, t.posting_date, t.legal_entity, t.currency, reconciliation_status, amount,
    source_record_fingerprint
FROM ({RECORDS}) r JOIN ({PAYABLE_TIEOUT}) t ON r.posting_date IS NOT DISTINCT FROM t.posting_date
    AND r.legal_entity IS NOT DISTINCT FROM t.legal_entity AND r.currency IS NOT DISTINCT FROM t.currency
WHERE needs_investigation AND if(side = 'GL', gl_entry_count, settlement_event_count) > 0"""

VARIANCE_BY_MERCHANT = f"""
SELECT {GRAIN}, merchant_id, ifnull(sum(amount) FILTER (side = 'SETTLEMENT'), 0) AS settlement_net,
    ifnull(sum(amount) FILTER (side = 'GL'), 0) AS gl_net, settlement_net - gl_net AS variance
FROM ({RECORDS}) SEMI JOIN (FROM ({PAYABLE_TIEOUT}) WHERE needs_investigation) USING ({GRAIN})
GROUP BY {GRAIN}, merchant_id HAVING variance != 0"""

OPEN_EXCEPTION_AGING = f"""
SELECT legal_entity, currency, investigation_priority, count(*) AS open_count,
    sum(absolute_variance) AS open_variance, count(*) FILTER (posting_date < '2025-04-15') AS beyond_window_count,
    (DATE '2025-05-01' - min(posting_date))::INT AS oldest_age_days
FROM ({PAYABLE_TIEOUT}) t WHERE {IS_OPEN} GROUP BY ALL"""

# Greedy matching: iterate over the candidate pairs per entity and currency, tracking the dates already matched.
TIMING_DIFFERENCE_PAIRS = f"""
WITH RECURSIVE unbalanced AS (FROM ({PAYABLE_TIEOUT}) WHERE variance != 0), candidates AS (
    SELECT legal_entity, currency, a.posting_date AS first_date, b.posting_date AS second_date,
        (second_date - first_date)::INT AS gap_days, a.variance,
        row_number() OVER (PARTITION BY legal_entity, currency ORDER BY gap_days, first_date) AS turn
    FROM unbalanced a JOIN unbalanced b USING (legal_entity, currency)
    WHERE a.variance = -b.variance AND b.posting_date - a.posting_date BETWEEN 1 AND 16
), walk AS (
    SELECT DISTINCT legal_entity, currency, 0::BIGINT AS turn, false AS accepted, []::DATE[] AS taken FROM candidates
    UNION ALL
    SELECT legal_entity, currency, c.turn, NOT list_has_any(taken, [first_date, second_date]) AS is_free,
        if(is_free, taken || [first_date, second_date], taken)
    FROM walk w JOIN candidates c USING (legal_entity, currency) WHERE c.turn = w.turn + 1
)
SELECT candidates.* EXCLUDE (turn) FROM candidates JOIN walk USING (legal_entity, currency, turn) WHERE accepted"""

DUPLICATE_POSTINGS = f"""
SELECT je_id, first_value(je_id) OVER (same ORDER BY created_at, je_id) AS original_je_id, {GRAIN}, gl_net_amount,
    count(*) OVER same AS group_size
FROM ({PAYABLE_ENTRIES}) WHERE memo IS NOT NULL AND gl_net_amount != 0
WINDOW same AS (PARTITION BY {GRAIN}, gl_net_amount, memo) QUALIFY je_id != original_je_id"""

# Traverse one link at a time until the chain ends or a cycle is detected.
JOURNAL_CORRECTION_CHAINS = f"""
WITH RECURSIVE lines AS (
    SELECT je_id, nullif(regexp_extract(memo, 'corrects ([A-Za-z0-9_]+)', 1), '') AS corrects_je_id
    FROM ({STAGED_JOURNAL})
), links AS (FROM lines WHERE corrects_je_id IS NOT NULL), walk AS (
    SELECT je_id, corrects_je_id AS reached, [je_id] AS passed FROM links
    UNION ALL
    SELECT w.je_id, l.corrects_je_id, list_append(passed, reached)
    FROM walk w JOIN links l ON l.je_id = reached WHERE NOT list_contains(passed, reached)
)
SELECT je_id, corrects_je_id,
    CASE WHEN reached IS NULL THEN 'CIRCULAR' WHEN reached IN (SELECT je_id FROM lines) THEN 'ROOTED'
        ELSE 'DANGLING' END AS chain_state,
    reached AS root_je_id, len(passed)::INT AS depth
FROM links LEFT JOIN (FROM walk ANTI JOIN links l ON l.je_id = reached) USING (je_id)"""

PAYABLE_ROLLFORWARD = f"""
SELECT legal_entity, currency, period_start,
    ifnull(sum(settlement_movement) OVER earlier, 0) AS settlement_opening, settlement_movement,
    settlement_opening + settlement_movement AS settlement_closing,
    ifnull(sum(gl_movement) OVER earlier, 0) AS gl_opening, gl_movement, gl_opening + gl_movement AS gl_closing,
    settlement_closing - gl_closing AS closing_variance, exception_count
FROM (
    SELECT legal_entity, currency, date_trunc('month', posting_date)::DATE AS period_start,
        sum(settlement_net) AS settlement_movement, sum(gl_net) AS gl_movement,
        count(*) FILTER (needs_investigation) AS exception_count
    FROM ({PAYABLE_TIEOUT}) WHERE posting_date IS NOT NULL GROUP BY ALL)
WINDOW earlier AS (
    PARTITION BY legal_entity, currency ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

MERCHANT_RUNNING_BALANCE = f"""
SELECT merchant_id, currency, accounting_date, event_count,
    ifnull(sum(day_net) OVER earlier, 0) AS opening_balance, day_net, opening_balance + day_net AS closing_balance
FROM (
    SELECT merchant_id, currency, accounting_date, count(*) AS event_count, ifnull(sum(signed_net_amount), 0) AS day_net
    FROM ({SIGNED_EVENTS}) WHERE merchant_id IS NOT NULL AND accounting_date IS NOT NULL GROUP BY ALL)
WINDOW earlier AS (
    PARTITION BY merchant_id, currency ORDER BY accounting_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SETTLEMENT_LIFECYCLE = f"""
SELECT settlement_id, currency, count(*) AS event_count,
    sum(if(event_type = 'SETTLED', signed_net_amount, 0)) AS settled_net,
    sum(if(event_type IN ('REVERSED', 'CHARGEBACK'), signed_net_amount, 0)) AS returned_net,
    sum(if(event_type = 'ADJUSTED', signed_net_amount, 0)) AS adjusted_net,
    settled_net + returned_net + adjusted_net AS remaining_net,
    CASE WHEN count(*) FILTER (event_type = 'SETTLED') = 0 THEN 'NEVER_SETTLED' WHEN returned_net = 0 THEN 'INTACT'
        ELSE ['OVER_RETURNED', 'FULLY_RETURNED', 'PARTLY_RETURNED'][sign(settled_net + returned_net) + 2]
    END AS lifecycle_state
FROM ({SIGNED_EVENTS}) WHERE settlement_id IS NOT NULL AND signed_net_amount IS NOT NULL
GROUP BY settlement_id, currency"""

PENDING_EXPOSURE = f"""
SELECT legal_entity, currency,
    if(event_date IS NULL, 'UNDATED', if(event_date < '2025-04-17', 'OVERDUE', 'EXPECTED')) AS age_band,
    count(*) AS event_count, ifnull(sum({SIGNED_AMOUNT}), 0) AS pending_net, min(event_ts) AS oldest_event_ts
FROM ({STAGED_EVENTS}) LEFT JOIN ({STAGED_MERCHANTS}) USING (merchant_id) WHERE status = 'PENDING' GROUP BY ALL"""

UNMAPPED_MERCHANTS = f"""
SELECT merchant_id, currency,
    CASE WHEN merchant_id IS NULL THEN 'NO_MERCHANT_ID'
        WHEN merchant_id IN (SELECT merchant_id FROM merchants) THEN 'NO_ENTITY' ELSE 'UNKNOWN_MERCHANT' END AS reason,
    count(*) AS event_count, ifnull(sum(signed_net_amount), 0) AS net_amount,
    min(accounting_date) AS first_date, max(accounting_date) AS last_date
FROM ({SIGNED_EVENTS}) WHERE legal_entity IS NULL GROUP BY merchant_id, currency"""

# Exact distinct counts that the activity estimates approximate.
EXACT_ACTIVE_MERCHANTS = f"""
SELECT legal_entity, period_kind, date_trunc(period_kind, accounting_date)::DATE AS period_start,
    count(*) AS event_count, count(DISTINCT merchant_id) AS merchants, count(DISTINCT settlement_id) AS settlements
FROM (SELECT *, unnest(['DAY', 'MONTH']) AS period_kind FROM ({SIGNED_EVENTS}) WHERE accounting_date IS NOT NULL)
GROUP BY ALL"""
