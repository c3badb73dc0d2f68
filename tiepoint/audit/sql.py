"""DuckDB reference SQL for the audit queries. Tests compare the Spark output against these results."""

from tiepoint.controls.sql import STATUS_CONTRADICTIONS
from tiepoint.ledger.sql import (
    BEST_EVENT_FIRST,
    BEST_LINE_FIRST,
    EVIDENCE_HASH,
    GRAIN,
    PAYABLE_TIEOUT,
    RECORDS,
    SETTLEMENT_FACT,
    SIGNED_AMOUNT,
    STAGED_MERCHANTS,
    STANDARD_EVENTS,
    STANDARD_JOURNAL,
    given,
    landed_before,
)

EARLIER_TIEOUT = landed_before(PAYABLE_TIEOUT, "2025-04-24 08:00:00")

_DIGEST_LINE = "concat_ws('|', tieout_key, evidence_hash, latest_source_activity_at, tieout_fingerprint)"
DIGEST_TEXT = f"string_agg({_DIGEST_LINE}, '||' ORDER BY {GRAIN}, {_DIGEST_LINE}) FILTER (latest_source_activity_at IS NOT NULL)"

SUMMARY_COLUMNS = f"""count(*) AS row_count,
    sum((NOT needs_investigation)::INT)::BIGINT AS matched_count,
    sum(needs_investigation::INT)::BIGINT AS exception_count,
    sum((reconciliation_status = 'AMOUNT_VARIANCE')::INT)::BIGINT AS amount_variance_count,
    sum((reconciliation_status = 'GL_ONLY')::INT)::BIGINT AS gl_only_count,
    sum((reconciliation_status = 'SETTLEMENT_ONLY')::INT)::BIGINT AS settlement_only_count,
    sha256(ifnull({DIGEST_TEXT}, '')) AS output_fingerprint"""

RUN_SUMMARY = f"SELECT {SUMMARY_COLUMNS} FROM ({PAYABLE_TIEOUT})"

DAILY_FINGERPRINTS = f"SELECT posting_date, {SUMMARY_COLUMNS} FROM ({PAYABLE_TIEOUT}) GROUP BY posting_date"

IDEMPOTENCY_FINGERPRINT = f"""
SELECT count(*) AS row_count, md5({DIGEST_TEXT}) AS output_fingerprint FROM ({PAYABLE_TIEOUT})"""

_PER_KEY_SUMMARY = """
SELECT tieout_key, min(posting_date) AS posting_date, list_sort(list(evidence_hash)) AS evidence,
    list_sort(list(tieout_fingerprint)) AS lineage, sum(variance) AS variance FROM {} GROUP BY tieout_key"""

# Compares two tie-outs named old_rows and new_rows.
COMPARISON = f"""
SELECT tieout_key, ifnull(o.posting_date, n.posting_date) AS posting_date,
    CASE WHEN o.evidence IS NULL THEN 'ADDED' WHEN n.evidence IS NULL THEN 'REMOVED'
        WHEN o.evidence = n.evidence AND o.lineage = n.lineage THEN 'UNCHANGED' ELSE 'CHANGED' END AS change_kind,
    o.evidence != n.evidence AS evidence_changed, o.lineage != n.lineage AS lineage_changed,
    o.variance AS variance_before, n.variance AS variance_after
FROM ({_PER_KEY_SUMMARY.format("old_rows")}) o FULL JOIN ({_PER_KEY_SUMMARY.format("new_rows")}) n USING (tieout_key)"""

REPLAY_COMPARISON = given(COMPARISON, old_rows=EARLIER_TIEOUT, new_rows=PAYABLE_TIEOUT)

COMPLETENESS_BRIDGE = f"""
SELECT relation_name, currency,
    CASE WHEN place > 1 THEN 'SUPERSEDED' WHEN in_scope IS NOT TRUE THEN 'OUT_OF_SCOPE'
        WHEN amount IS NULL THEN 'NO_AMOUNT' ELSE 'SUMMED' END AS disposition,
    count(*) AS row_count, ifnull(sum(amount), 0) AS net_amount
FROM (
    SELECT 'settlement_events' AS relation_name, currency, status = 'FINAL' AS in_scope, {SIGNED_AMOUNT} AS amount,
        row_number() OVER (PARTITION BY event_id ORDER BY {BEST_EVENT_FIRST}) AS place
    FROM ({STANDARD_EVENTS})
    UNION ALL
    SELECT 'journal_entries', currency, account = 2100, credit_amount - debit_amount,
        row_number() OVER (PARTITION BY je_id ORDER BY {BEST_LINE_FIRST})
    FROM ({STANDARD_JOURNAL}))
GROUP BY ALL"""

_TRACKED_COLUMNS = "settlement_id merchant_id event_type event_ts gross_amount fee_amount net_amount currency status"
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER w, '{name}', NULL)"
    for name in _TRACKED_COLUMNS.split()
)

EVENT_CHANGE_TRAIL = f"""
SELECT event_id, source_updated_at, lag(source_updated_at) OVER w AS previous_updated_at,
    concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed_columns, lag(status) OVER w AS old_status, status AS new_status,
    lag(net_amount) OVER w AS old_net_amount, net_amount AS new_net_amount
FROM (
    FROM ({STANDARD_EVENTS}) WHERE source_updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, source_updated_at ORDER BY {BEST_EVENT_FIRST}) = 1)
WINDOW w AS (PARTITION BY event_id ORDER BY source_updated_at)
QUALIFY previous_updated_at IS NOT NULL AND changed_columns != ''"""

# Brute-force reference: fully recompute the totals as of each date on which events landed.
SETTLEMENT_RESTATEMENTS = f"""
WITH days AS (
    SELECT known_on, lead(known_on) OVER (ORDER BY known_on) AS next_day
    FROM (SELECT DISTINCT landed_at::DATE AS known_on FROM settlement_events)
), totals AS (
    SELECT known_on, next_day, event_ts::DATE AS posting_date, legal_entity, currency,
        ifnull(sum({SIGNED_AMOUNT}), 0) AS net, count(*) AS events
    FROM (
        FROM ({STANDARD_EVENTS}) JOIN days ON landed_at::DATE <= known_on
        QUALIFY row_number() OVER (PARTITION BY known_on, event_id ORDER BY {BEST_EVENT_FIRST}) = 1
    ) LEFT JOIN ({STAGED_MERCHANTS}) USING (merchant_id)
    WHERE status = 'FINAL' GROUP BY ALL
)
SELECT {GRAIN}, known_on, sum(net * today) AS settlement_net, sum(events * today)::BIGINT AS settlement_event_count,
    sum(net * (2 * today - 1)) AS net_change, sum(events * (2 * today - 1))::BIGINT AS count_change
FROM (
    SELECT *, 1 AS today FROM totals
    UNION ALL SELECT * REPLACE (next_day AS known_on), 0 FROM totals WHERE next_day IS NOT NULL)
GROUP BY {GRAIN}, known_on HAVING net_change != 0 OR count_change != 0"""

FIRST_APPROVALS = """
SELECT legal_entity, period_start, min(approved_at) AS approved_at FROM period_approvals GROUP BY ALL"""

POST_APPROVAL_ACTIVITY = f"""
SELECT legal_entity, period_start, currency, side, approved_at, count(*) AS record_count,
    ifnull(sum(amount), 0) AS net_amount, max(written_at) AS last_changed_at
FROM (SELECT *, date_trunc('month', posting_date)::DATE AS period_start FROM ({RECORDS}))
JOIN ({FIRST_APPROVALS}) USING (legal_entity, period_start)
WHERE written_at > approved_at GROUP BY ALL"""

MONETARY_UNIT_SAMPLE = f"""
WITH laid_out AS (
    SELECT currency, event_id, signed_net_amount, sum(abs(signed_net_amount))
        OVER (PARTITION BY currency ORDER BY settlement_event_key, event_id) AS cumulative_amount
    FROM ({SETTLEMENT_FACT}) WHERE currency IS NOT NULL AND signed_net_amount != 0
), units AS (
    SELECT currency, ((2 * unnest(range(1, 61)) - 1) * cents + 119) // 120 AS unit
    FROM (SELECT currency, (max(cumulative_amount) * 100)::HUGEINT AS cents FROM laid_out GROUP BY currency)
)
SELECT currency, event_id, signed_net_amount, cumulative_amount, count(*) AS hit_count
FROM laid_out JOIN units USING (currency)
WHERE unit > ((cumulative_amount - abs(signed_net_amount)) * 100)::HUGEINT
    AND unit <= (cumulative_amount * 100)::HUGEINT
GROUP BY ALL"""

ARCHIVE_STATUS_CHECK = f"""
SELECT invocation_id, {GRAIN}, variance, variance_status, reconciliation_status, bad_variance_status,
    bad_reconciliation_status
FROM ({given(STATUS_CONTRADICTIONS, checked="FROM evidence_archive")})"""

ARCHIVE_GRAIN_CHECK = f"""
SELECT invocation_id, {GRAIN}, count(*) AS row_count FROM evidence_archive GROUP BY ALL HAVING count(*) > 1"""

ARCHIVE_HASH_CHECK = f"""
SELECT invocation_id, {GRAIN}, evidence_hash, {EVIDENCE_HASH} AS recomputed_hash
FROM evidence_archive WHERE evidence_hash IS DISTINCT FROM recomputed_hash"""

ARCHIVE_CERTIFIED_CHANGES = f"""
SELECT DISTINCT {GRAIN}, a.invocation_id, a.evidence_hash, b.invocation_id AS certified_invocation_id,
    b.loaded_at AS certified_at, b.evidence_hash AS certified_hash
FROM evidence_archive a JOIN (
    FROM evidence_archive WHERE certification_status = 'FINAL' AND evidence_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {GRAIN} ORDER BY loaded_at, invocation_id, evidence_hash) = 1
) b USING ({GRAIN})
WHERE a.loaded_at > b.loaded_at AND a.evidence_hash != b.evidence_hash"""

# Whether the tie-out row t is an exception without a documented resolution.
IS_OPEN = """t.needs_investigation AND NOT EXISTS (
    FROM exception_resolutions r
    WHERE r.posting_date = t.posting_date AND r.legal_entity = t.legal_entity AND upper(r.currency) = t.currency
        AND r.resolved_at IS NOT NULL AND replace(r.note, ' ', '') != '')"""
