"""Reference DuckDB SQL for each streaming job's final output, used by the tests to validate the Spark results."""

from tiepoint.ledger.sql import GRAIN, PAYABLE_TIEOUT, SETTLEMENT_FACT, STAGED_MERCHANTS

STREAM_CDC_LANDING = "SELECT *, landed_at::DATE AS landed_date FROM settlement_events"

STREAM_FACT_UPSERT = SETTLEMENT_FACT

STREAM_VARIANCE_ALERTS = f"""
SELECT tieout_key, {GRAIN}, settlement_event_count, variance, reconciliation_status, investigation_priority,
    evidence_hash
FROM ({PAYABLE_TIEOUT}) WHERE needs_investigation"""

STREAM_LIVE_TIEOUT = f"""
SELECT {GRAIN}, settlement_net, gl_net, variance, settlement_event_count, gl_entry_count, reconciliation_status
FROM ({PAYABLE_TIEOUT})"""

STREAM_FEED_HEALTH = """
SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS row_count,
    count(*) - count(event_id || settlement_id || merchant_id || currency || source_updated_at) FILTER (
        event_type IN ('SETTLED', 'REVERSED', 'ADJUSTED', 'CHARGEBACK') AND status IN ('PENDING', 'FINAL')
    ) AS breach_rows,
    count(*) FILTER (landed_at > source_updated_at + INTERVAL 48 HOURS) AS delayed_rows,
    max(source_updated_at) AS newest_source_at
FROM settlement_events GROUP BY ALL"""

STREAM_FEED_GAPS = f"""
SELECT *, date_diff('microsecond', gap_start, gap_end) // 1000000 AS gap_seconds FROM (
    SELECT legal_entity, upper(e.currency) AS currency,
        lag(event_ts) OVER (PARTITION BY legal_entity, upper(e.currency) ORDER BY event_ts) AS gap_start,
        event_ts AS gap_end
    FROM settlement_events e JOIN ({STAGED_MERCHANTS}) USING (merchant_id)
    WHERE legal_entity IS NOT NULL AND e.currency IS NOT NULL)
WHERE gap_end > gap_start + INTERVAL 24 HOURS"""
