"""DuckDB reference SQL for the control queries. The tests compare the Spark results against it."""

from tiepoint.ledger.sql import (
    GRAIN,
    PAYABLE_TIEOUT,
    SETTLEMENT_FACT,
    STAGED_EVENTS,
    STAGED_JOURNAL,
    STAGED_MERCHANTS,
    given,
)

_KEY_AND_TIMESTAMP_COLUMNS = {
    "settlement_events": ("event_id", "source_updated_at"),
    "journal_entries": ("je_id", "created_at"),
    "merchants": ("merchant_id", "updated_at"),
}
_REQUIRED_COLUMNS = {
    "settlement_events": "event_id settlement_id merchant_id event_type status currency source_updated_at",
    "journal_entries": "je_id posting_date account entity currency created_at",
    "merchants": "merchant_id legal_entity country updated_at",
    "staged_events": """event_id settlement_id merchant_id event_type event_ts_utc event_ts event_date gross_amount
        fee_amount net_amount currency status source_updated_at_utc source_updated_at source_timezone
        source_relation""",
    "staged_journal": "je_id posting_date account legal_entity currency created_at_utc source_timezone source_relation",
    "staged_merchants": "merchant_id legal_entity country updated_at_utc source_timezone source_relation",
    "settlement_fact": """settlement_event_key event_id settlement_id merchant_id legal_entity accounting_date
        currency signed_net_amount record_hash""",
    "tieout": """tieout_key posting_date legal_entity currency settlement_net gl_net variance absolute_variance
        variance_direction variance_status reconciliation_status has_settlement_activity has_gl_activity
        settlement_event_count gl_entry_count needs_investigation investigation_priority
        deterministic_root_cause_hint evidence_hash latest_source_activity_at tieout_fingerprint
        certification_status""",
}
_UNIQUE_KEYS = {
    "journal_entries": "je_id",
    "merchants": "merchant_id",
    "staged_events": "event_id",
    "staged_journal": "je_id",
    "staged_merchants": "merchant_id",
    "settlement_fact": "settlement_event_key event_id",
    "tieout": "tieout_key",
}
# These columns get an accepted-values check in every relation that requires them.
_ACCEPTED_VALUES = {
    "event_type": "'SETTLED', 'REVERSED', 'ADJUSTED', 'CHARGEBACK'",
    "status": "'PENDING', 'FINAL'",
    "source_timezone": "'UTC'",
    "variance_direction": "'NO_VARIANCE', 'SETTLEMENT_GREATER_THAN_GL', 'GL_GREATER_THAN_SETTLEMENT'",
    "variance_status": "'PASS', 'FAIL'",
    "reconciliation_status": "'MATCHED', 'AMOUNT_VARIANCE', 'GL_ONLY', 'SETTLEMENT_ONLY'",
    "investigation_priority": "'HIGH', 'MEDIUM', 'LOW'",
    "certification_status": "'PROVISIONAL', 'FINAL'",
}


def _check_result_sql(
    relation: str, check: str, column: str, failures_sql: str, severity: str = "error"
) -> str:
    return f"""
    SELECT '{relation}' AS relation_name, '{check}' AS check_name, '{column}' AS column_name,
        count(*) AS failures, if(count(*) > 0, '{severity}', 'pass') AS status FROM ({failures_sql})"""


def _row_checks(relation: str) -> list[tuple[str, str, str]]:
    """Return the name, column and failure predicate of each row-level check."""
    required = _REQUIRED_COLUMNS[relation].split()
    return [("not_null", name, f"{name} IS NULL") for name in required] + [
        ("accepted_values", name, f"{name} NOT IN ({_ACCEPTED_VALUES[name]})")
        for name in required
        if name in _ACCEPTED_VALUES
    ]


def _failing_rows_sql(relation: str, key: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{relation}' AS relation_name, '{check}' AS check_name, '{column}' AS column_name,
            {key} AS record_id, {column}::TEXT AS bad_value, count(*) AS row_count
        FROM {relation} WHERE {predicate} GROUP BY ALL"""
        for check, column, predicate in _row_checks(relation)
    )


def _column_checks_sql(*relations: str) -> str:
    queries = []
    for relation in relations:
        for check, column, predicate in _row_checks(relation):
            projection = "*" if check == "not_null" else f"DISTINCT {column}"
            queries.append(
                _check_result_sql(
                    relation,
                    check,
                    column,
                    f"SELECT {projection} FROM {relation} WHERE {predicate}",
                )
            )
        for column in _UNIQUE_KEYS.get(relation, "").split():
            duplicates_sql = f"SELECT {column} FROM {relation} GROUP BY {column} HAVING count({column}) > 1"
            queries.append(
                _check_result_sql(relation, "unique", column, duplicates_sql)
            )
    return " UNION ALL ".join(queries)


# Selects the rows of the "checked" relation whose statuses contradict their variance or activity flags.
STATUS_CONTRADICTIONS = """
SELECT *,
    coalesce(CASE WHEN variance = 0 THEN variance_status != 'PASS'
        WHEN variance != 0 THEN variance_status != 'FAIL'
    END, false) AS bad_variance_status,
    coalesce(CASE WHEN has_gl_activity AND NOT has_settlement_activity THEN reconciliation_status != 'GL_ONLY'
        WHEN has_settlement_activity AND NOT has_gl_activity THEN reconciliation_status != 'SETTLEMENT_ONLY'
        WHEN has_settlement_activity AND has_gl_activity AND variance = 0 THEN reconciliation_status != 'MATCHED'
        WHEN has_settlement_activity AND has_gl_activity AND variance != 0
            THEN reconciliation_status != 'AMOUNT_VARIANCE'
    END, false) AS bad_reconciliation_status
FROM checked WHERE bad_variance_status OR bad_reconciliation_status"""

MATERIAL_VARIANCES = f"""
SELECT {GRAIN}, settlement_net, gl_net, variance, absolute_variance FROM ({PAYABLE_TIEOUT})
WHERE absolute_variance > 1000"""

MATERIALITY_BY_ENTITY = f"""
SELECT posting_date, t.legal_entity, t.currency, settlement_net, gl_net, variance, absolute_variance,
    ifnull(m.threshold_amount, 1000) AS threshold_amount, threshold_id
FROM ({PAYABLE_TIEOUT}) t LEFT JOIN (
    FROM materiality_thresholds WHERE threshold_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY legal_entity, upper(currency) ORDER BY set_at DESC, threshold_id DESC) = 1
) m ON t.legal_entity = m.legal_entity AND t.currency = upper(m.currency)
WHERE absolute_variance > ifnull(m.threshold_amount, 1000)"""

EXCEPTION_RATE_CHECK = f"""
SELECT *, round(100 * exception_rows / nullif(total_rows, 0), 2)::DECIMAL(18, 2) AS exception_pct, 50 AS threshold_pct,
    CASE WHEN 100 * exception_rows / nullif(total_rows, 0) > 50 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT count(*) AS total_rows, count(*) FILTER (needs_investigation) AS exception_rows FROM ({PAYABLE_TIEOUT}))"""

ROLLING_EXCEPTION_ANOMALY = f"""
SELECT *, ifnull(exception_pct - threshold_pct > 0.000001, false) AS is_anomaly FROM (
    SELECT *, count(*) OVER w AS baseline_days, avg(exception_pct) OVER w AS baseline_pct,
        avg(exception_pct) OVER w + 2 * stddev_samp(exception_pct) OVER w AS threshold_pct
    FROM (
        SELECT posting_date, count(*) AS total_rows, count(*) FILTER (needs_investigation) AS exception_rows,
            100 * exception_rows / total_rows AS exception_pct
        FROM ({PAYABLE_TIEOUT}) WHERE posting_date IS NOT NULL GROUP BY posting_date)
    WINDOW w AS (ORDER BY posting_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))"""

SOURCE_CONTROLS = _column_checks_sql(*_KEY_AND_TIMESTAMP_COLUMNS)

STAGING_CONTROLS = given(
    _column_checks_sql("staged_events", "staged_journal", "staged_merchants"),
    staged_events=STAGED_EVENTS,
    staged_journal=STAGED_JOURNAL,
    staged_merchants=STAGED_MERCHANTS,
)

SUBLEDGER_CONTROLS = given(
    " UNION ALL ".join(
        [
            _column_checks_sql("settlement_fact", "tieout"),
            _check_result_sql(
                "tieout",
                "unique_combination",
                "*",
                f"SELECT 1 FROM tieout GROUP BY {GRAIN} HAVING count(*) > 1",
            ),
            _check_result_sql(
                "tieout",
                "valid_status",
                "*",
                given(STATUS_CONTRADICTIONS, checked="FROM tieout"),
            ),
            _check_result_sql(
                "tieout", "material_variance", "*", MATERIAL_VARIANCES, "warn"
            ),
            _check_result_sql(
                "tieout",
                "exception_rate",
                "*",
                f"FROM ({EXCEPTION_RATE_CHECK}) WHERE status = 'warn'",
                "warn",
            ),
        ]
    ),
    settlement_fact=SETTLEMENT_FACT,
    tieout=PAYABLE_TIEOUT,
)

SOURCE_CONTRACT_FAILURES = " UNION ALL ".join(
    _failing_rows_sql(feed, key)
    for feed, (key, _) in _KEY_AND_TIMESTAMP_COLUMNS.items()
)

SUBLEDGER_VIOLATIONS = given(
    " UNION ALL ".join(
        [
            _failing_rows_sql("settlement_fact", "event_id"),
            _failing_rows_sql("tieout", "tieout_key"),
            *(
                f"""SELECT '{relation}', 'unique', '{column}', NULL, {column}, count(*)
                FROM {relation} GROUP BY {column} HAVING count({column}) > 1"""
                for relation in ("settlement_fact", "tieout")
                for column in _UNIQUE_KEYS[relation].split()
            ),
            f"""SELECT 'tieout', 'unique_combination', '*', NULL,
                '[' || list_aggr([ifnull('"' || part || '"', 'null')
                    FOR part IN [posting_date::TEXT, legal_entity, currency]], 'string_agg', ',') || ']', count(*)
            FROM tieout GROUP BY {GRAIN} HAVING count(*) > 1""",
            """SELECT 'tieout', 'material_variance', '*', tieout_key, NULL, count(*)
            FROM tieout WHERE absolute_variance > 1000 GROUP BY tieout_key""",
        ]
    ),
    settlement_fact=SETTLEMENT_FACT,
    tieout=PAYABLE_TIEOUT,
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS relation_name, {key} AS record_id, sum(copies)::BIGINT AS row_count,
        count(*) AS version_count, count(*) FILTER (recency = 1) AS latest_version_count,
        if(version_count = 1, 'REDELIVERED', if(latest_version_count > 1, 'CONFLICT', 'VERSIONED')) AS kind
    FROM (SELECT *, rank() OVER (PARTITION BY {key} ORDER BY {timestamp_col} DESC) AS recency
        FROM (SELECT * EXCLUDE (landed_at), count(*) AS copies FROM {feed} GROUP BY ALL))
    GROUP BY {key} HAVING sum(copies) > 1"""
    for feed, (key, timestamp_col) in _KEY_AND_TIMESTAMP_COLUMNS.items()
)

SOURCE_FRESHNESS = """
SELECT relation_name, checked_at, newest_at,
    floor(date_diff('microsecond', newest_at, checked_at) * 0.000001)::BIGINT AS age_seconds,
    if(checked_at <= newest_at + INTERVAL 90 DAYS, 'pass', 'warn') AS status
FROM (
    SELECT *, unnest([TIMESTAMP '2025-05-01 08:00:00', TIMESTAMP '2025-07-30 00:00:00']) AS checked_at FROM (
        SELECT 'settlement_events' AS relation_name, max(source_updated_at) AS newest_at FROM settlement_events
        UNION ALL SELECT 'journal_entries', max(created_at) FROM journal_entries
        UNION ALL SELECT 'merchants', max(updated_at) FROM merchants))"""

LATE_ARRIVAL_PROFILE = """
SELECT relation_name, business_date, count(*) AS row_count,
    count(*) FILTER (landed_on - business_date > 14) AS late_rows,
    count(*) FILTER (landed_on - business_date > 16) AS beyond_window_rows,
    max(landed_on - business_date)::INT AS max_delay_days
FROM (
    SELECT 'settlement_events' AS relation_name, event_ts::DATE AS business_date, landed_at::DATE AS landed_on
    FROM settlement_events
    UNION ALL SELECT 'journal_entries', posting_date, landed_at::DATE FROM journal_entries)
GROUP BY ALL"""

# The Spark query uses approximate percentiles, so the reference returns each group's sorted lags instead.
SORTED_ARRIVAL_LAGS = """
SELECT lag_kind, upper(currency) AS currency, list_sort(list(floor(lag * 0.000001)::BIGINT)) AS lags
FROM (
    SELECT 'REPORTING' AS lag_kind, currency, date_diff('microsecond', event_ts, source_updated_at) AS lag
    FROM settlement_events
    UNION ALL SELECT 'DELIVERY', currency, date_diff('microsecond', source_updated_at, landed_at)
    FROM settlement_events)
WHERE lag IS NOT NULL GROUP BY 1, 2"""
