"""Reference DuckDB SQL for the output of the write jobs. Tests compare the Spark results against these queries."""

from tiepoint.audit.sql import (
    EARLIER_TIEOUT,
    FIRST_APPROVALS,
    IDEMPOTENCY_FINGERPRINT,
    IS_OPEN,
    SUMMARY_COLUMNS,
)
from tiepoint.audit.summary import COUNT_COLUMNS
from tiepoint.controls.sql import SOURCE_CONTROLS, STAGING_CONTROLS, SUBLEDGER_CONTROLS
from tiepoint.ledger.sql import (
    GRAIN,
    LAYERED_VIEWS,
    PAYABLE_ENTRIES,
    PAYABLE_TIEOUT,
    SETTLEMENT_FACT,
    STAGED_MERCHANTS,
    TIEOUT_OF_SIDES,
    given,
    landed_before,
)
from tiepoint.sources.schemas import FEED_SCHEMAS


def _recent_events_sql(stored_sql: str, current_sql: str) -> str:
    return given(
        """FROM current_fact WHERE (SELECT max(source_updated_at) FROM stored_fact) IS NULL
        OR source_updated_at + INTERVAL 48 HOURS >= (SELECT max(source_updated_at) FROM stored_fact)""",
        stored_fact=stored_sql,
        current_fact=current_sql,
    )


def _upsert_sql(stored_sql: str, changes_sql: str, key: str) -> str:
    return given(
        f"FROM kept ANTI JOIN changes USING ({key}) UNION ALL FROM changes",
        kept=stored_sql,
        changes=changes_sql,
    )


def _merged_fact_sql(stored_sql: str, current_sql: str) -> str:
    recent_sql = _recent_events_sql("FROM first_fact", current_sql)
    return given(
        _upsert_sql("FROM first_fact", recent_sql, "event_id"), first_fact=stored_sql
    )


def _recent_grains_sql(fact_sql: str, entries_sql: str, run_date: str) -> str:
    return given(
        TIEOUT_OF_SIDES,
        fact=f"FROM ({fact_sql}) WHERE DATE '{run_date}' - accounting_date <= 16",
        entries=f"FROM ({entries_sql}) WHERE DATE '{run_date}' - posting_date <= 16",
    )


_EARLIER_FACT = landed_before(SETTLEMENT_FACT, "2025-04-24 08:00:00")

PAYABLE_TIEOUT_BUILD = PAYABLE_TIEOUT
HIGH_WATERMARK_SLICE = _recent_events_sql(_EARLIER_FACT, SETTLEMENT_FACT)
REPROCESS_WINDOW_SLICE = _recent_grains_sql(
    SETTLEMENT_FACT, PAYABLE_ENTRIES, "2025-05-01"
)
INCREMENTAL_FACT_MERGE = _merged_fact_sql(_EARLIER_FACT, SETTLEMENT_FACT)
INCREMENTAL_TIEOUT_BUILD = _upsert_sql(
    EARLIER_TIEOUT,
    _recent_grains_sql(INCREMENTAL_FACT_MERGE, PAYABLE_ENTRIES, "2025-05-01"),
    "tieout_key",
)

FACT_DRIFT_AUDIT = f"""
SELECT event_id,
    CASE WHEN s.status IS NULL THEN 'MISSING' WHEN r.status IS NULL THEN 'RETRACTED'
        WHEN s.source_record_fingerprint != r.source_record_fingerprint THEN 'OLD_VERSION'
        WHEN s.legal_entity IS DISTINCT FROM r.legal_entity THEN 'OLD_ENTITY' END AS drift,
    s.accounting_date AS stored_date, r.accounting_date AS rebuilt_date,
    s.legal_entity AS stored_entity, r.legal_entity AS rebuilt_entity,
    s.signed_net_amount AS stored_amount, r.signed_net_amount AS rebuilt_amount
FROM ({INCREMENTAL_FACT_MERGE}) s FULL JOIN ({SETTLEMENT_FACT}) r USING (event_id) WHERE drift IS NOT NULL"""

_LOGGED_COUNTS = ", ".join(f"{name}::INT AS {name}" for name in COUNT_COLUMNS)

DAILY_RUN_LOG = given(
    " UNION ALL ".join(
        f"""SELECT sha256('close-{run_date}|audit_merchant_payable_tieout') AS run_log_id,
            'close-{run_date}' AS invocation_id, TIMESTAMP '{run_date} 08:00:00' AS run_started_at_utc,
            'audit_merchant_payable_tieout' AS model_name, {_LOGGED_COUNTS}, output_fingerprint,
            'SUCCESS' AS result_status
        FROM (SELECT {SUMMARY_COLUMNS} FROM tieout_{run_no})"""
        for run_no, run_date in enumerate(
            ["2025-04-29", "2025-04-30", "2025-05-01"], start=1
        )
    ),
    fact_1=landed_before(SETTLEMENT_FACT, "2025-04-29 08:00:00"),
    fact_2=_merged_fact_sql(
        "FROM fact_1", landed_before(SETTLEMENT_FACT, "2025-04-30 08:00:00")
    ),
    fact_3=_merged_fact_sql("FROM fact_2", SETTLEMENT_FACT),
    entries_2=landed_before(PAYABLE_ENTRIES, "2025-04-30 08:00:00"),
    tieout_1=landed_before(PAYABLE_TIEOUT, "2025-04-29 08:00:00"),
    tieout_2=_upsert_sql(
        "FROM tieout_1",
        _recent_grains_sql("FROM fact_2", "FROM entries_2", "2025-04-30"),
        "tieout_key",
    ),
    tieout_3=_upsert_sql(
        "FROM tieout_2",
        _recent_grains_sql("FROM fact_3", PAYABLE_ENTRIES, "2025-05-01"),
        "tieout_key",
    ),
)

RESTART_AFTER_STOP = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, f.*, row_count AS tieout_rows, output_fingerprint, {log_row_count}::BIGINT AS log_rows
    FROM (SELECT count(*) AS fact_rows, ifnull(sum(signed_net_amount), 0) AS fact_net FROM ({fact_sql})) f
    POSITIONAL JOIN (SELECT {SUMMARY_COLUMNS} FROM ({tieout_sql}))"""
    for stage, fact_sql, tieout_sql, log_row_count in [
        ("AFTER_FIRST", _EARLIER_FACT, EARLIER_TIEOUT, 1),
        ("AFTER_STOP", INCREMENTAL_FACT_MERGE, EARLIER_TIEOUT, 1),
        ("AFTER_RETRY", INCREMENTAL_FACT_MERGE, INCREMENTAL_TIEOUT_BUILD, 2),
    ]
)

REPLAY_PROOF = f"SELECT unnest([1, 2]) AS run_no, * FROM ({IDEMPOTENCY_FINGERPRINT})"

CONTROL_SUITE = f"""
SELECT relation_name, count(*) AS check_count, count(*) FILTER (r.status = 'pass') AS pass_count,
    count(*) FILTER (r.status = 'warn') AS warn_count, count(*) FILTER (r.status = 'error') AS error_count,
    sum(failures)::BIGINT AS failures, arg_max(r.status, list_position(['pass', 'warn', 'error'], r.status)) AS status
FROM (FROM ({SOURCE_CONTROLS}) UNION ALL FROM ({STAGING_CONTROLS}) UNION ALL FROM ({SUBLEDGER_CONTROLS})) r
GROUP BY relation_name"""

# A single gated run: a relation is skipped if any upstream relation has control errors.
_GATED_RUN = f"""
WITH errors AS (
    SELECT relation_name AS model_name, count(*) AS errors
    FROM (FROM ({STAGING_CONTROLS}) UNION ALL FROM ({SUBLEDGER_CONTROLS})) WHERE status = 'error' GROUP BY ALL
), sizes AS (
    SELECT view_name AS model_name, row_count FROM ({LAYERED_VIEWS})
    UNION ALL SELECT 'settlement_fact', count(*) FROM ({SETTLEMENT_FACT})
    UNION ALL SELECT 'tieout', count(*) FROM ({PAYABLE_TIEOUT})
), blocked AS (
    SELECT model_name, true AS is_blocked FROM (VALUES
        ('signed_events', ['staged_events', 'staged_merchants']),
        ('payable_entries', ['staged_journal']),
        ('entity_history_current', ['staged_merchants']),
        ('settlement_fact', ['staged_events', 'staged_merchants']),
        ('tieout', ['staged_events', 'staged_journal', 'staged_merchants', 'settlement_fact'])
    ) models(model_name, upstream) WHERE list_has_any(upstream, (SELECT list(model_name) FROM errors))
)
SELECT model_name, is_blocked IS TRUE AS skipped, if(skipped, NULL, ifnull(errors, 0)) AS failed_controls,
    if(skipped, NULL, row_count) AS built_rows
FROM sizes LEFT JOIN errors USING (model_name) LEFT JOIN blocked USING (model_name)"""

GATED_BUILD = f"""
SELECT run_no, model_name, if(skipped, 'SKIPPED', if(failed_controls > 0, 'FAILED', 'PASSED')) AS outcome,
    failed_controls, if(skipped AND model_name IN ('settlement_fact', 'tieout'),
        lag(built_rows) OVER (PARTITION BY model_name ORDER BY run_no), built_rows) AS row_count
FROM (SELECT 1 AS run_no, * FROM ({landed_before(_GATED_RUN, "2025-02-01 08:00:00")})
    UNION ALL SELECT 2, * FROM ({_GATED_RUN}))"""

_RESULT = f"""tieout_key, {GRAIN}, settlement_net, gl_net, variance, reconciliation_status, settlement_event_count,
    gl_entry_count, evidence_hash"""

CHANGED_GRAIN_REFRESH = f"SELECT {_RESULT}, tieout_fingerprint FROM ({PAYABLE_TIEOUT})"

_PERIODS = f"""
SELECT *, if(approved_at IS NOT NULL AND unresolved_count = 0, 'FINAL', 'PROVISIONAL') AS certification_status
FROM (
    SELECT legal_entity, date_trunc('month', posting_date)::DATE AS period_start, count(*) AS row_count,
        count(*) FILTER (needs_investigation) AS exception_count, count(*) FILTER (is_open) AS unresolved_count
    FROM (SELECT *, {IS_OPEN} AS is_open FROM assessed t)
    WHERE legal_entity IS NOT NULL AND posting_date IS NOT NULL GROUP BY ALL
) LEFT JOIN ({FIRST_APPROVALS}) USING (legal_entity, period_start)"""

CERTIFY_PERIODS = given(_PERIODS, assessed=PAYABLE_TIEOUT)

_PROTECTED = """EXISTS (FROM periods p WHERE p.certification_status = 'FINAL' AND p.legal_entity = t.legal_entity
    AND p.period_start = date_trunc('month', t.posting_date))"""

PROTECTED_BACKFILL = given(
    f"""SELECT {_RESULT}, 'FINAL' AS certification_status FROM assessed t WHERE {_PROTECTED}
    UNION ALL SELECT {_RESULT}, 'PROVISIONAL' FROM ({PAYABLE_TIEOUT}) t WHERE NOT {_PROTECTED}""",
    assessed=EARLIER_TIEOUT,
    periods=_PERIODS,
)

_PROTECTED_GRAINS = f"""
SELECT tieout_key, {GRAIN}, coalesce(currency, '') AS currency_or_blank,
    sum(settlement_net) AS settlement_net, sum(gl_net) AS gl_net, sum(variance) AS variance,
    sum(settlement_event_count)::BIGINT AS settlement_event_count, sum(gl_entry_count)::BIGINT AS gl_entry_count,
    string_agg(evidence_hash, '|' ORDER BY evidence_hash) || '|'
        || string_agg(tieout_fingerprint, '|' ORDER BY tieout_fingerprint) AS hashes
FROM built t WHERE {_PROTECTED} GROUP BY ALL"""

_BEFORE_AND_AFTER = ", ".join(
    f"coalesce(signed.{name}, 0) AS {name}_before, coalesce(rebuilt.{name}, 0) AS {name}_after"
    for name in (
        "settlement_net",
        "gl_net",
        "variance",
        "settlement_event_count",
        "gl_entry_count",
    )
)

WITHHELD_CHANGES = given(
    f"""SELECT 'close-2025-05-01' AS invocation_id, TIMESTAMP '2025-05-01 08:00:00' AS run_started_at_utc, tieout_key,
        posting_date, legal_entity, coalesce(signed.currency, rebuilt.currency) AS currency,
        CASE WHEN signed.hashes IS NULL THEN 'ADDED' WHEN rebuilt.hashes IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change_kind,
        sha256(coalesce(rebuilt.hashes, '')) AS change_hash, {_BEFORE_AND_AFTER},
        settlement_net_after - settlement_net_before AS settlement_adjustment,
        gl_net_after - gl_net_before AS gl_adjustment, settlement_adjustment != 0 OR gl_adjustment != 0 AS needs_booking
    FROM signed FULL JOIN rebuilt USING (tieout_key, posting_date, legal_entity, currency_or_blank)
    WHERE signed.hashes IS DISTINCT FROM rebuilt.hashes""",
    assessed=EARLIER_TIEOUT,
    periods=_PERIODS,
    signed=given(_PROTECTED_GRAINS, built="FROM assessed"),
    rebuilt=given(_PROTECTED_GRAINS, built=PAYABLE_TIEOUT),
)

EVIDENCE_RETENTION = """
SELECT *,
    CASE WHEN retain_until < '2027-01-01' THEN DATE '2027-01-01'
        WHEN retain_until < '2030-01-01' THEN DATE '2030-01-01' END AS disposed_on,
    CASE WHEN disposed_on IS NULL THEN archived_rows ELSE 0 END AS stored_rows
FROM (
    SELECT invocation_id, (max(loaded_at) + INTERVAL 7 YEARS)::DATE AS retain_until, count(*) AS archived_rows,
        min(posting_date) AS first_date, max(posting_date) AS last_date
    FROM evidence_archive GROUP BY invocation_id)"""

EVIDENCE_EXTRACT = f"""
SELECT {GRAIN}, settlement_net, gl_net, variance, variance_status, reconciliation_status, needs_investigation,
    investigation_priority, deterministic_root_cause_hint, evidence_hash,
    TIMESTAMP '2025-05-01 08:00:00' AS loaded_at, 'close-2025-05-01' AS invocation_id, certification_status
FROM ({PAYABLE_TIEOUT})"""

# Later snapshots read more rows, so updated_at never decreases. Each history row comes from the first snapshot
# that contains its updated_at.
MERCHANT_SNAPSHOT_MERGE = f"""
SELECT merchant_id, merchant_name, legal_entity, country, updated_at AS valid_from,
    lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current_record
FROM (
    FROM (
        SELECT 1 AS taken, * FROM ({landed_before(STAGED_MERCHANTS, "2025-01-01 08:00:00")})
        UNION ALL SELECT 2, * FROM ({landed_before(STAGED_MERCHANTS, "2025-03-01 08:00:00")})
        UNION ALL SELECT 3, * FROM ({STAGED_MERCHANTS}))
    WHERE updated_at IS NOT NULL QUALIFY taken = min(taken) OVER (PARTITION BY merchant_id, updated_at))
WINDOW w AS (PARTITION BY merchant_id ORDER BY updated_at)"""

_DATE_PATTERN = "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}"
_TYPE_PARSE_RULES = {
    "string": ("TEXT", "(?s).*"),
    "int": ("INT", "-?[0-9]+"),
    "decimal(18,3)": ("DECIMAL(18, 3)", "-?[0-9]+([.][0-9]+)?"),
    "date": ("DATE", _DATE_PATTERN),
    "timestamp_ntz": (
        "TIMESTAMP",
        _DATE_PATTERN + " ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?",
    ),
}
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'


def _parse_feed_sql(feed: str) -> str:
    cast_exprs, invalid_conditions = [], []
    for position, field in enumerate(FEED_SCHEMAS[feed], start=1):
        sql_type, pattern = _TYPE_PARSE_RULES[field.dataType.simpleString()]
        raw_value = f"texts[{position}]"
        cast_exprs.append(
            f"if(regexp_full_match({raw_value}, '{pattern}'), try_cast({raw_value} AS {sql_type}), NULL) AS {field.name}"
        )
        invalid_conditions.append(f"({raw_value} IS NULL) != ({field.name} IS NULL)")
    return f"""
    SELECT line_id, {", ".join(cast_exprs)},
        CASE WHEN NOT regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN}){{{len(cast_exprs)}}}') THEN 'shape'
            WHEN {" OR ".join(invalid_conditions)} THEN 'value' END AS defect
    FROM (
        SELECT *, [nullif(if(part[1] = '"', replace(part[2:-2], '""', '"'), part), '')
            FOR part IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)] AS texts
        FROM extract_lines WHERE feed = '{feed}' AND line_no != 1 AND line_text != '')"""


_LOADED = {
    feed: f"SELECT * EXCLUDE (defect) FROM ({_parse_feed_sql(feed)}) WHERE defect IS NULL"
    for feed in FEED_SCHEMAS
}

LOAD_EVENT_EXTRACTS = _LOADED["settlement_events"]
LOAD_JOURNAL_EXTRACTS = _LOADED["journal_entries"]
LOAD_MERCHANT_EXTRACTS = _LOADED["merchants"]
TIEOUT_FROM_EXTRACTS = given(PAYABLE_TIEOUT, **_LOADED)

_DEFECTS = " UNION ALL ".join(
    f"SELECT line_id, ifnull(defect, 'none') AS defect FROM ({_parse_feed_sql(feed)})"
    for feed in FEED_SCHEMAS
)

EXTRACT_LOAD_AUDIT = f"""
SELECT feed, file_name, count(*) AS line_count,
    count(*) FILTER (line_no = 1 OR ifnull(line_text, '') = '') AS skipped_lines,
    count(*) FILTER (ifnull(defect, 'shape') = 'shape') - skipped_lines AS bad_shape_lines,
    count(*) FILTER (defect = 'value') AS bad_value_lines, count(*) FILTER (defect = 'none') AS loaded_lines
FROM extract_lines LEFT JOIN ({_DEFECTS}) USING (line_id) GROUP BY feed, file_name"""
