"""Query tests on small synthetic datasets, with expected values calculated by hand from the rule under test."""

from decimal import Decimal
from hashlib import md5, sha256

import pytest

from tests.support import (
    DAY,
    make_approval,
    event,
    line,
    merchant,
    make_ticket,
    collect_tuples,
    write_tables,
)
from tiepoint.catalog import all_queries
from tiepoint.sources.tables import AppendOnlyLog

NULL = "_evidence_hash_null_"
AMOUNT_VARIANCE_HINT = (
    "BOTH SETTLEMENT AND GL ACTIVITY EXIST, BUT THE NET AMOUNTS DIFFER."
)


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def archived(invocation_id="run", **overrides) -> dict:
    return {
        "invocation_id": invocation_id,
        "loaded_at": "2020-02-01",
        "posting_date": "2020-01-31",
        "legal_entity": "North",
        "currency": "USD",
        "settlement_net": 5,
        "gl_net": 5,
        "variance": 0,
        "variance_status": "PASS",
        "reconciliation_status": "MATCHED",
        "has_settlement_activity": True,
        "has_gl_activity": True,
        "settlement_event_count": 2,
        "gl_entry_count": 1,
        "deterministic_root_cause_hint": "Fine.",
        "evidence_hash": sha(
            "2020-01-31|NORTH|USD|5.00|5.00|0.00|PASS|MATCHED|TRUE|TRUE|2|1|FINE."
        ),
        "certification_status": "PROVISIONAL",
    } | overrides


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Run a query on the given tables and return the requested columns (all if omitted). Defaults to one merchant."""

    def run_query(
        name: str,
        columns: str = "",
        events=(),
        lines=(),
        merchants=(merchant(),),
        **tables,
    ) -> list[tuple]:
        feeds = {
            "settlement_events": events,
            "journal_entries": lines,
            "merchants": merchants,
        }
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), **feeds, **tables)
        return collect_tuples(all_queries()[name](spark, data_dir), *columns.split())

    return run_query


def test_settlement_fact_hashes(ask):
    raw_event = event(
        " e1",
        "12.345",
        event_type="reversed",
        fee_amount=None,
        source_updated_at=f"{DAY} 10:05:00.250",
    )
    assert ask(
        "settlement_fact",
        "settlement_event_key source_record_fingerprint record_hash",
        [raw_event],
    ) == [
        (
            sha("E1"),
            sha(
                f"E1|STL_ E1|MER_1|REVERSED|{DAY} 10:00:00|12.35|{NULL}|12.35|USD|FINAL|{DAY} 10:05:00.25"
            ),
            sha(
                f"E1|STL_ E1|MER_1|NORTH|{DAY}|USD|REVERSED|12.35|-12.35|{DAY} 10:05:00.25"
            ),
        )
    ]


def test_staged_journal_and_merchant_fingerprints(ask):
    assert ask(
        "staged_journal",
        "source_record_fingerprint",
        lines=[line("j", -7, currency="usd", memo="a|b")],
    ) == [(sha(f"J|{DAY}|2100|NORTH|7.00|0.00|USD|A|B|{DAY} 23:00:00"),)]
    assert ask(
        "staged_merchants",
        "source_record_fingerprint",
        merchants=[merchant(merchant_name="Straße ", country="")],
    ) == [(sha("MER_1|STRASSE|NORTH||2024-01-01 00:00:00|2025-01-01 00:00:00"),)]


def test_current_entity_history_keeps_only_latest_merchant_version(ask):
    versions = [
        merchant(),
        merchant(legal_entity="South", updated_at="2025-03-01"),
        merchant("mer_2", onboarded_at=None),
    ]
    assert ask(
        "entity_history_current",
        "merchant_id legal_entity valid_from valid_to is_current_record",
        merchants=versions,
    ) == [
        ("mer_1", "South", "2024-01-01 00:00:00", None, True),
        ("mer_2", "North", None, None, True),
    ]


def test_output_fingerprint_sorts_rows_by_grain_with_nulls_last(ask):
    events = [
        event("a"),
        event("b", merchant_id="unknown"),
        event("c", event_ts=None),
        event("d", currency="JPY", source_updated_at=None),
    ]
    lines = [
        line("j", 60),
        line("k", entity="alpha"),
        line("l", day="2025-04-19", entity="South"),
        line("m", entity=None),
    ]
    columns = "posting_date legal_entity tieout_key evidence_hash latest_source_activity_at tieout_fingerprint"
    serialized = [
        (row[:2], "|".join(row[2:]))
        for row in ask("payable_tieout", columns, events, lines)
        if row[4]
    ]
    grain_order = [
        ("2025-04-19", "South"),
        (DAY, "North"),
        (DAY, "alpha"),
        (DAY, None),
        (None, "North"),
    ]
    hash_inputs = [
        text
        for grain in grain_order
        for text in sorted(text for key, text in serialized if key == grain)
    ]
    assert hash_inputs[1].split("|") == [
        sha(f"{DAY}|NORTH|USD"),
        sha(
            f"{DAY}|NORTH|USD|100.00|60.00|40.00|FAIL|AMOUNT_VARIANCE|TRUE|TRUE|1|1|{AMOUNT_VARIANCE_HINT}"
        ),
        f"{DAY} 23:00:00",
        sha(f"{DAY}|NORTH|USD|{DAY} 10:05:00|{DAY} 23:00:00|1|1"),
    ]

    assert ask("run_summary", "", events, lines) == [
        (7, 0, 7, 2, 3, 2, sha("||".join(hash_inputs)))
    ]
    checksum = md5("||".join(hash_inputs).encode()).hexdigest()
    assert ask("idempotency_fingerprint", "", events, lines) == [(7, checksum)]
    assert ask("replay_proof", "", events, lines) == [
        (1, 7, checksum),
        (2, 7, checksum),
    ]
    assert ask(
        "daily_fingerprints", "posting_date row_count output_fingerprint", events, lines
    ) == [
        (None, 1, sha(hash_inputs[5])),
        ("2025-04-19", 1, sha(hash_inputs[0])),
        (DAY, 5, sha("||".join(hash_inputs[1:5]))),
    ]


def test_materiality_uses_latest_entity_threshold(ask):
    revisions = [
        (1, 5, "2025-01-01"),
        (2, 70, "2025-02-01"),
        (3, 50, "2025-02-01"),
        (4, 1, None),
        (5, None, "2025-03-01"),
    ]
    thresholds = [
        {
            "threshold_id": row_id,
            "legal_entity": "North",
            "currency": "usd",
            "threshold_amount": amount,
            "set_at": ts,
        }
        for row_id, amount, ts in revisions
    ]
    events = [
        event("at", 50),
        event("over", "50.01", "2025-04-21"),
        event("euro", 1000, currency="EUR"),
        event("yen", 1001, currency="JPY"),
    ]
    assert ask(
        "materiality_by_entity",
        "variance threshold_amount threshold_id",
        events,
        materiality_thresholds=thresholds,
    ) == [
        (Decimal("50.01"), 50, 3),
        (1001, 1000, None),
    ]


def test_anomaly_baseline_uses_previous_seven_calendar_days(ask):
    events = [
        event(day, day=f"2025-04-{day}") for day in ("01", "02", "08", "09", "17")
    ]
    lines = [line(day, day=f"2025-04-{day}") for day in ("01", "02")]
    assert ask("rolling_exception_anomaly", "", events, lines) == [
        ("2025-04-01", 1, 0, 0, 0, None, None, False),
        ("2025-04-02", 1, 0, 0, 1, 0, None, False),
        ("2025-04-08", 1, 1, 100, 2, 0, 0, True),
        ("2025-04-09", 1, 1, 100, 2, 50, pytest.approx(50 + 2 * 5000**0.5), False),
        ("2025-04-17", 1, 1, 100, 0, None, None, False),
    ]


def test_replay_comparison_classifies_changes(ask):
    days = [f"2025-04-0{i}" for i in range(1, 6)]
    late = {"source_updated_at": "2025-04-30", "landed_at": "2025-04-30"}
    events = [event(days[i], day=days[i]) for i in range(4)]
    events += [
        event(days[1], 70, days[1], **late),
        event(days[2], day=days[2], **late),
        event(days[3], day=days[4], **late),
    ]
    columns = "posting_date change_kind evidence_changed lineage_changed variance_before variance_after"
    assert ask("replay_comparison", columns, events) == [
        (days[0], "UNCHANGED", False, False, 100, 100),
        (days[1], "CHANGED", True, True, 100, 70),
        (days[2], "CHANGED", False, True, 100, 100),
        (days[3], "REMOVED", None, None, 100, None),
        (days[4], "ADDED", None, None, None, 100),
    ]


def test_fact_drift_audit_classifies_drift(ask):
    late = {"source_updated_at": "2025-03-05", "landed_at": "2025-04-30"}
    events = [
        event("newest"),
        *(
            event(name, day="2025-03-01")
            for name in ("retracted", "corrected", "merged")
        ),
    ]
    events += [
        event("moved", day="2025-03-01", merchant_id="mer_2"),
        event("merged", 1, "2025-04-29"),
    ]
    events += [
        event("missed", 5, **late),
        event("retracted", status="PENDING", **late),
        event("corrected", 7, **late),
    ]
    merchants = [
        merchant(),
        merchant("mer_2"),
        merchant("mer_2", "South", "2025-04-28"),
    ]
    assert ask(
        "fact_drift_audit",
        "event_id drift stored_amount rebuilt_amount",
        events,
        merchants=merchants,
    ) == [
        ("corrected", "OLD_VERSION", 100, 7),
        ("missed", "MISSING", None, 5),
        ("moved", "OLD_ENTITY", 100, 100),
        ("retracted", "RETRACTED", 100, None),
    ]


def test_monetary_unit_sample_orders_by_hashed_key(ask):
    first, second, third = sorted("ABC", key=sha)
    events = [
        event(first, "0.09"),
        event(second, "0.21", event_type="REVERSED"),
        event(third, "11.70"),
        event("zero", 0),
    ]
    assert set(
        ask("monetary_unit_sample", "event_id cumulative_amount hit_count", events)
    ) == {
        (second, Decimal("0.30"), 2),
        (third, 12, 58),
    }


def test_feed_health_aggregates_by_hour(ask):
    at_limit, over_limit = (
        {"source_updated_at": f"2025-04-18 10:{minute}"} for minute in ("10", "09")
    )
    events = [
        event("a", **at_limit),
        event("a", **over_limit),
        event("b", status="final", currency=None, landed_at=f"{DAY} 11:00"),
    ]
    assert ask("stream_feed_health", "", events) == [
        (f"{DAY} 10:00:00", 2, 0, 1, "2025-04-18 10:10:00"),
        (f"{DAY} 11:00:00", 1, 1, 0, f"{DAY} 10:05:00"),
    ]


def test_load_audit_accounts_for_every_input_line(ask):
    valid = "m,Corner Shop,North,US,2024-01-01 00:00:00,2025-01-01 00:00:00"
    # The malformed lines are synthetic test data.
    raw_lines = [
        "header",
        valid,
        valid,
        "",
        None,
        "m,too,short",
        f'"{valid}',
        valid.replace("2025-01-01", "2025-02-30"),
    ]
    lines = [
        {
            "line_id": line_no,
            "feed": "merchants",
            "file_name": "f",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(raw_lines, 1)
    ]
    assert ask("extract_load_audit", extract_lines=lines) == [
        ("merchants", "f", 8, 3, 2, 1, 2)
    ]


def test_point_in_time_tieout_uses_entity_as_of_event_time(ask):
    merchants = [merchant(), merchant(legal_entity="South", updated_at=f"{DAY} 10:00")]
    events = [
        event("unborn", 1, "2023-12-31"),
        event("before", event_ts=f"{DAY} 09:59:59"),
        event("at", 30),
    ]
    assert ask(
        "point_in_time_tieout",
        "legal_entity variance reconciliation_status",
        events,
        [line("j")],
        merchants,
    ) == [
        (None, 1, "SETTLEMENT_ONLY"),
        ("North", 0, "MATCHED"),
        ("South", 30, "SETTLEMENT_ONLY"),
    ]


def test_classifies_duplicate_keys(ask):
    events = [event(event_id) for event_id in ("once", "again", "newer", "rival")]
    events += [
        event("again", landed_at="2025-04-30"),
        event("newer", source_updated_at=None),
        event("rival", 1),
        event("rival", 1),
    ]
    assert ask(
        "duplicate_keys",
        "record_id row_count version_count latest_version_count kind",
        events,
    ) == [
        ("again", 2, 1, 1, "REDELIVERED"),
        ("newer", 2, 2, 1, "VERSIONED"),
        ("rival", 3, 2, 2, "CONFLICT"),
    ]


def test_late_arrival_threshold_boundaries(ask):
    events = [
        event("a", day="2025-04-01", landed_at=f"2025-04-{day} 23:59")
        for day in (15, 16, 17, 18)
    ]
    assert ask(
        "late_arrival_profile",
        "",
        events,
        [line("j", landed_at="2025-04-19"), line("k", posting_date=None)],
    ) == [
        ("journal_entries", None, 1, 0, 0, None),
        ("journal_entries", DAY, 1, 0, 0, -1),
        ("settlement_events", "2025-04-01", 4, 3, 1, 17),
    ]


def test_every_raw_row_has_one_disposition(ask):
    events = [
        event("a", 7),
        event("a", 7),
        event("b", 20, status="PENDING", event_type="REVERSED"),
        event("c", event_type="ODD"),
    ]
    assert ask(
        "completeness_bridge", "", events, [line("j", 3, account=None, currency="eur")]
    ) == [
        ("journal_entries", "EUR", "OUT_OF_SCOPE", 1, 3),
        ("settlement_events", "USD", "NO_AMOUNT", 1, 0),
        ("settlement_events", "USD", "OUT_OF_SCOPE", 1, -20),
        ("settlement_events", "USD", "SUMMED", 1, 7),
        ("settlement_events", "USD", "SUPERSEDED", 1, 7),
    ]


def test_change_trail_skips_unchanged_versions(ask):
    events = [
        event("a", status="PENDING"),
        event("a", status="pending", source_updated_at="2025-04-21"),
    ]
    events += [
        event("a", net_amount=90, source_updated_at="2025-04-22"),
        event("a", 1, source_updated_at=None),
    ]
    assert ask("event_change_trail", "", events) == [
        (
            "a",
            "2025-04-22 00:00:00",
            "2025-04-21 00:00:00",
            "net_amount,status",
            "PENDING",
            "FINAL",
            100,
            90,
        )
    ]


def test_totals_are_restated_when_newer_versions_arrive(ask):
    def make_version(net: int, updated_day: int, landed_day: int, **overrides) -> dict:
        return event(
            "a",
            net,
            source_updated_at=f"2025-04-{updated_day}",
            landed_at=f"2025-04-{landed_day}",
            **overrides,
        )

    events = [
        make_version(100, 20, 20),
        make_version(80, 22, 22),
        make_version(5, 21, 23),
        make_version(80, 24, 25, status="PENDING"),
    ]
    assert ask(
        "settlement_restatements",
        "known_on settlement_net settlement_event_count net_change count_change",
        events,
    ) == [
        ("2025-04-20", 100, 1, 100, 1),
        ("2025-04-22", 80, 1, -20, 0),
        ("2025-04-25", 0, 0, -80, -1),
    ]


def test_post_approval_activity_counts_only_writes_after_first_approval(ask):
    approvals = [
        make_approval("2025-04-01", approved_at=ts)
        for ts in (f"{DAY} 10:05", "2025-05-01", None)
    ]
    events = [
        event("at"),
        event("after", 3, "2025-04-21"),
        event("march", day="2025-03-31", source_updated_at="2025-04-30"),
    ]
    assert ask(
        "post_approval_activity",
        "side record_count net_amount last_changed_at",
        events,
        [line("j", -4)],
        period_approvals=approvals,
    ) == [
        ("GL", 1, -4, f"{DAY} 23:00:00"),
        ("SETTLEMENT", 1, 3, "2025-04-21 10:05:00"),
    ]


def test_archive_hash_check_detects_tampering_and_ignores_case(ask):
    rows = [
        archived(),
        archived("case", legal_entity=" NORTH"),
        archived("edit", gl_net=6),
        archived("none", evidence_hash=None),
    ]
    assert ask(
        "archive_hash_check", "invocation_id recomputed_hash", evidence_archive=rows
    ) == [
        (
            "edit",
            sha("2020-01-31|NORTH|USD|5.00|6.00|0.00|PASS|MATCHED|TRUE|TRUE|2|1|FINE."),
        ),
        ("none", rows[0]["evidence_hash"]),
    ]


def test_archive_status_check_flags_inconsistent_statuses(ask):
    rows = [
        archived(),
        archived("both", variance=1),
        archived("one-sided", has_gl_activity=False, variance=None),
        archived("failed", variance_status="FAIL", reconciliation_status=None),
        archived(
            "no activity",
            has_gl_activity=False,
            has_settlement_activity=False,
            reconciliation_status="GL_ONLY",
        ),
    ]
    assert ask(
        "archive_status_check",
        "invocation_id bad_variance_status bad_reconciliation_status",
        evidence_archive=rows,
    ) == [
        ("both", True, True),
        ("failed", True, False),
        ("one-sided", False, True),
    ]


def test_archive_grain_must_be_unique_per_run(ask):
    rows = [
        archived(),
        archived("other"),
        archived(legal_entity="NORTH"),
        archived(currency=None),
        archived(currency=None, gl_net=1),
    ]
    assert ask("archive_grain_check", evidence_archive=rows) == [
        ("run", "2020-01-31", "North", None, 2)
    ]


def test_certified_changes_include_only_runs_after_certification(ask):
    runs = [
        ("draft", 1, "x", "PROVISIONAL"),
        ("signed", 2, "y", "FINAL"),
        ("same", 3, "y", "FINAL"),
        ("changed", 4, "z", "FINAL"),
    ]
    rows = [
        archived(
            invocation_id,
            loaded_at=f"2020-02-0{day}",
            evidence_hash=digest,
            certification_status=status,
        )
        for invocation_id, day, digest, status in runs * 2
    ]
    assert ask("archive_certified_changes", evidence_archive=rows) == [
        (
            "2020-01-31",
            "North",
            "USD",
            "changed",
            "z",
            "signed",
            "2020-02-02 00:00:00",
            "y",
        )
    ]


def test_entire_runs_are_retained_for_seven_calendar_years(ask):
    rows = [
        archived("expired", loaded_at="2019-12-31 23:59"),
        archived("leap", loaded_at="2024-02-29", posting_date=None),
    ] * 2
    rows += [
        archived("last day", loaded_at="2015-01-01", posting_date="2014-12-01"),
        archived("last day", loaded_at="2020-01-01"),
    ]
    assert ask("evidence_retention", evidence_archive=rows) == [
        ("expired", "2026-12-31", 2, "2020-01-31", "2020-01-31", "2027-01-01", 0),
        ("last day", "2027-01-01", 2, "2014-12-01", "2020-01-31", "2030-01-01", 0),
        ("leap", "2031-02-28", 2, None, None, None, 2),
    ]


def test_variance_by_merchant_uses_first_merchant_in_memo(ask):
    events = [event("a"), event("b", 30, merchant_id="mer_2")]
    lines = [
        line("j"),
        line("k", 25, memo="mer_x, mer_2 and mer_1"),
        line("l", 2, memo="MER_2"),
    ]
    assert ask(
        "variance_by_merchant",
        "merchant_id settlement_net gl_net variance",
        events,
        lines,
        [merchant(), merchant("mer_2")],
    ) == [
        (None, 0, 2, -2),
        ("mer_2", 30, 25, 5),
    ]


def test_exceptions_without_documented_resolution_stay_open(ask):
    events = [event("a", 10, "2025-04-14"), event("b", -20, "2025-04-15"), event("c")]
    tickets = [
        make_ticket(1),
        make_ticket(2, "2025-04-14", note=" "),
        make_ticket(3, "2025-04-15", resolved_at=None),
    ]
    assert ask("open_exception_aging", "", events, exception_resolutions=tickets) == [
        ("North", "USD", "HIGH", 2, 30, 1, 17)
    ]


def test_balances_carry_forward_across_inactive_periods(ask):
    events = [
        event("a", day="2025-01-31"),
        event("b", 30, event_type="CHARGEBACK"),
        event("c", None),
    ]
    assert ask("payable_rollforward", "", events, [line("j", 70)]) == [
        ("North", "USD", "2025-01-01", 0, 100, 100, 0, 0, 0, 100, 1),
        ("North", "USD", "2025-04-01", 100, -30, 70, 0, 70, 70, 0, 1),
    ]
    assert ask("merchant_running_balance", "", events) == [
        ("mer_1", "USD", "2025-01-31", 1, 0, 100, 100),
        ("mer_1", "USD", DAY, 2, 100, -30, 70),
    ]


def test_settlement_lifecycle_states(ask):
    events = [event(key, settlement_id=key) for key in "abcd"]
    follow_ups = [
        ("a", "ADJUSTED", -5),
        ("b", "REVERSED", 40),
        ("c", "CHARGEBACK", -100),
        ("d", "REVERSED", 101),
        ("e", "REVERSED", 1),
    ]
    events += [
        event(f"{key}2", net, settlement_id=key, event_type=event_type)
        for key, event_type, net in follow_ups
    ]
    assert ask(
        "settlement_lifecycle",
        "settlement_id returned_net remaining_net lifecycle_state",
        events,
    ) == [
        ("a", 0, 95, "INTACT"),
        ("b", -40, 60, "PARTLY_RETURNED"),
        ("c", -100, 0, "FULLY_RETURNED"),
        ("d", -101, -1, "OVER_RETURNED"),
        ("e", -1, -1, "NEVER_SETTLED"),
    ]


def test_pending_events_are_overdue_after_fourteen_days(ask):
    pending = [
        event("a", 1, "2025-04-17"),
        event("b", 2, "2025-04-16"),
        event("c", 4, event_ts=None),
    ]
    assert ask(
        "pending_exposure",
        "age_band pending_net oldest_event_ts",
        [event("d"), *(row | {"status": "PENDING"} for row in pending)],
    ) == [
        ("EXPECTED", 1, "2025-04-17 10:00:00"),
        ("OVERDUE", 2, "2025-04-16 10:00:00"),
        ("UNDATED", 4, None),
    ]


def test_unmapped_merchant_reasons(ask):
    events = [
        event(str(net), net, merchant_id=key)
        for net, key in enumerate([None, "mer_1", "mer_2", "mer_3"], 1)
    ]
    merchants = [merchant(), merchant("mer_2"), merchant("mer_2", None, "2025-02-01")]
    assert ask(
        "unmapped_merchants",
        "merchant_id reason net_amount",
        events,
        merchants=merchants,
    ) == [
        (None, "NO_MERCHANT_ID", 1),
        ("mer_2", "NO_ENTITY", 3),
        ("mer_3", "UNKNOWN_MERCHANT", 4),
    ]


def test_source_contract_failures_are_reported_per_check(ask):
    events = [event("a", status="final", event_type=None)] * 2 + [
        event("a", source_updated_at="2025-04-30")
    ]
    assert ask(
        "source_contract_failures", "", events, [line("j", entity=None, memo=None)]
    ) == [
        ("journal_entries", "not_null", "entity", "j", None, 1),
        ("settlement_events", "accepted_values", "status", "a", "final", 2),
        ("settlement_events", "not_null", "event_type", "a", None, 2),
    ]


def test_subledger_violations_identify_failing_records(ask):
    assert ask(
        "subledger_violations",
        "",
        [event("a", 1000), event("A", "0.01"), event("b", event_type="ODD")],
    ) == [
        ("settlement_fact", "not_null", "signed_net_amount", "b", None, 1),
        ("settlement_fact", "unique", "settlement_event_key", None, sha("A"), 2),
        ("tieout", "material_variance", "*", sha(f"{DAY}|NORTH|USD"), None, 1),
    ]


def test_interrupted_run_updates_fact_but_not_tieout(ask, monkeypatch):
    recorded_counts = []
    original_record = AppendOnlyLog.record

    def record_spy(log, entry, df):
        if log.location.path.endswith("control_results"):
            recorded_counts.append((entry, df.count()))
        original_record(log, entry, df)

    monkeypatch.setattr(AppendOnlyLog, "record", record_spy)
    events = [event("a"), event("b", 5, "2025-04-28")]
    (before,), (after,) = (
        ask("run_summary", "output_fingerprint", snapshot)[0]
        for snapshot in (events[:1], events)
    )
    assert ask("restart_after_stop", "", events) == [
        ("AFTER_FIRST", 1, 100, 1, before, 1),
        ("AFTER_RETRY", 2, 105, 2, after, 2),
        ("AFTER_STOP", 2, 105, 1, before, 1),
    ]
    ask("replay_proof", "", events)
    assert recorded_counts == [
        (f"close-2025-{run}", 102)
        for run in ("04-24", "05-01-retry", "05-01-1", "05-01-2")
    ]


def test_gated_daily_close_publishes_only_when_checks_pass(ask):
    events = [
        event("a", 5000, "2025-01-20"),
        event("b", 7, "2025-01-28"),
        event("c", 1, merchant_id="unknown"),
    ]
    events.append(event("too late", 20, "2025-01-02", landed_at="2025-01-30"))
    lines = [line("j", day="2025-01-20", currency=None), line("j", day="2025-01-28")]
    daily_results = ask("gated_daily_close", "", events, lines)
    (fingerprint,) = ask("run_summary", "output_fingerprint", events[:2], lines)[0]
    assert daily_results == [
        ("2025-01-25", "FAILED", 1, 2, 1, 5000, None, None, 0),
        ("2025-02-01", "PASSED", 0, 0, 2, 5007, 2, fingerprint, 1),
        ("2025-05-01", "FAILED", 1, 1, 3, 5008, 2, fingerprint, 1),
    ]
