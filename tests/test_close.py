"""Tests for jobs that write to the warehouse: update scope, data preservation and failure recovery."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support import (
    make_approval,
    make_books,
    event,
    make_source_df,
    line,
    merchant,
    make_sources,
    make_ticket,
    collect_tuples,
)
from tiepoint.audit.dictionary import describe_tables
from tiepoint.ledger.books import Books
from tiepoint.plans.certify import certify
from tiepoint.plans.close import build_fact, close, rebuild, read_stored_outputs
from tiepoint.plans.drills import simulate_interrupted_close
from tiepoint.plans.evidence import read_extract, write_extract
from tiepoint.plans.gated import gated_close
from tiepoint.plans.incremental import merge_recent_events
from tiepoint.plans.refresh import apply_changes
from tiepoint.plans.retention import archive_runs, dispose_expired
from tiepoint.plans.warehouse import Run, Warehouse

FIRST, SECOND, THIRD = (
    Run.daily(datetime(2025, 4, 30, 8) + timedelta(days=days)) for days in range(3)
)
LATER_UPDATE = {"source_updated_at": "2025-04-30 12:00"}


def test_full_refresh_preserves_control_results_and_run_log(spark, warehouse):
    close(make_books(spark, [event("a", day="2025-01-01")]), warehouse, FIRST)
    (first_entry,) = warehouse.run_log.read().collect()
    close(
        make_books(spark, [event("b")], [line("j")]),
        warehouse,
        SECOND,
        full_refresh=True,
    )

    assert collect_tuples(warehouse.fact.read(), "event_id") == [("b",)]
    assert collect_tuples(warehouse.tieout.read(), "reconciliation_status") == [
        ("MATCHED",)
    ]
    assert collect_tuples(
        warehouse.control_results.read().groupBy("invocation_id").count(), "count"
    ) == [(102,), (102,)]
    log = warehouse.run_log.read().orderBy("run_started_at_utc").collect()
    assert log[0] == first_entry and [row.matched_count for row in log] == [0, 1]
    assert len(first_entry) == 17
    assert abs(
        first_entry.run_completed_at_utc.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=30)


def test_incremental_merge_includes_lookback_boundary_and_deletes_no_rows(
    spark, warehouse
):
    existing_events = [
        event("newest", source_updated_at="2025-04-22"),
        event("retracted"),
    ]
    build_fact(make_books(spark, existing_events), warehouse)
    new_events = [
        event("at_limit", source_updated_at="2025-04-20"),
        event("too_late", source_updated_at="2025-04-19 23:59:59.999999"),
        event("unstamped", source_updated_at=None),
        event("retracted", status="PENDING", **LATER_UPDATE),
    ]
    merge_recent_events(make_books(spark, existing_events + new_events), warehouse.fact)
    assert collect_tuples(warehouse.fact.read(), "event_id") == [
        ("at_limit",),
        ("newest",),
        ("retracted",),
    ]


def test_merge_into_empty_fact_loads_all_events(spark, warehouse):
    build_fact(make_books(spark), warehouse)
    merge_recent_events(
        make_books(spark, [event("a"), event("b", source_updated_at=None)]),
        warehouse.fact,
    )
    assert warehouse.fact.read().count() == 2


def test_close_overwrites_only_partitions_in_reprocessing_period(spark, warehouse):
    days = ["2025-04-14", "2025-04-15"]
    events = [event(day, day=day) for day in days]
    close(make_books(spark, events), warehouse, FIRST, controls=False)
    older_files = warehouse.tieout.read_dates(days[:1]).inputFiles()
    close(
        make_books(spark, events, [line(day, day=day) for day in days]),
        warehouse,
        SECOND,
        controls=False,
    )

    assert collect_tuples(
        warehouse.tieout.read(), "posting_date", "reconciliation_status"
    ) == [
        ("2025-04-14", "SETTLEMENT_ONLY"),
        ("2025-04-15", "MATCHED"),
    ]
    assert warehouse.tieout.read_dates(days[:1]).inputFiles() == older_files
    assert warehouse.fact.version() == 1


def test_refresh_updates_only_changed_dates_and_recovers_from_interruption(
    spark, warehouse, monkeypatch
):
    days = [f"2025-01-0{number}" for number in range(1, 9)]
    history = make_sources(
        spark,
        [
            event("quiet", day=days[0]),
            event("retracted", day=days[1]),
            event("moved", day=days[2]),
            event("reassigned", day=days[4], merchant_id="mer_2"),
        ],
        [line("moved", day=days[5]), line("quiet", day=days[0])],
        [merchant(), merchant("mer_2")],
    )
    changes = make_sources(
        spark,
        [
            event("quiet", day=days[0]),
            event("quiet", 1, days[7], source_updated_at="2024-01-01"),
            event("retracted", day=days[1], status="PENDING", **LATER_UPDATE),
            event("moved", day=days[3]),
        ],
        [line("moved", day=days[6])],
        [
            merchant(updated_at="2025-02-01", merchant_name="Renamed"),
            merchant("mer_2", "South", "2025-02-01"),
        ],
    )
    rebuild(Books(history), warehouse, FIRST)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.tieout, "replace_dates", raise_interrupted)
        apply_changes(history, changes, warehouse, SECOND)

    assert apply_changes(history, changes, warehouse, THIRD) == set(days[1:7])
    rebuilt = Books(history.plus(changes))
    assert collect_tuples(warehouse.fact.read()) == collect_tuples(
        rebuilt.settlement_fact
    )
    assert collect_tuples(warehouse.tieout.read()) == collect_tuples(rebuilt.tieout)


def test_failed_gated_close_preserves_tieout_and_run_log(spark, warehouse):
    first_outcomes = gated_close(
        make_books(spark, [event("a", 5000, status="final")]), warehouse, FIRST
    )
    assert all(outcome.passed for outcome in first_outcomes)

    second_outcomes = gated_close(
        make_books(spark, [event("a"), event("b", merchant_id="mer_9")]),
        warehouse,
        SECOND,
    )
    assert second_outcomes[-2:] == [
        ("settlement_fact", "FAILED", 1, 2),
        ("tieout", "SKIPPED", None, 1),
    ]
    assert collect_tuples(warehouse.tieout.read(), "settlement_net") == [(5000,)]
    assert warehouse.run_log.read().count() == 1


def test_daily_runs_and_backfills_preserve_certified_periods(spark, warehouse):
    merchants = [merchant(), merchant("mer_2", "South")]
    events = [
        event("north", day="2025-04-02"),
        event("south", merchant_id="mer_2"),
        event("march", day="2025-03-01"),
    ]
    rebuild(make_books(spark, events, [], merchants), warehouse, FIRST)
    hashes = collect_tuples(warehouse.tieout.read(), "evidence_hash")

    approvals = make_source_df(
        spark,
        "period_approvals",
        [make_approval("2025-04-01"), make_approval("2025-04-01", "South")],
    )
    tickets = [
        make_ticket(1, "2025-04-02", currency="usd"),
        make_ticket(2, legal_entity="South", note=" "),
        make_ticket(3, "2025-03-01"),
    ]
    certify(
        warehouse, make_source_df(spark, "exception_resolutions", tickets), approvals
    )
    certify(warehouse, make_source_df(spark, "exception_resolutions", []), approvals)
    assert collect_tuples(warehouse.tieout.read(), "evidence_hash") == hashes
    certified_df = warehouse.periods.read().filter("certification_status = 'FINAL'")
    assert collect_tuples(certified_df, "legal_entity", "period_start") == [
        ("North", "2025-04-01")
    ]

    events += [
        event("north_late", **LATER_UPDATE),
        event("south_late", merchant_id="mer_2", **LATER_UPDATE),
    ]
    for run, full_refresh in [(SECOND, False), (THIRD, True)]:
        close(
            make_books(spark, events, [], merchants),
            warehouse,
            run,
            full_refresh=full_refresh,
            controls=False,
        )
        assert collect_tuples(
            warehouse.tieout.read(),
            "posting_date",
            "legal_entity",
            "variance",
            "certification_status",
        ) == [
            ("2025-03-01", "North", 100, "PROVISIONAL"),
            ("2025-04-02", "North", 100, "FINAL"),
            ("2025-04-20", "South", 200, "PROVISIONAL"),
        ]
    columns = (
        "invocation_id",
        "posting_date",
        "legal_entity",
        "currency",
        "change_kind",
        "settlement_adjustment",
    )
    assert collect_tuples(warehouse.withheld_changes.read(), *columns) == [
        (SECOND.invocation_id, "2025-04-20", "North", "USD", "ADDED", 100)
    ]


def test_withheld_changes_track_settlement_and_gl_and_clear_when_reverted(
    spark, warehouse
):
    events = [event("a", day="2025-03-02"), event("b")]
    lines = [line("j", day="2025-03-02"), line("k")]
    rebuild(make_books(spark, events, lines), warehouse, FIRST)
    approvals = make_source_df(
        spark,
        "period_approvals",
        [make_approval("2025-03-01"), make_approval("2025-04-01")],
    )
    certify(warehouse, make_source_df(spark, "exception_resolutions", []), approvals)

    def read_withheld_changes() -> list[tuple]:
        net_cols = [
            f"{side}_net_{suffix}"
            for side in ("settlement", "gl")
            for suffix in ("before", "after")
        ]
        return collect_tuples(
            warehouse.withheld_changes.read(),
            "posting_date",
            *net_cols,
            "gl_entry_count_after",
            "needs_booking",
        )

    events = [*events, event("late", 30, "2025-03-02")]
    lines = [*lines, line("late", 30, "2025-03-02")]
    rebuild(make_books(spark, events, [*lines, line("nothing", 0)]), warehouse, SECOND)
    march = ("2025-03-02", 100, 130, 100, 130, 2, True)
    april = ("2025-04-20", 100, 100, 100, 100, 2, False)
    assert read_withheld_changes() == [march, april]
    close(make_books(spark, events, lines), warehouse, THIRD, controls=False)
    assert read_withheld_changes() == [march]


def test_resubmitted_run_does_not_duplicate_audit_records(
    spark, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.run_log, "record", raise_interrupted)
        close(make_books(spark, [event("a")]), warehouse, FIRST)
    close(make_books(spark, [event("a")]), warehouse, FIRST)
    close(
        make_books(spark, [event("a"), event("b")]), warehouse, FIRST, full_refresh=True
    )
    tables = (warehouse.run_log, warehouse.control_results, warehouse.fact)
    assert [table.read().count() for table in tables] == [1, 102, 1]
    with pytest.raises(RuntimeError, match="nothing to cut off"):
        simulate_interrupted_close(make_books(spark), warehouse, FIRST)


def test_updates_and_full_refreshes_preserve_column_descriptions(spark, warehouse):
    for run, events in zip(
        (FIRST, SECOND, THIRD),
        ([], [event("a", merchant_id=None)], [event("b")]),
        strict=True,
    ):
        close(
            make_books(spark, events),
            warehouse,
            run,
            full_refresh=run is THIRD,
            controls=False,
        )
        entries = {
            row[:2]: row
            for row in describe_tables(
                read_stored_outputs(Warehouse(warehouse.root))
            ).collect()
        }
        assert (
            len(
                {
                    (relation, row.description.strip())
                    for (relation, _), row in entries.items()
                }
            )
            == 47
        )
        entity_entry = entries["settlement_fact", "legal_entity"]
        assert (entity_entry.row_count, entity_entry.null_count) == (
            len(events),
            run is SECOND,
        )
    assert (
        entries["tieout", "variance_status"].check_names == "accepted_values,not_null"
    )
    assert entries["tieout", "variance_pct_of_gl"][2::2] == ("double", None, 1)
    parquet_df = spark.read.parquet(warehouse.fact.read().inputFiles()[0])
    assert all(field.metadata["comment"] for field in parquet_df.schema)


def test_evidence_extract_cannot_be_overwritten(spark, warehouse):
    write_extract(warehouse, make_books(spark, [event("a")]).tieout, FIRST)
    with pytest.raises(FileExistsError):
        write_extract(warehouse, make_books(spark, [event("a", 1)]).tieout, FIRST)
    assert collect_tuples(
        read_extract(warehouse, FIRST.invocation_id), "settlement_net"
    ) == [(100,)]
    assert collect_tuples(
        read_extract(warehouse, FIRST.invocation_id, "summary"), "row_count"
    ) == [(1,)]


@pytest.mark.parametrize("invocation_id", ["", "..", "a/b", "_hidden"])
def test_rejects_path_unsafe_invocation_id(invocation_id):
    with pytest.raises(ValueError, match="invocation id"):
        Run(invocation_id, date(2025, 5, 1), datetime(2025, 5, 1))


def test_retention_is_idempotent_and_recovers_from_interruption(
    spark, warehouse, monkeypatch
):
    runs = [
        {"invocation_id": day, "loaded_at": f"2020-01-{day}", "variance": 1}
        for day in ("10", "20")
    ]
    evidence = make_source_df(spark, "evidence_archive", runs * 2)
    archive_runs(warehouse, evidence)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.archive, "amend", raise_interrupted)
        dispose_expired(warehouse, date(2027, 1, 15))
    for _ in range(2):
        dispose_expired(warehouse, date(2027, 1, 20))
        archive_runs(warehouse, evidence)
    assert collect_tuples(
        warehouse.disposals.read(), "invocation_id", "archived_rows", "disposed_on"
    ) == [("10", 2, "2027-01-15")]
    assert collect_tuples(
        warehouse.archive.read(), *evidence.columns
    ) == collect_tuples(evidence.filter("invocation_id = '20'"))
