"""Tests for how many times the jobs scan their inputs. All records, including the malformed ones, are synthetic."""

import pytest

from tests.support import event, line, merchant, collect_tuples, work_done, write_tables
from tiepoint.controls.checks import (
    WARN,
    accepted_values,
    fail_above_pct,
    evaluate_checks,
    fail_if,
    not_null,
    unique,
)
from tiepoint.ledger.books import Books
from tiepoint.plans.close import close, rebuild
from tiepoint.plans.drills import simulate_interrupted_close
from tiepoint.plans.warehouse import Run
from tiepoint.schedule import CLOSE, EARLIER_BUILD
from tiepoint.sources.scratch import ScratchDirectory

ROWS = 3000


@pytest.mark.parametrize(("by_hashes", "scans"), [(False, 1), (True, 2)])
def test_all_check_types_share_a_scan(spark, by_hashes, scans):
    df = spark.range(ROWS).selectExpr("nullif(id, 0) AS key", "string(id % 3) AS code")
    checks = {"rows": [not_null("key"), unique("key"), accepted_values("code", ["0"])]}
    with ScratchDirectory(spark) as scratch, work_done(spark) as metrics:
        failures = collect_tuples(
            evaluate_checks({"rows": df}, checks, scratch if by_hashes else None),
            "check_name",
            "failures",
        )
    assert failures == [("accepted_values", 2), ("not_null", 1), ("unique", 0)]
    assert metrics["read"] // ROWS == scans


@pytest.mark.parametrize("by_hashes", [False, True])
def test_checks_handle_nulls_duplicates_and_empty_relations(spark, by_hashes):
    values = [
        ("1", "ok"),
        ("1", "ok"),
        ("", "0,1"),
        ("", ""),
        (None, None),
        (None, None),
        ("2", "11"),
    ]
    dirty_df = spark.createDataFrame(values, "key string, code string")
    relations = {
        "odd": dirty_df,
        "single": dirty_df.filter("key = '2'"),
        "empty": dirty_df.filter("key = 'absent'"),
    }
    checks = {
        "odd": [
            not_null("key"),
            *(fail_if(f"rule_{i}", "false") for i in range(1, 11)),
            fail_if("blank", "key = ''", WARN),
            unique("key"),
            accepted_values("code", ["ok"]),
            fail_above_pct("above", "code IS NULL", 28.5),
            fail_above_pct("below", "code IS NULL", 28.6),
        ],
        "single": [accepted_values("code", ["ok"])],
        "empty": [not_null("key"), unique("key"), fail_above_pct("share", "true", 0)],
    }
    with ScratchDirectory(spark) as scratch:
        results = collect_tuples(
            evaluate_checks(relations, checks, scratch if by_hashes else None)
        )
    assert len(results) == 20
    assert {(name, *rest) for name, _, _, *rest in results if rest[-1] == "pass"} == {
        ("empty", 0, 0, "pass"),
        ("odd", 7, 0, "pass"),
    }
    assert [result for result in results if result[-1] != "pass"] == [
        ("odd", "above", "*", 7, 1, "error"),
        ("odd", "accepted_values", "code", 7, 3, "error"),
        ("odd", "blank", "*", 7, 2, "warn"),
        ("odd", "not_null", "key", 7, 2, "error"),
        ("odd", "unique", "key", 7, 2, "error"),
        ("single", "accepted_values", "code", 1, 1, "error"),
    ]


def test_interrupted_close_defers_controls_to_retry(spark, tmp_path, warehouse):
    day = "2025-04-28"
    history = [event(str(i), day="2025-01-10") for i in range(ROWS)] + [event("newest")]
    new_events = [
        event("twice", day=day),
        event("twice", day=day),
        event(None, day=day, merchant_id=None),
    ]
    lines = [line("twice", day=day), line("twice", day=day)]
    tables = {
        "settlement_events": history + new_events,
        "journal_entries": lines,
        "merchants": [merchant()],
    }
    books = Books.read(spark, write_tables(tmp_path / "sources", **tables))
    rebuild(
        Books(books.sources.landed_before(EARLIER_BUILD)),
        warehouse,
        Run.daily(EARLIER_BUILD),
    )

    with work_done(spark) as metrics:
        simulate_interrupted_close(books, warehouse, Run.daily(CLOSE))
    # The merge scans the single events file and the fact table's key index.
    assert metrics["read"] // ROWS == 2
    assert not warehouse.control_results.exists() and not warehouse.run_log.exists()

    close(books, warehouse, Run.daily(CLOSE))
    assert collect_tuples(warehouse.tieout.read()) == collect_tuples(books.tieout)
    results_df = warehouse.control_results.read()
    assert results_df.count() == 102
    id_errors_df = results_df.filter(
        "status = 'error' AND column_name IN ('event_id', 'je_id')"
    )
    assert collect_tuples(
        id_errors_df, "relation_name", "check_name", "checked_rows", "failures"
    ) == [
        ("journal_entries", "unique", 2, 1),
        ("settlement_events", "not_null", ROWS + 4, 1),
        ("settlement_fact", "not_null", ROWS + 3, 1),
        ("staged_events", "not_null", ROWS + 3, 1),
    ]
