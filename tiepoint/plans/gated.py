"""The close with blocking controls: relations downstream of a relation with errors are skipped."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tiepoint.controls.checks import ERROR
from tiepoint.controls.declared import STAGING_CHECKS
from tiepoint.ledger.books import Books
from tiepoint.operators.frames import create_literal_df, union_by_name
from tiepoint.plans.close import check_now, record_controls, store_fact, store_tieout
from tiepoint.plans.evidence import log_run
from tiepoint.plans.warehouse import Run, Warehouse
from tiepoint.sources.scratch import ScratchDirectory
from tiepoint.sources.tables import Table

PASSED = "PASSED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
_OUTCOME_SCHEMA = "step int, model_name string, outcome string, failed_controls bigint, row_count bigint"


class BuildOutcome(NamedTuple):
    """The result for one relation in a gated build."""

    model_name: str
    outcome: str
    failed_controls: int | None = None
    row_count: int | None = None

    @property
    def passed(self) -> bool:
        """Whether downstream relations may be built."""
        return self.outcome == PASSED


def gated_close(
    books: Books, warehouse: Warehouse, run: Run, *, full_refresh: bool = False
) -> list[BuildOutcome]:
    """Run the close with blocking controls, then record and return each relation's outcome.

    Missing tables are built in full and existing ones are updated incrementally, unless ``full_refresh`` is set. Only
    errors on derived relations block; warnings and defects in the raw sources do not. A skipped table keeps its
    existing rows, and the run is logged only if the tie-out was written. Rerunning a completed invocation id writes
    nothing and returns its recorded outcomes.
    """
    if not warehouse.build_outcomes.has(run.invocation_id):
        with ScratchDirectory(warehouse.spark) as scratch:
            outcomes, results = _build(
                books.held(scratch), warehouse, run, full_refresh
            )
        record_controls(results, warehouse, run)
        if outcomes[-1].outcome != SKIPPED:
            log_run(warehouse, run)
        outcome_rows = [(step, *outcome) for step, outcome in enumerate(outcomes)]
        outcomes_df = create_literal_df(warehouse.spark, outcome_rows, _OUTCOME_SCHEMA)
        warehouse.build_outcomes.record(run.invocation_id, run.stamp(outcomes_df))
    recorded_rows = (
        warehouse.build_outcomes.read(run.invocation_id)
        .select("step", *BuildOutcome._fields)
        .collect()
    )
    return [BuildOutcome(*fields) for _, *fields in sorted(recorded_rows)]


def _build(
    books: Books, warehouse: Warehouse, run: Run, full_refresh: bool
) -> tuple[list[BuildOutcome], DataFrame]:
    """Build the relations, returning their outcomes in build order and the results of the controls that ran."""
    results = []

    def run_checks(**relations: DataFrame) -> list[BuildOutcome]:
        results.append(check_now(relations, books.policy))
        return _get_outcomes(results[-1], list(relations))

    def get_view_outcome(
        name: str, upstream_passed: bool, count_rows: Callable[[], int]
    ) -> BuildOutcome:
        return (
            BuildOutcome(name, PASSED, 0, count_rows())
            if upstream_passed
            else BuildOutcome(name, SKIPPED)
        )

    events, journal, merchants = run_checks(**books.by_name(*STAGING_CHECKS))
    signed = get_view_outcome(
        "signed_events", events.passed and merchants.passed, books.final_events.count
    )
    payable = get_view_outcome(
        "payable_entries", journal.passed, books.payable_entries.count
    )
    history = get_view_outcome(
        "entity_history_current", merchants.passed, lambda: merchants.row_count
    )

    if signed.passed:
        store_fact(books, warehouse, full_refresh)
        (fact,) = run_checks(settlement_fact=warehouse.fact.read())
    else:
        fact = _get_skipped_outcome("settlement_fact", warehouse.fact)

    if fact.passed and payable.passed:
        store_tieout(books, warehouse, run, full_refresh)
        (tieout,) = run_checks(tieout=warehouse.tieout.read())
    else:
        tieout = _get_skipped_outcome("tieout", warehouse.tieout)
    return [
        events,
        journal,
        merchants,
        signed,
        payable,
        history,
        fact,
        tieout,
    ], union_by_name(results)


def _get_outcomes(results: DataFrame, relation_names: list[str]) -> list[BuildOutcome]:
    relation_stats = results.groupBy("relation_name").agg(
        count_if(col("status") == ERROR), F.max("checked_rows")
    )
    outcomes_by_name = {
        name: BuildOutcome(
            name, FAILED if error_count else PASSED, error_count, row_count
        )
        for name, error_count, row_count in relation_stats.collect()
    }
    return [outcomes_by_name[name] for name in relation_names]


def _get_skipped_outcome(name: str, table: Table) -> BuildOutcome:
    return BuildOutcome(
        name, SKIPPED, row_count=table.read().count() if table.exists() else None
    )
