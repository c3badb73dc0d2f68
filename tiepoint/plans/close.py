"""The daily close: write the event fact and tie-out tables, evaluate the controls, and log the run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiepoint.concurrency import run_concurrently
from tiepoint.controls.checks import evaluate_checks
from tiepoint.controls.declared import STAGING_CHECKS, declared_checks
from tiepoint.ledger.books import Books
from tiepoint.ledger.subledger import (
    materialize_entity_lookup,
    sign_events,
    sign_events_by_date,
    to_fact,
)
from tiepoint.ledger.tieout import tie_out
from tiepoint.operators.frames import union_by_name
from tiepoint.plans.certify import preserve_certified_rows
from tiepoint.plans.evidence import log_run
from tiepoint.plans.incremental import merge_recent_events, merge_recent_grains
from tiepoint.plans.warehouse import Run, Warehouse
from tiepoint.policy import DEFAULT_POLICY, Policy
from tiepoint.sources.files import Location
from tiepoint.sources.schemas import EVENTS, FEED_SCHEMAS, JOURNAL, MERCHANTS
from tiepoint.sources.scratch import ScratchDirectory, checkpoint


def run_close(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    run: Run,
    *,
    policy: Policy = DEFAULT_POLICY,
    **options: bool,
) -> Warehouse:
    """Run :func:`close` with ``options`` on the landed Parquet tables in ``source_dir``, writing to ``output_dir``."""
    warehouse = Warehouse(Location(spark, output_dir))
    close(Books.read(spark, source_dir, policy), warehouse, run, **options)
    return warehouse


def close(
    books: Books,
    warehouse: Warehouse,
    run: Run,
    *,
    full_refresh: bool = False,
    controls: bool = True,
) -> None:
    """Update the fact and tie-out incrementally, or rebuild both if they are missing or ``full_refresh`` is set.

    The run is logged last, so an interrupted run is recovered by rerunning it. A run whose invocation id is
    already logged is a no-op.

    Failed controls are recorded but do not block; see :mod:`tiepoint.plans.gated` for the blocking variant.
    """
    if warehouse.run_log.has(run.invocation_id):
        return
    needs_rebuild = full_refresh or not warehouse.is_built()
    if controls:
        record_controls(
            _store_and_check(books, warehouse, run, needs_rebuild), warehouse, run
        )
    else:
        store_fact(books, warehouse, needs_rebuild)
        store_tieout(books, warehouse, run, needs_rebuild)
    log_run(warehouse, run)


def store_fact(books: Books, warehouse: Warehouse, force_rebuild: bool = False) -> None:
    """Update the fact table incrementally, or rebuild it if it is missing or ``force_rebuild`` is set."""
    if force_rebuild or not warehouse.fact.exists():
        build_fact(books, warehouse)
    else:
        merge_recent_events(books, warehouse.fact)


def store_tieout(
    books: Books, warehouse: Warehouse, run: Run, force_rebuild: bool = False
) -> None:
    """Update the tie-out table incrementally, or rebuild it if it is missing or ``force_rebuild`` is set."""
    write_tieout = (
        build_tieout
        if force_rebuild or not warehouse.tieout.exists()
        else merge_recent_grains
    )
    write_tieout(books, warehouse, run)


def rebuild(books: Books, warehouse: Warehouse, run: Run) -> None:
    """Rebuild the fact and tie-out tables from all source rows."""
    with ScratchDirectory(warehouse.spark) as scratch:
        books = books.held(scratch)
        build_fact(books, warehouse)
        build_tieout(books, warehouse, run)


def build_fact(books: Books, warehouse: Warehouse) -> None:
    """Rebuild and overwrite the fact table."""
    with ScratchDirectory(warehouse.spark) as scratch:
        signed_events = sign_events_by_date(
            books.held(scratch, [EVENTS]).staged_events, books.staged_merchants, scratch
        )
        warehouse.fact.replace(signed_events, finish=to_fact, shuffle=False)


def prepare_signed_events(books: Books, scratch: ScratchDirectory) -> DataFrame:
    """Return the signed events, materializing their inputs in ``scratch`` to minimize shuffling."""
    return sign_events(
        books.held(scratch, [EVENTS]).staged_events,
        materialize_entity_lookup(books.staged_merchants, scratch),
    )


def build_tieout(books: Books, warehouse: Warehouse, run: Run) -> None:
    """Rebuild the tie-out table from the stored fact table, leaving certified periods unchanged."""
    tieout = tie_out(
        warehouse.fact.read(),
        books.payable_entries,
        books.policy.high_priority_variance,
    )
    warehouse.tieout.replace(
        preserve_certified_rows(warehouse, tieout, run),
        label=books.sources.last_landing(JOURNAL),
    )


def check_close(books: Books, warehouse: Warehouse, run: Run) -> DataFrame:
    """Evaluate every declared control, then record and return the results.

    Checks the stored fact and tie-out tables if they exist, and otherwise computes them from the sources.
    """
    outputs = (
        read_stored_outputs(warehouse)
        if warehouse.is_built()
        else books.by_name("settlement_fact", "tieout")
    )
    # Check the derived relations in a single query so that they share the deduplication step.
    raw = books.sources.by_name()
    derived = books.by_name(*STAGING_CHECKS) | outputs
    results = union_by_name(
        run_concurrently(
            warehouse.spark,
            *(
                partial(check_now, relations, books.policy)
                for relations in (raw, derived)
            ),
        )
    )
    record_controls(results, warehouse, run)
    return results


def check_now(relations: dict[str, DataFrame], policy: Policy) -> DataFrame:
    """Eagerly evaluate the controls declared for ``relations`` and return the checkpointed results."""
    return checkpoint(evaluate_checks(relations, declared_checks(policy)))


def record_controls(results: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Store a run's control results, unless its invocation id has some already."""
    warehouse.control_results.record(run.invocation_id, run.stamp(results))


def read_stored_outputs(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the fact and tie-out tables, keyed by the relation names that their controls use."""
    return {"settlement_fact": warehouse.fact.read(), "tieout": warehouse.tieout.read()}


def _store_and_check(
    books: Books, warehouse: Warehouse, run: Run, force_rebuild: bool
) -> DataFrame:
    """Write both tables, then evaluate all controls and return the results.

    Controls run last because they scan the full history and are only recorded if the writes succeed.
    """

    def check_tieout() -> DataFrame:
        return check_now({"tieout": warehouse.tieout.read()}, books.policy)

    def check_fact() -> DataFrame:
        relations = {"settlement_fact": warehouse.fact.read()}
        return checkpoint(
            evaluate_checks(relations, declared_checks(books.policy), scratch)
        )

    def check_inputs() -> DataFrame:
        return check_now(_get_control_inputs(books.held(scratch)), books.policy)

    with ScratchDirectory(warehouse.spark) as scratch:
        # Writes and controls share the deduplicated feeds: a rebuild needs all, an incremental update only merchants.
        books = books.held(scratch, FEED_SCHEMAS if force_rebuild else [MERCHANTS])
        store_fact(books, warehouse, force_rebuild)
        store_tieout(books, warehouse, run, force_rebuild)
        return union_by_name(
            run_concurrently(warehouse.spark, check_tieout, check_fact, check_inputs)
        )


def _get_control_inputs(books: Books) -> dict[str, DataFrame]:
    return books.sources.by_name() | books.by_name(*STAGING_CHECKS)
