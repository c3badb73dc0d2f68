"""Query entry points that run a write job on a folder of source tables and return its output.

Each call uses a new warehouse in the shared scratch directory, which exists for the lifetime of the application.
Earlier runs are replayed using ``landed_at``: a run only reads the rows that landed before it started.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tiepoint.audit.comparison import detect_fact_drift
from tiepoint.audit.dictionary import describe_tables
from tiepoint.audit.summary import replay_fingerprint
from tiepoint.controls.checks import summarize_results
from tiepoint.ledger.books import Books
from tiepoint.ledger.subledger import to_fact
from tiepoint.ledger.tieout import GRAIN
from tiepoint.operators.frames import union_by_name, union_with_label
from tiepoint.plans import incremental
from tiepoint.plans.certify import certify
from tiepoint.plans.close import (
    prepare_signed_events,
    build_fact,
    check_close,
    close,
    rebuild,
    run_close,
    read_stored_outputs,
)
from tiepoint.plans.drills import simulate_interrupted_close, summarize_stored_state
from tiepoint.plans.evidence import read_extract, write_extract
from tiepoint.plans.gated import FAILED, PASSED, SKIPPED, gated_close
from tiepoint.plans.loading import load_extracts, load_feed, snapshot_merchants
from tiepoint.plans.refresh import apply_changes
from tiepoint.plans.retention import (
    archive_runs,
    dispose_expired,
    build_retention_register,
)
from tiepoint.plans.warehouse import Run, Warehouse
from tiepoint.schedule import (
    CLOSE,
    EARLIER_BUILD,
    EARLIER_DAILY_RUNS,
    EARLIER_GATED_RUNS,
    JANUARY_CLOSE,
    MERCHANT_SNAPSHOTS,
    RETENTION_PASSES,
)
from tiepoint.sources.extracts import audit_load
from tiepoint.sources.raw import Sources, read_table
from tiepoint.sources.scratch import ScratchDirectory, checkpoint

_RESULT_COLUMNS = (
    "tieout_key",
    *GRAIN,
    "settlement_net",
    "gl_net",
    "variance",
    "reconciliation_status",
    "settlement_event_count",
    "gl_entry_count",
    "evidence_hash",
)


def payable_tieout_build(
    spark: SparkSession, folder: str, *, now: datetime = CLOSE
) -> DataFrame:
    """Run the initial close, writing the fact table, tie-out, control results and run log. Return the tie-out."""
    return run_close(
        spark, folder, ScratchDirectory(spark).path, Run.daily(now)
    ).tieout.read()


def incremental_tieout_build(
    spark: SparkSession,
    folder: str,
    *,
    earlier: datetime = EARLIER_BUILD,
    now: datetime = CLOSE,
) -> DataFrame:
    """Return the tie-out after a full close at ``earlier`` and an incremental daily close at ``now``."""
    return _replay_closes(spark, folder, [earlier], now).tieout.read()


def daily_run_log(
    spark: SparkSession,
    folder: str,
    *,
    earlier: Sequence[datetime] = EARLIER_DAILY_RUNS,
    now: datetime = CLOSE,
) -> DataFrame:
    """Return the run log after consecutive daily closes, excluding environment-specific and wall-clock columns."""
    run_log = _replay_closes(spark, folder, earlier, now).run_log.read()
    return run_log.drop(
        "run_completed_at_utc",
        "created_at_utc",
        "target_name",
        "target_schema",
        "model_relation",
    )


def replay_proof(
    spark: SparkSession, folder: str, *, now: datetime = CLOSE
) -> DataFrame:
    """Run the close twice on the same sources to verify idempotency. The returned tie-out fingerprints must match."""
    books = Books.read(spark, folder)
    warehouse = _create_scratch_warehouse(spark)
    run = Run.daily(now)
    fingerprints = []
    for run_no in (1, 2):
        close(
            books,
            warehouse,
            replace(run, invocation_id=f"{run.invocation_id}-{run_no}"),
        )
        fingerprints.append(
            replay_fingerprint(warehouse.tieout.read()).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return union_by_name(fingerprints)


def restart_after_stop(
    spark: SparkSession,
    folder: str,
    *,
    earlier: datetime = EARLIER_BUILD,
    now: datetime = CLOSE,
) -> DataFrame:
    """Summarize the warehouse state after an initial close, an interrupted daily close and its retry."""
    sources = Sources.read(spark, folder)
    warehouse = _create_scratch_warehouse(spark)
    run = Run.daily(now)
    state_by_stage = {}
    close(Books(sources.landed_before(earlier)), warehouse, Run.daily(earlier))
    state_by_stage["AFTER_FIRST"] = checkpoint(summarize_stored_state(warehouse))
    simulate_interrupted_close(Books(sources), warehouse, run)
    state_by_stage["AFTER_STOP"] = checkpoint(summarize_stored_state(warehouse))
    retry_run = replace(run, invocation_id=f"{run.invocation_id}-retry")
    state_by_stage["AFTER_RETRY"] = summarize_stored_state(
        run_close(spark, folder, warehouse.root.path, retry_run)
    )
    return union_with_label(state_by_stage, "stage")


def gated_build(
    spark: SparkSession,
    folder: str,
    *,
    earlier: datetime = JANUARY_CLOSE,
    now: datetime = CLOSE,
) -> DataFrame:
    """Run two full builds with blocking controls in the same warehouse and return each relation's outcome."""
    sources = Sources.read(spark, folder)
    warehouse = _create_scratch_warehouse(spark)
    first_run = Run.daily(earlier)
    gated_close(
        Books(sources.landed_before(earlier)), warehouse, first_run, full_refresh=True
    )
    gated_close(Books(sources), warehouse, Run.daily(now), full_refresh=True)
    run_no = (
        when(col("invocation_id") == first_run.invocation_id, 1)
        .otherwise(2)
        .alias("run_no")
    )
    return warehouse.build_outcomes.read().select(
        run_no, "model_name", "outcome", "failed_controls", "row_count"
    )


def gated_daily_close(
    spark: SparkSession,
    folder: str,
    *,
    earlier: Sequence[datetime] = EARLIER_GATED_RUNS,
    now: datetime = CLOSE,
) -> DataFrame:
    """Run daily closes with blocking controls and return the outcome and warehouse state for each run date.

    A duplicate start time represents a resubmitted run.
    """
    sources = Sources.read(spark, folder)
    warehouse = _create_scratch_warehouse(spark)
    results_by_date = {}
    for started_at, run_sources in [
        *((ts, sources.landed_before(ts)) for ts in earlier),
        (now, sources),
    ]:
        outcomes = gated_close(Books(run_sources), warehouse, Run.daily(started_at))
        statuses = [outcome.outcome for outcome in outcomes]
        results_by_date[started_at.date()] = checkpoint(
            summarize_stored_state(warehouse)
        ).select(
            lit(started_at.date()).alias("run_date"),
            lit(FAILED if FAILED in statuses else PASSED).alias("outcome"),
            lit(sum(outcome.failed_controls or 0 for outcome in outcomes))
            .cast("bigint")
            .alias("failed_controls"),
            lit(statuses.count(SKIPPED)).cast("bigint").alias("skipped_models"),
            "*",
        )
    return union_by_name(results_by_date.values())


def subledger_catalog(
    spark: SparkSession, folder: str, *, now: datetime = CLOSE
) -> DataFrame:
    """Run a close and return the data dictionary of the stored fact and tie-out tables."""
    return describe_tables(
        read_stored_outputs(
            run_close(spark, folder, ScratchDirectory(spark).path, Run.daily(now))
        )
    )


def control_suite(
    spark: SparkSession, folder: str, *, now: datetime = CLOSE
) -> DataFrame:
    """Record the result of every declared control, and summarize the results per relation."""
    warehouse = _create_scratch_warehouse(spark)
    check_close(Books.read(spark, folder), warehouse, Run.daily(now))
    return summarize_results(warehouse.control_results.read())


def settlement_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the event-level subledger, partitioned by accounting date."""
    warehouse = _create_scratch_warehouse(spark)
    build_fact(Books.read(spark, folder), warehouse)
    return warehouse.fact.read()


def incremental_fact_merge(
    spark: SparkSession, folder: str, *, earlier: datetime = EARLIER_BUILD
) -> DataFrame:
    """Build the fact table as of ``earlier``, then merge events updated since its watermark minus the lookback."""
    sources = Sources.read(spark, folder)
    warehouse = _create_scratch_warehouse(spark)
    build_fact(Books(sources.landed_before(earlier)), warehouse)
    incremental.merge_recent_events(Books(sources), warehouse.fact)
    return warehouse.fact.read()


def high_watermark_slice(
    spark: SparkSession, folder: str, *, earlier: datetime = EARLIER_BUILD
) -> DataFrame:
    """Return the rows that a daily run would merge into the fact table built at ``earlier`` (dry run)."""
    sources = Sources.read(spark, folder)
    earlier_events = Books(sources.landed_before(earlier)).final_events
    (watermark,) = earlier_events.selectExpr("STRING(max(source_updated_at))").first()
    return incremental.get_events_since_watermark(Books(sources), watermark)


def reprocess_window_slice(
    spark: SparkSession, folder: str, *, run_date: date = CLOSE.date()
) -> DataFrame:
    """Return the tie-out for the posting dates that a daily run on ``run_date`` would recompute (dry run)."""
    books = Books.read(spark, folder)
    return incremental.tie_out_since(
        books,
        books.settlement_fact,
        incremental.get_reprocess_start_date(books, run_date),
    )


def fact_drift_audit(
    spark: SparkSession, folder: str, *, earlier: datetime = EARLIER_BUILD
) -> DataFrame:
    """Return the differences between a full rebuild and the fact table updated incrementally since ``earlier``."""
    stored_fact = incremental_fact_merge(spark, folder, earlier=earlier)
    return detect_fact_drift(
        stored_fact,
        to_fact(
            prepare_signed_events(Books.read(spark, folder), ScratchDirectory(spark))
        ),
    )


def changed_grain_refresh(
    spark: SparkSession,
    folder: str,
    *,
    earlier: datetime = EARLIER_BUILD,
    now: datetime = CLOSE,
) -> DataFrame:
    """Build the tie-out as of ``earlier``, then apply all changes that have landed since."""
    sources = Sources.read(spark, folder)
    warehouse = _create_scratch_warehouse(spark)
    history = sources.landed_before(earlier)
    rebuild(Books(history), warehouse, Run.daily(earlier))
    apply_changes(history, sources.landed_since(earlier), warehouse, Run.daily(now))
    return warehouse.tieout.read().select(*_RESULT_COLUMNS, "tieout_fingerprint")


def certify_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tie-out and certify each approved month that has no unresolved exceptions."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.tieout.replace(Books.read(spark, folder).tieout)
    _certify(warehouse, folder)
    return warehouse.periods.read()


def protected_backfill(
    spark: SparkSession,
    folder: str,
    *,
    earlier: datetime = EARLIER_BUILD,
    now: datetime = CLOSE,
) -> DataFrame:
    """Backfill the tie-out from all source rows, leaving the periods certified at ``earlier`` unchanged."""
    return (
        _build_backfilled_warehouse(spark, folder, earlier, now)
        .tieout.read()
        .select(*_RESULT_COLUMNS, "certification_status")
    )


def withheld_changes(
    spark: SparkSession,
    folder: str,
    *,
    earlier: datetime = EARLIER_BUILD,
    now: datetime = CLOSE,
) -> DataFrame:
    """Return the changes that a backfill withheld from certified periods, for accounting to book later."""
    return _build_backfilled_warehouse(
        spark, folder, earlier, now
    ).withheld_changes.read()


def evidence_extract(
    spark: SparkSession, folder: str, *, now: datetime = CLOSE
) -> DataFrame:
    """Write the audit evidence of one run to a folder that is never overwritten."""
    warehouse = _create_scratch_warehouse(spark)
    run = Run.daily(now)
    write_extract(warehouse, checkpoint(Books.read(spark, folder).tieout), run)
    return read_extract(warehouse, run.invocation_id)


def evidence_retention(
    spark: SparkSession, folder: str, *, purge_dates: Sequence[date] = RETENTION_PASSES
) -> DataFrame:
    """Archive all runs, purge the expired ones on each of ``purge_dates`` and return the retention register."""
    warehouse = _create_scratch_warehouse(spark)
    archive_runs(warehouse, read_table(spark, folder, "evidence_archive"))
    for purge_date in purge_dates:
        dispose_expired(warehouse, purge_date)
    return build_retention_register(warehouse)


def merchant_snapshot_merge(
    spark: SparkSession,
    folder: str,
    *,
    earlier: Sequence[datetime] = MERCHANT_SNAPSHOTS,
) -> DataFrame:
    """Return the SCD Type 2 merchant history after a snapshot at each ``earlier`` time and a final one of all rows."""
    sources = Sources.read(spark, folder)
    warehouse = _create_scratch_warehouse(spark)
    for snapshot_sources in [*map(sources.landed_before, earlier), sources]:
        snapshot_merchants(Books(snapshot_sources).staged_merchants, warehouse)
    return warehouse.merchant_history.read()


def load_event_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV feed of settlement events into a typed raw table, quarantining malformed lines."""
    return load_feed(
        read_table(spark, folder, "extract_lines"),
        "settlement_events",
        _create_scratch_warehouse(spark),
    )


def load_journal_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV feed of journal lines into a typed raw table, quarantining malformed lines."""
    return load_feed(
        read_table(spark, folder, "extract_lines"),
        "journal_entries",
        _create_scratch_warehouse(spark),
    )


def load_merchant_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV feed of merchants into a typed raw table, quarantining malformed lines."""
    return load_feed(
        read_table(spark, folder, "extract_lines"),
        "merchants",
        _create_scratch_warehouse(spark),
    )


def extract_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the loaded, skipped and rejected lines in each delivered file to verify load completeness."""
    return audit_load(read_table(spark, folder, "extract_lines"))


def tieout_from_extracts(
    spark: SparkSession, folder: str, *, now: datetime = CLOSE
) -> DataFrame:
    """Run the pipeline end to end: load the three CSV feeds, then run the close on the loaded tables."""
    warehouse = _create_scratch_warehouse(spark)
    sources = load_extracts(read_table(spark, folder, "extract_lines"), warehouse)
    close(Books(sources), warehouse, Run.daily(now))
    return warehouse.tieout.read()


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(ScratchDirectory(spark))


def _replay_closes(
    spark: SparkSession, folder: str, earlier: Sequence[datetime], now: datetime
) -> Warehouse:
    sources = Sources.read(spark, folder)
    warehouse = _create_scratch_warehouse(spark)
    for started_at in earlier:
        close(
            Books(sources.landed_before(started_at)), warehouse, Run.daily(started_at)
        )
    close(Books(sources), warehouse, Run.daily(now))
    return warehouse


def _certify(warehouse: Warehouse, folder: str) -> None:
    table_names = ("exception_resolutions", "period_approvals")
    certify(
        warehouse, *(read_table(warehouse.spark, folder, name) for name in table_names)
    )


def _build_backfilled_warehouse(
    spark: SparkSession, folder: str, earlier: datetime, now: datetime
) -> Warehouse:
    sources = Sources.read(spark, folder)
    warehouse = _create_scratch_warehouse(spark)
    close(Books(sources.landed_before(earlier)), warehouse, Run.daily(earlier))
    _certify(warehouse, folder)
    close(Books(sources), warehouse, Run.daily(now), full_refresh=True)
    return warehouse
