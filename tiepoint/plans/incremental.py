"""The daily incremental update, whose cost scales with the last few days of data rather than the full history.

It uses a fixed lookback window and never deletes, so it can drift from a full rebuild: very late-arriving rows are
missed and retracted events remain. :func:`tiepoint.audit.comparison.detect_fact_drift` measures that drift, and
:mod:`tiepoint.plans.refresh` is the exact alternative.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tiepoint.ledger.books import Books
from tiepoint.ledger.staging import JOURNAL_PRECEDENCE, stage_events, stage_journal
from tiepoint.ledger.subledger import (
    select_payable_entries,
    sign_events,
    to_fact,
    drop_hash_columns,
)
from tiepoint.ledger.tieout import tie_out
from tiepoint.operators.upsert import merge_rows, upsert
from tiepoint.plans.certify import preserve_certified_rows
from tiepoint.plans.warehouse import Run, Warehouse
from tiepoint.sources.keyed import KeyedTable
from tiepoint.sources.schemas import JOURNAL
from tiepoint.sources.scratch import ScratchDirectory


def get_events_since_watermark(books: Books, watermark: str | None) -> DataFrame:
    """Return fact rows for events updated since ``watermark`` minus the lookback, or for all events if it is ``None``.

    The watermark is the fact table's latest update timestamp. The cutoff is pushed down to the raw scan, which does
    not affect deduplication because a version before the cutoff cannot supersede one after it.
    """
    raw_events = books.sources.settlement_events
    if watermark is not None:
        cutoff = lit(watermark).cast("timestamp_ntz") - timedelta(
            days=books.policy.lookback_days
        )
        raw_events = raw_events.filter(col("source_updated_at") >= cutoff)
    return to_fact(sign_events(stage_events(raw_events), books.staged_merchants))


def merge_recent_events(books: Books, fact: KeyedTable) -> None:
    """Upsert the rows from :func:`get_events_since_watermark` into the fact table by event id."""
    with ScratchDirectory(fact.location.spark) as scratch:
        updates = scratch.hold(
            drop_hash_columns(get_events_since_watermark(books, fact.greatest_stamp()))
        )
        keys = updates.select("event_id")
        upsert(fact, updates, keys, fact.dates_holding(keys), to_fact)


def filter_payable_entries(
    books: Books, date_filter: Column, since: date | None = None
) -> DataFrame:
    """Return the payable entries whose posting date matches ``date_filter``, without deduplicating the full journal.

    ``since`` is a performance hint: the date on or after which most of the matching entries were written.
    """
    candidates = JOURNAL_PRECEDENCE.contenders(
        books.sources.journal_entries, date_filter, since
    )
    return select_payable_entries(
        stage_journal(candidates), books.policy.payable_account
    ).filter(date_filter)


def get_reprocess_start_date(books: Books, run_date: date) -> date:
    """Return the first posting date that a run on ``run_date`` recomputes."""
    return run_date - timedelta(days=books.policy.reprocess_days)


def tie_out_since(books: Books, fact: DataFrame, start_date: date) -> DataFrame:
    """Reconcile ``fact`` against the journal for dates on or after ``start_date``."""
    entries = filter_payable_entries(
        books, col("posting_date") >= start_date, start_date
    )
    return tie_out(
        fact.filter(col("accounting_date") >= start_date),
        entries,
        books.policy.high_priority_variance,
    )


def merge_recent_grains(books: Books, warehouse: Warehouse, run: Run) -> None:
    """Recompute the reprocessing window and upsert it into the tie-out table by ``tieout_key``.

    The key includes the date, so rows never move between partitions and older ones are neither read nor written.
    """
    start_date = get_reprocess_start_date(books, run.run_date)
    in_window = col("posting_date") >= start_date
    with ScratchDirectory(warehouse.spark) as scratch:
        updates = scratch.hold(
            tie_out_since(books, warehouse.fact.read_since(start_date), start_date)
        )
        merged = merge_rows(
            warehouse.tieout.read_since(start_date),
            updates,
            updates.select("tieout_key"),
        )
        cutoff = books.sources.last_landing(JOURNAL, warehouse.journal_cutoff())
        warehouse.tieout.replace_dates(
            preserve_certified_rows(warehouse, merged, run, in_window), label=cutoff
        )
