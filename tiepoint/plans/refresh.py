"""Incremental refresh that applies newly landed rows regardless of how old the affected dates are.

The result matches a full rebuild: retracted events are deleted, records whose grain changed are removed from the
old grain, a merchant's entity change propagates to all its events, and empty grains are dropped. Only the affected
date partitions are rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, when

from tiepoint.concurrency import run_concurrently
from tiepoint.functions.clock import day_of, on_dates
from tiepoint.ledger.books import Books
from tiepoint.ledger.staging import (
    STANDARDIZERS,
    PRECEDENCE_BY_FEED,
    with_event_lineage,
)
from tiepoint.ledger.subledger import sign_events, to_fact, drop_hash_columns
from tiepoint.ledger.tieout import tie_out
from tiepoint.operators.frames import collect_distinct_dates, union_by_name
from tiepoint.operators.joins import lookup, pick
from tiepoint.operators.upsert import upsert
from tiepoint.plans.certify import preserve_certified_rows
from tiepoint.plans.incremental import filter_payable_entries
from tiepoint.plans.warehouse import Run, Warehouse
from tiepoint.policy import DEFAULT_POLICY, Policy
from tiepoint.sources.raw import Sources
from tiepoint.sources.schemas import FEED_SCHEMAS, JOURNAL
from tiepoint.sources.scratch import ScratchDirectory


def apply_changes(
    history: Sources,
    changes: Sources,
    warehouse: Warehouse,
    run: Run,
    policy: Policy = DEFAULT_POLICY,
) -> set[str | None]:
    """Apply ``changes`` to the tables built from ``history`` and return the recomputed dates.

    The dates are derived from the sources as well as from the fact table upsert, so a retry still
    finds them if the job failed between the fact and tie-out writes.
    """
    books = Books(history.plus(changes), policy)
    with ScratchDirectory(warehouse.spark) as scratch:

        def materialize_changes(feed: str) -> DataFrame:
            existing, incoming = (
                STANDARDIZERS[feed](sources.feed(feed))
                for sources in (history, changes)
            )
            return scratch.hold(
                PRECEDENCE_BY_FEED[feed].replacements(existing, incoming)
            )

        events, journal_lines, merchants = run_concurrently(
            warehouse.spark,
            *(partial(materialize_changes, feed) for feed in FEED_SCHEMAS)
        )
        fact_updates = scratch.hold(
            _build_changed_fact_rows(events, merchants, books, warehouse.fact.read())
        )
        changed_keys = events.select("event_id").unionByName(
            fact_updates.select("event_id")
        )
        upserted_dates = upsert(
            warehouse.fact,
            fact_updates,
            changed_keys,
            warehouse.fact.dates_holding(changed_keys),
            to_fact,
        )

        posting_date_dfs = [
            fact_updates.select(col("accounting_date").alias("posting_date")),
            events.filter("status = 'FINAL'").select(
                day_of("event_ts").alias("posting_date")
            ),
            journal_lines.filter(col("account") == policy.payable_account).select(
                "posting_date"
            ),
        ]
        affected_dates = upserted_dates | collect_distinct_dates(
            union_by_name(posting_date_dfs), "posting_date"
        )

    if affected_dates:
        date_filter = on_dates("posting_date", affected_dates)
        entries = filter_payable_entries(books, date_filter)
        tieout = tie_out(
            warehouse.fact.read_dates(affected_dates),
            entries,
            policy.high_priority_variance,
        )
        cutoff = changes.last_landing(JOURNAL, warehouse.journal_cutoff())
        warehouse.tieout.replace_dates(
            preserve_certified_rows(warehouse, tieout, run, date_filter),
            affected_dates,
            cutoff,
        )
    return affected_dates


def _build_changed_fact_rows(
    events: DataFrame, merchants: DataFrame, books: Books, fact: DataFrame
) -> DataFrame:
    """Build unhashed fact rows for the latest event versions and other events of merchants whose entity changed."""
    entity = col("legal_entity")
    entity_changes = (
        merchants.groupBy("merchant_id")
        .agg(
            F.max(when(col("is_new"), entity)).alias("legal_entity"),
            F.max(when(~col("is_new"), entity)).alias("former_entity"),
        )
        .filter(~equal_null("legal_entity", "former_entity"))
    )
    affected_events = pick(
        drop_hash_columns(fact).drop("legal_entity"),
        entity_changes.select("merchant_id"),
    )
    reassigned_events = lookup(
        affected_events, entity_changes.drop("former_entity"), ["merchant_id"], "inner"
    )
    entity_only_updates = lookup(
        reassigned_events,
        events.select("event_id"),
        ["event_id"],
        "left_anti",
        match_nulls=True,
    )
    latest_events = sign_events(
        with_event_lineage(events.filter("is_new")), books.staged_merchants
    )
    return drop_hash_columns(latest_events).unionByName(entity_only_updates)
