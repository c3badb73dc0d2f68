"""Queries for each step from the change logs to the tie-out, computed from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tiepoint.ledger import history, staging, subledger, tieout, views
from tiepoint.ledger.books import Books
from tiepoint.ledger.tieout import GRAIN
from tiepoint.sources.raw import read_table


def event_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the evidence hash of every ingested event version, for tracing a fact row to its source record."""
    versions = staging.standardize_events(
        read_table(spark, folder, "settlement_events")
    )
    return versions.select(
        "event_id", "source_updated_at", "landed_at", staging.event_fingerprint()
    )


def journal_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the evidence hash of every ingested journal line version."""
    versions = staging.standardize_journal(read_table(spark, folder, "journal_entries"))
    return versions.select(
        "je_id", "created_at", "landed_at", staging.journal_fingerprint()
    )


def merchant_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the evidence hash of every ingested merchant version."""
    versions = staging.standardize_merchants(read_table(spark, folder, "merchants"))
    return versions.select(
        "merchant_id", "updated_at", "landed_at", staging.merchant_fingerprint()
    )


def staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest standardized version of each event, with lineage columns."""
    return staging.stage_events(read_table(spark, folder, "settlement_events"))


def staged_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest standardized version of each journal line, with lineage columns."""
    return staging.stage_journal(read_table(spark, folder, "journal_entries"))


def staged_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest standardized version of each merchant, with lineage columns."""
    return Books.read(spark, folder).staged_merchants


def signed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return finalized events with their merchant's current legal entity and their signed net amount."""
    return Books.read(spark, folder).signed_events


def payable_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return current journal lines on the merchant payable account, netted as credit minus debit."""
    return subledger.select_payable_entries(staged_journal(spark, folder))


def business_key_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return finalized events deduplicated by business key, for sources that resend events under new IDs."""
    books = Books.read(spark, folder)
    return subledger.build_fact_by_business_key(
        books.staged_events, books.staged_merchants
    )


def layered_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the staging and intermediate SQL views, and return each view's row count and latest timestamp."""
    views.publish_views(Books.read(spark, folder))
    return views.describe_views(spark)


def settlement_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate finalized settlement activity by posting date, legal entity and currency."""
    return tieout.aggregate_settlements(signed_events(spark, folder))


def gl_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate merchant payable postings by posting date, legal entity and currency."""
    return tieout.aggregate_postings(payable_entries(spark, folder))


def aligned_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Join settlement and GL totals on the grain, keeping unmatched rows from both sides."""
    aligned = tieout.align_totals(
        settlement_daily_totals(spark, folder), gl_daily_totals(spark, folder)
    )
    return tieout.with_latest_activity(aligned).select(
        *GRAIN,
        "has_settlement_activity",
        "has_gl_activity",
        "settlement_net",
        "gl_net",
        "settlement_event_count",
        "gl_entry_count",
        "settlement_min_event_ts",
        "settlement_max_event_ts",
        "gl_min_created_at",
        "gl_max_created_at",
        "latest_settlement_source_updated_at",
        "latest_gl_created_at",
        "latest_source_activity_at",
    )


def variance_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount, direction and status of each variance between settlements and the GL."""
    return tieout.classify(aligned_ledgers(spark, folder)).select(
        *GRAIN,
        "settlement_event_count",
        "settlement_net",
        "gl_net",
        "variance",
        "absolute_variance",
        "variance_direction",
        "variance_pct_of_gl",
        "variance_status",
        "reconciliation_status",
    )


def variance_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tie-out row's investigation flag, priority and root-cause hint."""
    classified = variance_classification(spark, folder)
    return tieout.triage(
        classified.select(
            *GRAIN,
            "settlement_event_count",
            "absolute_variance",
            "reconciliation_status",
        )
    )


def payable_tieout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the complete tie-out from the source tables in one query, without materializing any results."""
    return Books.read(spark, folder).tieout


def reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 tie-out rows in grain order, with line numbers."""
    return tieout.get_first_page(payable_tieout(spark, folder))


def entity_history_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's current legal entity as an open-ended history row."""
    return history.build_current_history(staged_merchants(spark, folder))


def entity_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 ownership history from all merchant versions."""
    return history.number_ranges(
        history.ownership_ranges(read_table(spark, folder, "merchants"))
    )


def point_in_time_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finalized event with its merchant's point-in-time and current legal entity."""
    books = Books.read(spark, folder)
    return history.compare_attribution(
        books.final_events, books.ownership_ranges, books.staged_merchants
    )


def point_in_time_tieout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tie-out using the entity as of event time, so later ownership changes cause no restatements."""
    books = Books.read(spark, folder)
    events = history.with_entity_at_event(books.final_events, books.ownership_ranges)
    return tieout.tie_out(events, books.payable_entries).select(
        "tieout_key",
        *GRAIN,
        "settlement_net",
        "gl_net",
        "variance",
        "reconciliation_status",
        "investigation_priority",
        "settlement_event_count",
        "gl_entry_count",
        "evidence_hash",
    )
