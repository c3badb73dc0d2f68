"""Read-only audit queries, each computed from a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiepoint.audit import (
    archive,
    certification,
    comparison,
    lineage,
    sampling,
    summary,
)
from tiepoint.ledger.books import Books
from tiepoint.schedule import EARLIER_BUILD
from tiepoint.sources.raw import Sources, read_table


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the tie-out in one row, with counts by status and a fingerprint of the full output."""
    return summary.summarize_tieout(Books.read(spark, source_dir).tieout)


def daily_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute counts and a fingerprint per posting date, to identify the dates on which two runs differ."""
    return summary.summarize_tieout(
        Books.read(spark, source_dir).tieout, "posting_date"
    )


def idempotency_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count and short fingerprint that a rerun on unchanged sources must reproduce."""
    return summary.replay_fingerprint(Books.read(spark, source_dir).tieout)


def replay_comparison(
    spark: SparkSession, source_dir: str, *, known_at: datetime = EARLIER_BUILD
) -> DataFrame:
    """Compare the tie-out as of ``known_at`` with the current tie-out, by key."""
    sources = Sources.read(spark, source_dir)
    return comparison.compare_tieouts(
        Books(sources.landed_before(known_at)).tieout, Books(sources).tieout
    )


def completeness_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize row counts and amounts of all raw events and journal lines by currency and disposition."""
    return lineage.build_completeness_bridge(Sources.read(spark, source_dir))


def event_change_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the changes made by each finalization, correction or retraction of an event."""
    return lineage.build_change_history(
        read_table(spark, source_dir, "settlement_events")
    )


def settlement_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track changes to each daily settlement total as late and corrected events arrive."""
    books = Books.read(spark, source_dir)
    return lineage.compute_restatements(
        books.sources.settlement_events, books.staged_merchants
    )


def post_approval_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize settlements and postings that were written or changed after their month was approved."""
    approvals = read_table(spark, source_dir, "period_approvals")
    return certification.find_activity_after_approval(
        Books.read(spark, source_dir).records, approvals
    )


def monetary_unit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select a deterministic audit sample of finalized events, weighted by amount."""
    return sampling.sample_monetary_units(Books.read(spark, source_dir).settlement_fact)


def archive_status_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find archived rows whose statuses are inconsistent with their variance and activity flags."""
    return archive.find_inconsistent_statuses(
        read_table(spark, source_dir, "evidence_archive")
    )


def archive_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate grains within each archived run."""
    return archive.find_duplicate_grains(
        read_table(spark, source_dir, "evidence_archive")
    )


def archive_hash_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find archived rows that were modified after they were hashed."""
    return archive.find_hash_mismatches(
        read_table(spark, source_dir, "evidence_archive")
    )


def archive_certified_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find certified results that were changed by a later run."""
    return archive.find_changes_after_certification(
        read_table(spark, source_dir, "evidence_archive")
    )
