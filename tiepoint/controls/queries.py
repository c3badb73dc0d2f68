"""Data quality and reconciliation control queries, each run against a folder of source tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiepoint.controls import feeds, variances
from tiepoint.controls.checks import evaluate_checks, find_failing_records
from tiepoint.controls.declared import (
    FACT_CHECKS,
    STAGING_CHECKS,
    declared_checks,
    tieout_checks,
)
from tiepoint.ledger.books import Books
from tiepoint.operators.frames import union_with_label
from tiepoint.schedule import FRESHNESS_CHECKS
from tiepoint.sources.raw import Sources, read_table


def source_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Run the not-null, uniqueness and accepted-values checks on the raw sources."""
    return _results(Sources.read(spark, folder).by_name())


def staging_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Check the staged tables for defects that standardization and deduplication cannot fix."""
    return _results(Books.read(spark, folder).by_name(*STAGING_CHECKS))


def subledger_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Check keys, grain, status logic, materiality and exception rate on the fact and tie-out tables."""
    return _results(Books.read(spark, folder).by_name("settlement_fact", "tieout"))


def subledger_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events, tie-out rows and duplicate keys that fail the fact and tie-out checks."""
    books = Books.read(spark, folder)
    failures_by_relation = {
        "settlement_fact": find_failing_records(
            books.settlement_fact, "event_id", FACT_CHECKS
        ),
        "tieout": find_failing_records(books.tieout, "tieout_key", tieout_checks()),
    }
    return union_with_label(failures_by_relation, "relation_name")


def source_contract_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records that fail a not-null or accepted-values check."""
    return feeds.find_invalid_records(Sources.read(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate source ids, classified as redelivered, versioned or conflicting."""
    return feeds.find_duplicate_ids(Sources.read(spark, folder))


def source_freshness(
    spark: SparkSession,
    folder: str,
    *,
    checked_at: Sequence[datetime] = FRESHNESS_CHECKS
) -> DataFrame:
    """Check the freshness of each source's latest record at the given times."""
    return feeds.freshness(Sources.read(spark, folder), checked_at)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per business date that landed after the agreed deadline or the daily reprocessing window."""
    return feeds.count_late_arrivals(Sources.read(spark, folder))


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reporting and delivery lag quantiles per currency, to tune the lookback and reprocessing windows."""
    return feeds.compute_arrival_lags(read_table(spark, folder, "settlement_events"))


def material_variances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tie-out rows that exceed the global materiality threshold."""
    return variances.filter_above_threshold(Books.read(spark, folder).tieout)


def materiality_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tie-out rows that exceed the controller's threshold for their legal entity and currency."""
    thresholds = read_table(spark, folder, "materiality_thresholds")
    return variances.filter_above_entity_threshold(
        Books.read(spark, folder).tieout, thresholds
    )


def exception_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row that warns when the exception rate is high enough to suggest a broken feed."""
    return variances.exception_rate(Books.read(spark, folder).tieout)


def rolling_exception_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily exception rates, flagging those over two standard deviations above the trailing 7-day mean."""
    return variances.detect_exception_rate_anomalies(Books.read(spark, folder).tieout)


def _results(relations: Mapping[str, DataFrame]) -> DataFrame:
    return evaluate_checks(relations, declared_checks()).drop("checked_rows")
