"""Check the raw feeds for freshness, late arrivals, and invalid or conflicting records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    isnotnull,
    max_by,
    percentile_approx,
    upper,
    when,
)

from tiepoint.controls.checks import PASS, WARN, FailureCountMode, find_failing_records
from tiepoint.controls.declared import SOURCE_CHECKS
from tiepoint.functions.clock import SECONDS_PER_DAY, day_of, moment, seconds_between
from tiepoint.ledger.staging import PRECEDENCE_BY_FEED
from tiepoint.operators.frames import union_with_label
from tiepoint.policy import DEFAULT_POLICY, Policy
from tiepoint.sources.raw import Sources
from tiepoint.sources.schemas import FEED_SCHEMAS

LAG_PERCENTILES = (50, 95, 99)


def freshness(
    sources: Sources,
    check_times: Sequence[datetime],
    warn_after_days: int = DEFAULT_POLICY.freshness_days,
) -> DataFrame:
    """Return the age of each source's latest record at each check time. Warn if it is stale or has no timestamp."""
    latest_by_feed = {
        feed: df.agg(F.max(PRECEDENCE_BY_FEED[feed].stamp).alias("newest_at"))
        for feed, df in sources.by_name().items()
    }
    age_seconds = seconds_between("newest_at", "checked_at")
    return (
        union_with_label(latest_by_feed, "relation_name")
        .select(
            "relation_name",
            explode(array(*map(moment, check_times))).alias("checked_at"),
            "newest_at",
        )
        .withColumns(
            {
                "age_seconds": floor(age_seconds).cast("bigint"),
                "status": when(
                    age_seconds <= warn_after_days * SECONDS_PER_DAY, PASS
                ).otherwise(WARN),
            }
        )
    )


def find_invalid_records(sources: Sources) -> DataFrame:
    """Return raw records with a missing required value or an invalid code, for the source owners to fix."""
    invalid_by_feed = {}
    for feed, df in sources.by_name().items():
        checks = [
            check
            for check in SOURCE_CHECKS[feed]
            if check.tally is not FailureCountMode.REPEATED_VALUES
        ]
        invalid_by_feed[feed] = find_failing_records(
            df, PRECEDENCE_BY_FEED[feed].key, checks
        )
    return union_with_label(invalid_by_feed, "relation_name")


def find_duplicate_ids(sources: Sources) -> DataFrame:
    """Return duplicate IDs, classified as redeliveries, successive versions or conflicts at the latest timestamp."""
    duplicates_by_feed = {
        feed: _find_feed_duplicate_ids(df, feed)
        for feed, df in sources.by_name().items()
    }
    duplicate_kind = (
        when(col("version_count") == 1, "REDELIVERED")
        .when(col("latest_version_count") > 1, "CONFLICT")
        .otherwise("VERSIONED")
    )
    return union_with_label(duplicates_by_feed, "relation_name").withColumn(
        "kind", duplicate_kind
    )


def count_late_arrivals(sources: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count late-arriving rows and rows outside the daily reprocessing window, per feed and business date."""
    feed_dfs = {
        "settlement_events": sources.settlement_events.withColumn(
            "business_date", day_of("event_ts")
        ),
        "journal_entries": sources.journal_entries.withColumn(
            "business_date", col("posting_date")
        ),
    }
    delay_days = datediff(day_of("landed_at"), "business_date")
    return (
        union_with_label(feed_dfs, "relation_name")
        .groupBy("relation_name", "business_date")
        .agg(
            count("*").alias("row_count"),
            count_if(delay_days > policy.late_arrival_days).alias("late_rows"),
            count_if(delay_days > policy.reprocess_days).alias("beyond_window_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def compute_arrival_lags(raw_events_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute event reporting and delivery lag statistics per currency.

    Percentiles are approximated with mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    lags_df = raw_events_df.select(
        upper("currency").alias("currency"),
        seconds_between("event_ts", "source_updated_at").alias("REPORTING"),
        seconds_between("source_updated_at", "landed_at").alias("DELIVERY"),
    ).unpivot("currency", None, "lag_kind", "lag")
    lag_seconds = floor("lag").cast("bigint")
    return (
        lags_df.filter(isnotnull("lag"))
        .groupBy("lag_kind", "currency")
        .agg(
            count("*").alias("row_count"),
            percentile_approx(
                lag_seconds, [pct / 100 for pct in LAG_PERCENTILES], accuracy
            ).alias("found"),
            F.max(lag_seconds).alias("max_seconds"),
        )
        .select(
            "lag_kind",
            "currency",
            "row_count",
            *(
                col("found")[index].alias(f"p{pct}_seconds")
                for index, pct in enumerate(LAG_PERCENTILES)
            ),
            "max_seconds",
        )
    )


def _find_feed_duplicate_ids(df: DataFrame, feed: str) -> DataFrame:
    key_col = PRECEDENCE_BY_FEED[feed].key
    timestamp_col = PRECEDENCE_BY_FEED[feed].stamp
    return (
        df.groupBy(*FEED_SCHEMAS[feed].names)
        .count()
        .groupBy(key_col, timestamp_col)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .groupBy(col(key_col).alias("record_id"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("version_count").alias("version_count"),
            coalesce(
                max_by("version_count", timestamp_col), F.sum("version_count")
            ).alias("latest_version_count"),
        )
        .filter("row_count > 1")
    )
