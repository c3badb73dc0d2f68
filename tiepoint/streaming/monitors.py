"""Streaming monitors for the event feed's hourly volume, data quality and activity gaps."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    lag,
    upper,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tiepoint.controls.declared import SOURCE_CHECKS
from tiepoint.functions.clock import SECONDS_PER_DAY, day_of, seconds_between
from tiepoint.ledger.subledger import with_current_entity
from tiepoint.policy import DEFAULT_POLICY
from tiepoint.sources.tables import Table
from tiepoint.streaming.job import StreamJob

_SERIES_KEYS = ("legal_entity", "currency")


class FeedHealthMonitor(StreamJob):
    """Persists :func:`hourly_health` metrics. State is only one row per hour, so it needs no eviction."""

    @property
    def hours(self) -> Table:
        """The table of hourly health metrics."""
        return Table(self.root / "hourly_health")

    def start(
        self, events_df: DataFrame, lookback_days: int = DEFAULT_POLICY.lookback_days
    ) -> StreamingQuery:
        """Start or resume the job."""
        writer = hourly_health(events_df, lookback_days).writeStream.outputMode(
            "complete"
        )
        return self._start(
            writer.foreachBatch(lambda hourly_df, _: self.hours.replace(hourly_df))
        )


class FeedGapMonitor(StreamJob):
    """Tracks gaps of more than a day between events for each legal entity and currency.

    Such a gap cannot fall within one calendar day, so only each day's first and last event timestamps are
    stored. Merging them is idempotent, and a late-arriving row splits or closes the gap it falls in.
    """

    @property
    def active_days(self) -> Table:
        """The table of first and last event timestamps per legal entity, currency and day."""
        return Table(self.root / "active_days")

    @property
    def gaps(self) -> Table:
        """The table of gaps detected so far."""
        return Table(self.root / "gaps")

    def start(
        self, events_df: DataFrame, staged_merchants: DataFrame
    ) -> StreamingQuery:
        """Start or resume the job."""
        event_times_df = events_df.select(
            "merchant_id",
            upper("currency").alias("currency"),
            day_of("event_ts").alias("day"),
            col("event_ts").alias("first_at"),
            col("event_ts").alias("last_at"),
        ).dropna()
        return self._start(
            event_times_df.writeStream.foreachBatch(
                partial(self._apply, staged_merchants)
            )
        )

    def _apply(
        self, staged_merchants: DataFrame, batch_df: DataFrame, _batch_id: int
    ) -> None:
        spans_df = with_current_entity(
            _aggregate_daily_spans(batch_df, "merchant_id", "currency"),
            staged_merchants,
        )
        spans_df = spans_df.filter(isnotnull("legal_entity")).drop("merchant_id")
        if self.active_days.exists():
            spans_df = spans_df.unionByName(self.active_days.read())
        self.active_days.replace(_aggregate_daily_spans(spans_df, *_SERIES_KEYS))
        self.gaps.replace(_find_gaps(self.active_days.read()))


def hourly_health(
    raw_events: DataFrame, lookback_days: int = DEFAULT_POLICY.lookback_days
) -> DataFrame:
    """Count total rows, rows failing a source check and rows delayed beyond the lookback window, per landing hour."""
    check_failures = (
        expr(check.finding) for check in SOURCE_CHECKS["settlement_events"]
    )
    is_delayed = (
        seconds_between("source_updated_at", "landed_at")
        > lookback_days * SECONDS_PER_DAY
    )
    return (
        raw_events.groupBy(window("landed_at", "1 hour"))
        .agg(
            count("*").alias("row_count"),
            count(coalesce(*check_failures)).alias("breach_rows"),
            count_if(is_delayed).alias("delayed_rows"),
            F.max("source_updated_at").alias("newest_source_at"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )


def _aggregate_daily_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    return spans_df.groupBy(*keys, "day").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def _find_gaps(active_days_df: DataFrame) -> DataFrame:
    prev_event_ts = lag("last_at").over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("day")
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    return (
        active_days_df.select(
            *_SERIES_KEYS,
            prev_event_ts.alias("gap_start"),
            col("first_at").alias("gap_end")
        )
        .filter(gap_seconds > SECONDS_PER_DAY)
        .withColumn("gap_seconds", floor(gap_seconds).cast("bigint"))
    )
