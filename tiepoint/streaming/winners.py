"""Stateful deduplication that tracks each record's latest version, by feed precedence, across micro-batches.

The state store holds one entry per record, so a batch is deduplicated without reading any history. There is no
watermark: a correction may arrive at any time, and a stale version must be ignored however late it arrives.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_timestamp,
    inline,
    lit,
    struct,
)

from tiepoint.ledger.staging import STANDARDIZERS, PRECEDENCE_BY_FEED
from tiepoint.operators.frames import collect_distinct_dates, union_by_name
from tiepoint.sources.schemas import EVENTS, JOURNAL, MERCHANTS

# The column that determines a record's booking date in each feed.
_BOOKING_DATE_COLUMNS = {EVENTS: "event_ts", JOURNAL: "posting_date"}


def track_latest_versions(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Return an update-mode stream with one row per record, from any feed, whose latest version changes in a batch.

    Each row holds that version, in a column named after its feed, and the distinct booking dates of all the record's
    versions (for a merchant, those of its events). These dates identify the partitions that may hold stale data.
    Duplicates and lower-precedence versions emit no row.
    """
    input_dfs = [
        _build_ranked_versions(changes_df, feed) for feed, changes_df in streams.items()
    ]
    if {EVENTS, MERCHANTS} <= streams.keys():
        merchant_key_cols = col("merchant_id").alias("record_id"), lit(MERCHANTS).alias(
            "feed"
        )
        input_dfs.append(
            streams[EVENTS].select(*merchant_key_cols, _build_booking_struct(EVENTS))
        )
    return (
        union_by_name(input_dfs)
        .groupBy("record_id", "feed")
        .agg(
            *(F.min(feed).alias(feed) for feed in streams),
            collect_set("booking").alias("bookings"),
        )
        .filter(
            coalesce(*(f"{feed}.seen_at" for feed in streams)) == current_timestamp()
        )
    )


def get_latest_versions(batch_df: DataFrame, feed: str) -> DataFrame:
    """Extract one feed's standardized rows from a :func:`track_latest_versions` micro-batch."""
    precedence = PRECEDENCE_BY_FEED[feed]
    return batch_df.filter(col("feed") == feed).select(
        col("record_id").alias(precedence.key),
        *(f"{feed}.{name}" for name in precedence.columns),
    )


def get_affected_dates(batch_df: DataFrame) -> set[str | None]:
    """Return the distinct current and historical booking dates of the batch's records."""
    return collect_distinct_dates(batch_df.select(inline("bookings")), "booked_on")


def _build_ranked_versions(changes_df: DataFrame, feed: str) -> DataFrame:
    precedence = PRECEDENCE_BY_FEED[feed]
    # In a stream, current_timestamp() is the batch timestamp and is stable on retry. Ties keep the first version seen.
    version = precedence.ranked_version().withField("seen_at", current_timestamp())
    columns = [
        col(precedence.key).alias("record_id"),
        lit(feed).alias("feed"),
        version.alias(feed),
    ]
    if feed in _BOOKING_DATE_COLUMNS:
        columns.append(_build_booking_struct(feed))
    return STANDARDIZERS[feed](changes_df).select(*columns)


def _build_booking_struct(feed: str) -> Column:
    # collect_set drops nulls, so wrap the date in a struct to preserve null booking dates.
    return struct(
        col(_BOOKING_DATE_COLUMNS[feed]).cast("date").alias("booked_on")
    ).alias("booking")
