"""SCD Type 2 history of the legal entity that owns each merchant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from tiepoint.functions.clock import SECONDS_PER_HOUR, period_number
from tiepoint.ledger.staging import MERCHANT_PRECEDENCE, standardize_merchants
from tiepoint.ledger.subledger import with_current_entity
from tiepoint.operators.intervals import lookup_valid_at
from tiepoint.operators.sequences import with_next, with_position, with_previous


def build_current_history(staged_merchants: DataFrame) -> DataFrame:
    """Return each merchant's current record as one open-ended validity range starting at onboarding."""
    return staged_merchants.select(
        "merchant_id",
        "merchant_name",
        "legal_entity",
        "country",
        col("onboarded_at").alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        lit(True).alias("is_current_record"),
        "updated_at",
        "source_record_fingerprint",
        "source_relation",
    )


def ownership_ranges(raw_merchants: DataFrame) -> DataFrame:
    """Return one half-open validity range per continuous period that a merchant belonged to a legal entity.

    A merchant's first range is backdated to its onboarding. Versions with a null ``updated_at`` cannot be
    ordered and are excluded.
    """
    timestamped = standardize_merchants(raw_merchants).filter(isnotnull("updated_at"))
    versions = MERCHANT_PRECEDENCE.latest(timestamped, "updated_at")
    is_first = isnull("previous")
    valid_from = when(is_first, least("onboarded_at", "updated_at")).otherwise(
        col("updated_at")
    )
    entity_changes = (
        with_previous(
            versions, "merchant_id", "updated_at", struct("legal_entity"), "previous"
        )
        .filter(is_first | ~equal_null("legal_entity", "previous.legal_entity"))
        .select("merchant_id", "legal_entity", valid_from.alias("valid_from"))
    )
    return with_next(
        entity_changes, "merchant_id", "valid_from", col("valid_from"), "valid_to"
    )


def number_ranges(ranges: DataFrame) -> DataFrame:
    """Convert :func:`ownership_ranges` output to the published history, with versions numbered from 1 per merchant."""
    hour = period_number("valid_from", SECONDS_PER_HOUR)
    return with_position(
        ranges, ["merchant_id"], hour, ["valid_from"], "version_no"
    ).select(
        "merchant_id",
        col("version_no").cast("int"),
        "legal_entity",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current_record"),
    )


def with_entity_at_event(booked_events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the merchant's ``legal_entity`` as of ``event_ts``, and ``has_history`` to show whether a range matched."""
    return (
        lookup_valid_at(booked_events, ranges, "merchant_id", "event_ts", "owner")
        .withColumns(
            {
                "has_history": isnotnull("owner"),
                "legal_entity": col("owner.legal_entity"),
            }
        )
        .drop("owner")
    )


def compare_attribution(
    booked_events: DataFrame, ranges: DataFrame, staged_merchants: DataFrame
) -> DataFrame:
    """Compare each event's point-in-time and current entity. ``is_restated`` flags a change of ownership."""
    as_of_events = with_entity_at_event(booked_events, ranges).withColumnRenamed(
        "legal_entity", "entity_at_event"
    )
    return with_current_entity(as_of_events, staged_merchants).select(
        "event_id",
        "merchant_id",
        "event_ts",
        "signed_net_amount",
        "has_history",
        "entity_at_event",
        col("legal_entity").alias("current_entity"),
        (col("has_history") & ~equal_null("entity_at_event", "legal_entity")).alias(
            "is_restated"
        ),
    )


def to_open_history_rows(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot of staged merchants to open-ended history rows, each valid from its ``updated_at``."""
    return snapshot.filter(isnotnull("updated_at")).select(
        "merchant_id",
        "merchant_name",
        "legal_entity",
        "country",
        col("updated_at").alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        lit(True).alias("is_current_record"),
    )


def merge_snapshot(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge a snapshot into the history. A later ``updated_at`` closes the current row and inserts a new one.

    Closed rows are not shuffled. Each merchant's window has at most two rows: the current and the incoming one.
    """
    current_rows = history.filter("is_current_record").withColumn("is_new", lit(False))
    incoming_rows = to_open_history_rows(snapshot).withColumn("is_new", lit(True))
    merchant_window = Window.partitionBy("merchant_id").orderBy("is_new")
    start = col("valid_from")
    previous_start = lag(start).over(merchant_window)
    next_start = lead(start).over(merchant_window)
    merged = (
        current_rows.unionByName(incoming_rows)
        .withColumns(
            {
                "valid_to": when(next_start > start, next_start),
                "is_stale": previous_start >= start,
            }
        )
        .filter("is_stale IS NOT TRUE")
        .withColumn("is_current_record", isnull("valid_to"))
    )
    return history.filter("NOT is_current_record").unionByName(
        merged.select(*history.columns)
    )
