"""Standardize the raw change logs and keep the latest version of each record.

Codes are upper-cased but never trimmed, so the controls can still detect padding. Lineage columns
are added after deduplication, which keeps hashes out of the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, upper

from tiepoint.functions.clock import day_of
from tiepoint.functions.hashing import evidence_hash
from tiepoint.functions.money import round_to_cents
from tiepoint.operators.versions import VersionPrecedence
from tiepoint.sources.schemas import FEED_SCHEMAS

EVENT_PRECEDENCE = VersionPrecedence(
    key="event_id",
    stamp="source_updated_at",
    tie_breakers=(
        "settlement_id",
        "merchant_id",
        "event_ts",
        "event_type",
        "gross_amount",
        "fee_amount",
        "net_amount",
        "currency",
        "status",
    ),
    latest_wins=("event_ts",),
)
JOURNAL_PRECEDENCE = VersionPrecedence(
    key="je_id",
    stamp="created_at",
    tie_breakers=(
        "posting_date",
        "account",
        "legal_entity",
        "currency",
        "debit_amount",
        "credit_amount",
        "memo",
    ),
    latest_wins=("posting_date",),
)
MERCHANT_PRECEDENCE = VersionPrecedence(
    key="merchant_id",
    stamp="updated_at",
    tie_breakers=("legal_entity", "merchant_name", "country", "onboarded_at"),
)
PRECEDENCE_BY_FEED = {
    "settlement_events": EVENT_PRECEDENCE,
    "journal_entries": JOURNAL_PRECEDENCE,
    "merchants": MERCHANT_PRECEDENCE,
}

# Lineage metadata: each feed's source table and the time zone of its timestamps.
SOURCE_RELATIONS = {
    "settlement_events": "payments_db.settlement_events",
    "journal_entries": "netsuite.journal_entries",
    "merchants": "crm.merchants",
}
SOURCE_TIMEZONE = "UTC"


def standardize_events(raw: DataFrame) -> DataFrame:
    """Upper-case codes and round amounts to cents in every event version. Other columns are unchanged."""
    codes = {name: upper(name) for name in ("event_type", "currency", "status")}
    amounts = {
        name: round_to_cents(name)
        for name in ("gross_amount", "fee_amount", "net_amount")
    }
    return raw.withColumns(codes | amounts)


def standardize_journal(raw: DataFrame) -> DataFrame:
    """Standardize currency and amounts in every journal line version, and apply the subledger's column names."""
    cleaned = raw.withColumns(
        {
            "debit": round_to_cents("debit"),
            "credit": round_to_cents("credit"),
            "currency": upper("currency"),
        }
    )
    return cleaned.withColumnsRenamed(
        {"entity": "legal_entity", "debit": "debit_amount", "credit": "credit_amount"}
    )


def standardize_merchants(raw: DataFrame) -> DataFrame:
    """Upper-case the country in every merchant version."""
    return raw.withColumn("country", upper("country"))


STANDARDIZERS = {
    "settlement_events": standardize_events,
    "journal_entries": standardize_journal,
    "merchants": standardize_merchants,
}


def event_fingerprint() -> Column:
    """Return the evidence hash of a standardized event version."""
    return evidence_hash(*FEED_SCHEMAS["settlement_events"].names).alias(
        "source_record_fingerprint"
    )


def journal_fingerprint() -> Column:
    """Return the evidence hash of a standardized journal line version."""
    return evidence_hash(
        "je_id",
        "posting_date",
        "account",
        "legal_entity",
        "debit_amount",
        "credit_amount",
        "currency",
        "memo",
        "created_at",
    ).alias("source_record_fingerprint")


def merchant_fingerprint() -> Column:
    """Return the evidence hash of a standardized merchant version."""
    return evidence_hash(*FEED_SCHEMAS["merchants"].names).alias(
        "source_record_fingerprint"
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Return the latest version of each event, regardless of status, with lineage columns."""
    return with_event_lineage(EVENT_PRECEDENCE.latest(standardize_events(raw)))


def with_event_lineage(latest_versions: DataFrame) -> DataFrame:
    """Build staged events with lineage columns. The input must already be standardized and deduplicated."""
    return latest_versions.select(
        "event_id",
        "settlement_id",
        "merchant_id",
        "event_type",
        *_utc_timestamp_columns("event_ts"),
        day_of("event_ts").alias("event_date"),
        "gross_amount",
        "fee_amount",
        "net_amount",
        "currency",
        "status",
        *_utc_timestamp_columns("source_updated_at"),
        *_source_lineage_columns("settlement_events"),
        event_fingerprint(),
    )


def stage_journal(raw: DataFrame) -> DataFrame:
    """Return the latest version of each journal line, regardless of account, with lineage columns."""
    return with_journal_lineage(JOURNAL_PRECEDENCE.latest(standardize_journal(raw)))


def with_journal_lineage(latest_versions: DataFrame) -> DataFrame:
    """Build staged journal lines with lineage columns. The input must already be standardized and deduplicated."""
    return latest_versions.select(
        "je_id",
        "posting_date",
        "account",
        "legal_entity",
        "debit_amount",
        "credit_amount",
        "currency",
        "memo",
        *_utc_timestamp_columns("created_at"),
        *_source_lineage_columns("journal_entries"),
        journal_fingerprint(),
    )


def with_merchant_lineage(latest_versions: DataFrame) -> DataFrame:
    """Build staged merchants with lineage columns. The input must already be standardized and deduplicated."""
    return latest_versions.select(
        "merchant_id",
        "merchant_name",
        "legal_entity",
        "country",
        *_utc_timestamp_columns("onboarded_at"),
        *_utc_timestamp_columns("updated_at"),
        *_source_lineage_columns("merchants"),
        merchant_fingerprint(),
    )


def _utc_timestamp_columns(timestamp_col: str) -> list[Column]:
    return [col(timestamp_col).alias(f"{timestamp_col}_utc"), col(timestamp_col)]


def _source_lineage_columns(feed: str) -> list[Column]:
    return [
        lit(SOURCE_TIMEZONE).alias("source_timezone"),
        lit(SOURCE_RELATIONS[feed]).alias("source_relation"),
    ]
