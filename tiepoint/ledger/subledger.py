"""Record-level inputs to the reconciliation: signed events and payable journal lines.

All transformations start from staged rows. Filtering on status or account before deduplication could keep
a superseded version, such as an old FINAL version instead of a newer PENDING one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    lit,
    regexp_substr,
    struct,
)

from tiepoint.functions.clock import EPOCH, moment
from tiepoint.functions.hashing import evidence_hash
from tiepoint.functions.money import ledger_amount, signed_amount
from tiepoint.ledger.staging import event_fingerprint
from tiepoint.operators.joins import (
    MAX_BROADCAST_BYTES,
    can_broadcast,
    lookup,
    lookup_by_date,
)
from tiepoint.policy import DEFAULT_POLICY
from tiepoint.sources.scratch import ScratchDirectory

SETTLEMENT_SIDE, GL_SIDE = "SETTLEMENT", "GL"

# Columns that identify an event when source IDs are unreliable.
BUSINESS_KEY = ("settlement_id", "merchant_id", "event_type", "event_ts")

# Input columns for a fact row's change-detection hash, in hashing order.
RECORD_HASH_INPUTS = (
    "event_id",
    "settlement_id",
    "merchant_id",
    "legal_entity",
    "accounting_date",
    "currency",
    "event_type",
    "net_amount",
    "signed_net_amount",
    "source_updated_at",
)


def book_events(staged_events: DataFrame, status: str = "FINAL") -> DataFrame:
    """Filter events by status and derive ``accounting_date`` and ``signed_net_amount``."""
    return (
        staged_events.filter(col("status") == status)
        .withColumnRenamed("event_date", "accounting_date")
        .withColumn("signed_net_amount", signed_amount())
    )


def with_current_entity(rows: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the current ``legal_entity`` of each row's merchant, or null if the merchant is unknown."""
    return lookup(
        rows, merchants.select("merchant_id", "legal_entity"), ["merchant_id"]
    )


def materialize_entity_lookup(
    staged_merchants: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Materialize the merchant-to-entity lookup so it can be broadcast when small, avoiding a shuffle of events.

    File size greatly underestimates the in-memory hash table, so the size is checked explicitly and a
    sort-merge join is forced above the broadcast limit.
    """
    entities = scratch.hold(staged_merchants.select("merchant_id", "legal_entity"))
    return (
        entities
        if can_broadcast(entities, MAX_BROADCAST_BYTES)
        else entities.hint("merge")
    )


def sign_events(staged_events: DataFrame, staged_merchants: DataFrame) -> DataFrame:
    """Return finalized events with their current legal entity and signed net amount."""
    return _select_signed_columns(
        with_current_entity(book_events(staged_events), staged_merchants)
    )


def sign_events_by_date(
    staged_events: DataFrame, staged_merchants: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return :func:`sign_events` rows partitioned by accounting date in one shuffle, for any number of merchants.

    The events may be scanned several times, so deduplicate them beforehand.
    """
    entities = scratch.hold(staged_merchants.select("merchant_id", "legal_entity"))
    booked = book_events(staged_events, "FINAL")
    if can_broadcast(entities, MAX_BROADCAST_BYTES):
        joined = with_current_entity(
            booked.hint("rebalance", "accounting_date"), broadcast(entities)
        )
    else:
        joined = lookup_by_date(
            booked, entities, "merchant_id", "accounting_date", "event_id"
        )
    # Redefine these columns so Spark prunes them from the shuffle and computes them afterwards.
    return _select_signed_columns(
        joined.withColumns(
            {"status": lit("FINAL"), "signed_net_amount": signed_amount()}
        )
    )


def _select_signed_columns(attributed_events: DataFrame) -> DataFrame:
    return attributed_events.select(
        "event_id",
        "settlement_id",
        "merchant_id",
        "legal_entity",
        "event_type",
        "event_ts",
        "accounting_date",
        "gross_amount",
        "fee_amount",
        "net_amount",
        "signed_net_amount",
        "currency",
        "status",
        "source_updated_at",
        event_fingerprint(),
        "source_relation",
    )


def to_fact(signed_events: DataFrame) -> DataFrame:
    """Convert signed events to fact table rows with a surrogate key and a change-detection hash.

    The fingerprint is recomputed rather than copied, so Spark prunes the upstream column and computes all
    three hashes here, after any shuffle of the input.
    """
    return signed_events.select(
        evidence_hash("event_id").alias("settlement_event_key"),
        "event_id",
        "settlement_id",
        "merchant_id",
        "legal_entity",
        "accounting_date",
        "currency",
        "event_type",
        "event_ts",
        "gross_amount",
        "fee_amount",
        "net_amount",
        "signed_net_amount",
        "status",
        "source_updated_at",
        "source_relation",
        event_fingerprint(),
        evidence_hash(*RECORD_HASH_INPUTS).alias("record_hash"),
    )


def drop_hash_columns(events: DataFrame) -> DataFrame:
    """Drop the hashes, which dominate row size, from signed events or fact rows. :func:`to_fact` restores them."""
    return events.drop(
        "settlement_event_key", "source_record_fingerprint", "record_hash"
    )


def build_fact_by_business_key(
    staged_events: DataFrame, staged_merchants: DataFrame
) -> DataFrame:
    """Build a fact table deduplicated by business key, so an event sent under several IDs is counted once.

    The most recently updated record is kept, and its status determines whether the event is final.
    """
    newest_first = struct(
        isnull("source_updated_at").alias("unstamped"),
        (moment(EPOCH) - col("source_updated_at")).alias("age"),
        "event_id",
        "event_date",
        "net_amount",
        "currency",
        "status",
    )
    deduplicated = (
        staged_events.groupBy(*BUSINESS_KEY)
        .agg(F.min(newest_first).alias("representative"), count("*").alias("id_count"))
        .select(*BUSINESS_KEY, "representative.*", "id_count")
    )
    return with_current_entity(book_events(deduplicated), staged_merchants).select(
        evidence_hash(*BUSINESS_KEY).alias("settlement_event_key"),
        "event_id",
        "settlement_id",
        "merchant_id",
        "legal_entity",
        "accounting_date",
        "currency",
        "event_type",
        "event_ts",
        "signed_net_amount",
        "id_count",
    )


def select_payable_entries(
    staged_journal: DataFrame, account: int = DEFAULT_POLICY.payable_account
) -> DataFrame:
    """Return journal lines on the merchant payable account, netted as credit minus debit."""
    return staged_journal.filter(col("account") == account).select(
        "je_id",
        "posting_date",
        "legal_entity",
        "currency",
        "account",
        "debit_amount",
        "credit_amount",
        ledger_amount().alias("gl_net_amount"),
        "memo",
        "created_at",
        "source_record_fingerprint",
        "source_relation",
    )


def union_events_and_entries(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Union signed events (or fact rows) and payable entries under a common schema.

    A journal line's merchant is the first merchant ID in its memo, if any. An event's ``gross_excess`` is the
    overstatement from posting gross instead of net. It is zero for adjustments, which have no separate gross amount.
    """
    settlements = events.select(
        lit(SETTLEMENT_SIDE).alias("side"),
        col("event_id").alias("record_id"),
        col("accounting_date").alias("posting_date"),
        "legal_entity",
        "currency",
        "merchant_id",
        col("signed_net_amount").alias("amount"),
        col("source_updated_at").alias("written_at"),
        "source_record_fingerprint",
        expr("if(event_type = 'ADJUSTED', 0, gross_amount - net_amount)").alias(
            "gross_excess"
        ),
    )
    postings = entries.select(
        lit(GL_SIDE).alias("side"),
        col("je_id").alias("record_id"),
        "posting_date",
        "legal_entity",
        "currency",
        regexp_substr("memo", lit("mer_[0-9]+")).alias("merchant_id"),
        col("gl_net_amount").alias("amount"),
        col("created_at").alias("written_at"),
        "source_record_fingerprint",
        "memo",
    )
    return settlements.unionByName(postings, allowMissingColumns=True)
