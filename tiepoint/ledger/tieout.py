"""Reconcile settlements against GL postings by posting date, legal entity and currency.

Each side is aggregated before the join, so all later steps process one row per grain key,
regardless of event volume.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    create_map,
    expr,
    greatest,
    isnotnull,
    lit,
    row_number,
    sign,
    try_divide,
    when,
    zeroifnull,
)

from tiepoint.functions.hashing import evidence_hash
from tiepoint.functions.money import TOTAL_TYPE, total
from tiepoint.policy import DEFAULT_POLICY

GRAIN = ("posting_date", "legal_entity", "currency")

# Status and variance direction codes for tie-out rows.
MATCHED, AMOUNT_VARIANCE, GL_ONLY, SETTLEMENT_ONLY = RECONCILIATION_STATUSES = (
    "MATCHED",
    "AMOUNT_VARIANCE",
    "GL_ONLY",
    "SETTLEMENT_ONLY",
)
PROVISIONAL, FINAL = CERTIFICATION_STATUSES = ("PROVISIONAL", "FINAL")
DIRECTIONS_BY_SIGN = {
    0: "NO_VARIANCE",
    1: "SETTLEMENT_GREATER_THAN_GL",
    -1: "GL_GREATER_THAN_SETTLEMENT",
}

# Hint text for each status. It is an input to the evidence hash, so the wording must not change.
ROOT_CAUSE_HINTS = {
    GL_ONLY: "GL posting exists without matching settlement activity at the posting date, legal entity, and currency grain.",
    SETTLEMENT_ONLY: "Settlement activity exists without matching Merchant Payable GL posting at the posting date, legal entity, and currency grain.",
    AMOUNT_VARIANCE: "Both settlement and GL activity exist, but the net amounts differ.",
    MATCHED: "Settlement activity matches Merchant Payable GL posting at the reconciliation grain.",
}

# Input columns for each row's key, result and lineage hashes, in hashing order.
HASH_INPUTS = {
    "tieout_key": GRAIN,
    "evidence_hash": (
        *GRAIN,
        "settlement_net",
        "gl_net",
        "variance",
        "variance_status",
        "reconciliation_status",
        "has_settlement_activity",
        "has_gl_activity",
        "settlement_event_count",
        "gl_entry_count",
        "deterministic_root_cause_hint",
    ),
    "tieout_fingerprint": (
        *GRAIN,
        "latest_settlement_source_updated_at",
        "latest_gl_created_at",
        "settlement_event_count",
        "gl_entry_count",
    ),
}

# The published columns, in order.
TIEOUT_COLUMNS = (
    "tieout_key",
    *GRAIN,
    "settlement_net",
    "gl_net",
    "variance",
    "absolute_variance",
    "variance_direction",
    "variance_pct_of_gl",
    "variance_status",
    "reconciliation_status",
    "has_settlement_activity",
    "has_gl_activity",
    "settlement_event_count",
    "gl_entry_count",
    "settlement_min_event_ts",
    "settlement_max_event_ts",
    "gl_min_created_at",
    "gl_max_created_at",
    "latest_settlement_source_updated_at",
    "latest_gl_created_at",
    "needs_investigation",
    "investigation_priority",
    "deterministic_root_cause_hint",
    "evidence_hash",
    "latest_source_activity_at",
    "tieout_fingerprint",
    "certification_status",
)


def is_exception() -> Column:
    """Return a predicate for tie-out rows that need investigation."""
    return col("reconciliation_status") != MATCHED


def has_complete_grain() -> Column:
    """Return a predicate for rows whose posting date, legal entity and currency are all non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in GRAIN))


def aggregate_settlements(events: DataFrame) -> DataFrame:
    """Aggregate signed events (or fact rows) by grain. Events with a null amount are counted but not summed."""
    return events.groupBy(
        col("accounting_date").alias("posting_date"), "legal_entity", "currency"
    ).agg(
        total("signed_net_amount").alias("settlement_net"),
        count("*").alias("settlement_event_count"),
        F.min("event_ts").alias("settlement_min_event_ts"),
        F.max("event_ts").alias("settlement_max_event_ts"),
        F.max("source_updated_at").alias("latest_settlement_source_updated_at"),
    )


def aggregate_postings(entries: DataFrame) -> DataFrame:
    """Aggregate payable entries by grain. Lines with a null amount are counted but not summed."""
    return entries.groupBy(*GRAIN).agg(
        total("gl_net_amount").alias("gl_net"),
        count("*").alias("gl_entry_count"),
        F.min("created_at").alias("gl_min_created_at"),
        F.max("created_at").alias("gl_max_created_at"),
        F.max("created_at").alias("latest_gl_created_at"),
    )


def align_totals(settlement_totals: DataFrame, gl_totals: DataFrame) -> DataFrame:
    """Full outer join settlement and GL totals on the grain.

    Null join keys never match, because two unknown entities are not necessarily the same entity.
    """
    return with_activity_flags(settlement_totals.join(gl_totals, list(GRAIN), "full"))


def with_activity_flags(joined: DataFrame) -> DataFrame:
    """Flag which sides have activity, and zero-fill the net and count of a missing side (one with a null count).

    A side has activity when it has records with a posting date, even if they net to zero.
    """
    measures = ("settlement_net", "gl_net", "settlement_event_count", "gl_entry_count")
    has_posting_date = isnotnull("posting_date")
    return joined.select(
        *GRAIN,
        (has_posting_date & isnotnull("settlement_event_count")).alias(
            "has_settlement_activity"
        ),
        (has_posting_date & isnotnull("gl_entry_count")).alias("has_gl_activity"),
        *(zeroifnull(name).alias(name) for name in measures),
        *(name for name in joined.columns if name not in (*GRAIN, *measures)),
    )


def with_latest_activity(aligned: DataFrame) -> DataFrame:
    """Add each row's latest update timestamp across both sources."""
    latest = greatest("latest_settlement_source_updated_at", "latest_gl_created_at")
    return aligned.withColumn("latest_source_activity_at", latest)


def classify(aligned: DataFrame) -> DataFrame:
    """Compute and classify variances with zero tolerance. A missing side takes precedence over amount checks."""
    variance = col("variance")
    has_settlement = col("has_settlement_activity")
    has_gl = col("has_gl_activity")
    one_sided_status = when(has_gl, GL_ONLY).otherwise(SETTLEMENT_ONLY)
    amount_status = when(variance == 0, MATCHED).otherwise(AMOUNT_VARIANCE)
    with_variance = aligned.withColumn(
        "variance", (col("settlement_net") - col("gl_net")).cast(TOTAL_TYPE)
    )
    return with_variance.withColumns(
        {
            "absolute_variance": F.abs(variance),
            "variance_direction": _map_code_to_text(
                sign(variance).cast("int"), DIRECTIONS_BY_SIGN
            ),
            "variance_pct_of_gl": F.abs(
                try_divide(variance.cast("double"), col("gl_net").cast("double"))
            ),
            "variance_status": when(variance == 0, "PASS").otherwise("FAIL"),
            "reconciliation_status": when(
                has_settlement != has_gl, one_sided_status
            ).otherwise(amount_status),
        }
    )


def triage(
    classified: DataFrame,
    high_priority_variance: Decimal = DEFAULT_POLICY.high_priority_variance,
) -> DataFrame:
    """Add the investigation flag, priority and deterministic root-cause hint."""
    status = col("reconciliation_status")
    abs_variance = col("absolute_variance")
    is_urgent = status.isin(GL_ONLY, SETTLEMENT_ONLY) | (
        abs_variance >= high_priority_variance
    )
    return classified.withColumns(
        {
            "needs_investigation": is_exception(),
            "investigation_priority": when(is_urgent, "HIGH")
            .when(abs_variance > 0, "MEDIUM")
            .otherwise("LOW"),
            "deterministic_root_cause_hint": _map_code_to_text(
                status, ROOT_CAUSE_HINTS
            ),
        }
    )


def with_hashes(triaged: DataFrame, *names: str) -> DataFrame:
    """Add the named hash columns defined in :data:`HASH_INPUTS`."""
    return triaged.withColumns(
        {name: evidence_hash(*HASH_INPUTS[name]) for name in names}
    )


def tie_out(
    events: DataFrame,
    entries: DataFrame,
    high_priority_variance: Decimal = DEFAULT_POLICY.high_priority_variance,
) -> DataFrame:
    """Build the complete, provisional tie-out of signed events (or fact rows) against payable entries."""
    return (
        align_totals(aggregate_settlements(events), aggregate_postings(entries))
        .transform(with_latest_activity)
        .transform(classify)
        .transform(triage, high_priority_variance)
        .transform(with_hashes, *HASH_INPUTS)
        .withColumn("certification_status", lit(PROVISIONAL))
        .select(*TIEOUT_COLUMNS)
    )


def get_first_page(tieout: DataFrame, page_size: int = 100) -> DataFrame:
    """Return the first ``page_size`` tie-out rows in grain order, numbered for the accounting report."""
    sort_order = [asc_nulls_last(name) for name in (*GRAIN, "evidence_hash")]
    return (
        tieout.orderBy(*sort_order)
        .limit(page_size)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("line_no"),
            *GRAIN,
            "settlement_net",
            "gl_net",
            "variance",
            "reconciliation_status",
            "investigation_priority",
            "evidence_hash",
        )
    )


def _map_code_to_text(code: Column, text_by_code: dict) -> Column:
    return create_map(*(lit(item) for pair in text_by_code.items() for item in pair))[
        code
    ]
