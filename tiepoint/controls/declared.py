"""Check definitions for the close. Data quality failures are errors; reconciliation differences are warnings."""

from tiepoint.controls.checks import (
    WARN,
    Check,
    accepted_values,
    fail_above_pct,
    fail_if,
    not_null,
    unique,
    unique_combination,
)
from tiepoint.ledger.staging import SOURCE_TIMEZONE
from tiepoint.ledger.tieout import (
    CERTIFICATION_STATUSES,
    DIRECTIONS_BY_SIGN,
    GRAIN,
    HASH_INPUTS,
    RECONCILIATION_STATUSES,
)
from tiepoint.policy import DEFAULT_POLICY, Policy
from tiepoint.sources.schemas import FEED_SCHEMAS

# Accepted codes from the payment system.
EVENT_TYPES = ("SETTLED", "REVERSED", "ADJUSTED", "CHARGEBACK")
EVENT_STATUSES = ("PENDING", "FINAL")

# True when a stored status differs from the one derived from the row's values. Defined independently of the
# status assignment logic so they can catch bugs in it. Rows whose derived status is null are not flagged.
BAD_VARIANCE_STATUS = """(
    variance_status <> CASE variance = 0 WHEN true THEN 'PASS' WHEN false THEN 'FAIL' END
) IS TRUE"""
BAD_RECONCILIATION_STATUS = """(
    reconciliation_status <> CASE
        WHEN has_settlement_activity <> has_gl_activity THEN if(has_gl_activity, 'GL_ONLY', 'SETTLEMENT_ONLY')
        WHEN has_settlement_activity AND has_gl_activity
            THEN CASE variance = 0 WHEN true THEN 'MATCHED' WHEN false THEN 'AMOUNT_VARIANCE' END
    END
) IS TRUE"""


def _not_null_checks(*columns: str) -> list[Check]:
    return [not_null(column) for column in columns]


_EVENT_CODE_CHECKS = [
    accepted_values("event_type", EVENT_TYPES),
    accepted_values("status", EVENT_STATUSES),
]
_LINEAGE_CHECKS = [
    *_not_null_checks("source_timezone", "source_relation"),
    accepted_values("source_timezone", [SOURCE_TIMEZONE]),
]

# Validate raw values against the upstream data contracts, even where staging can clean them.
SOURCE_CHECKS = {
    "settlement_events": [
        *_not_null_checks(
            "event_id",
            "settlement_id",
            "merchant_id",
            "event_type",
            "status",
            "currency",
            "source_updated_at",
        ),
        *_EVENT_CODE_CHECKS,
    ],
    "journal_entries": [
        *_not_null_checks(
            "je_id", "posting_date", "account", "entity", "currency", "created_at"
        ),
        unique("je_id"),
    ],
    "merchants": [
        *_not_null_checks("merchant_id", "legal_entity", "country", "updated_at"),
        unique("merchant_id"),
    ],
}

STAGING_CHECKS = {
    "staged_events": [
        *_not_null_checks(
            *FEED_SCHEMAS["settlement_events"].names,
            "event_ts_utc",
            "event_date",
            "source_updated_at_utc",
        ),
        unique("event_id"),
        *_EVENT_CODE_CHECKS,
        *_LINEAGE_CHECKS,
    ],
    "staged_journal": [
        *_not_null_checks(
            "je_id",
            "posting_date",
            "account",
            "legal_entity",
            "currency",
            "created_at_utc",
        ),
        unique("je_id"),
        *_LINEAGE_CHECKS,
    ],
    "staged_merchants": [
        *_not_null_checks("merchant_id", "legal_entity", "country", "updated_at_utc"),
        unique("merchant_id"),
        *_LINEAGE_CHECKS,
    ],
}

FACT_CHECKS = [
    *_not_null_checks(
        "settlement_event_key",
        "event_id",
        "settlement_id",
        "merchant_id",
        "legal_entity",
    ),
    *_not_null_checks(
        "accounting_date", "currency", "signed_net_amount", "record_hash"
    ),
    unique("settlement_event_key"),
    unique("event_id"),
]


def tieout_checks(policy: Policy = DEFAULT_POLICY) -> list[Check]:
    """Return the tie-out checks, using the thresholds from ``policy``."""
    return [
        *_not_null_checks(*HASH_INPUTS, *HASH_INPUTS["evidence_hash"]),
        *_not_null_checks(
            "absolute_variance",
            "variance_direction",
            "needs_investigation",
            "investigation_priority",
        ),
        *_not_null_checks("latest_source_activity_at", "certification_status"),
        unique("tieout_key"),
        unique_combination(GRAIN),
        accepted_values("variance_direction", list(DIRECTIONS_BY_SIGN.values())),
        accepted_values("variance_status", ["PASS", "FAIL"]),
        accepted_values("reconciliation_status", RECONCILIATION_STATUSES),
        accepted_values("investigation_priority", ["HIGH", "MEDIUM", "LOW"]),
        accepted_values("certification_status", CERTIFICATION_STATUSES),
        fail_if(
            "valid_status", f"{BAD_VARIANCE_STATUS} OR {BAD_RECONCILIATION_STATUS}"
        ),
        fail_if(
            "material_variance",
            f"absolute_variance > {policy.material_variance:f}",
            WARN,
        ),
        fail_above_pct(
            "exception_rate",
            "reconciliation_status <> 'MATCHED'",
            policy.max_exception_pct,
            WARN,
        ),
    ]


def declared_checks(policy: Policy = DEFAULT_POLICY) -> dict[str, list[Check]]:
    """Return all checks for the close, keyed by relation name."""
    return {
        **SOURCE_CHECKS,
        **STAGING_CHECKS,
        "settlement_fact": FACT_CHECKS,
        "tieout": tieout_checks(policy),
    }
