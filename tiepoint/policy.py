"""Accounting policy settings used by the jobs."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Accounts, thresholds and time windows set by Finance. Thresholds apply per currency, with no FX conversion.

    Attributes:
        payable_account: Ledger account that settlements are posted to.
        high_priority_variance: Absolute variance at or above which an exception is high priority.
        material_variance: Absolute variance above which the materiality control warns.
        max_exception_pct: Percentage of unmatched tie-out rows above which a feed is presumed broken.
        lookback_days: Days before the high watermark from which a daily run re-reads events.
        late_arrival_days: Maximum allowed delay for late-arriving source data.
        reprocess_days: Number of past posting dates that a daily run recomputes.
        freshness_days: Maximum age of a source's latest record before the source is considered stale.
        retention_years: Retention period for a run's audit evidence.
    """

    payable_account: int = 2100
    high_priority_variance: Decimal = Decimal(100)
    material_variance: Decimal = Decimal(1000)
    max_exception_pct: int = 50
    lookback_days: int = 2
    late_arrival_days: int = 14
    reprocess_days: int = 16
    freshness_days: int = 90
    retention_years: int = 7


DEFAULT_POLICY = Policy()
