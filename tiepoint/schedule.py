"""Default close calendar for the built-in queries.

Fixed dates make query results deterministic for a given input. The CLI uses the system clock.
"""

from datetime import date, datetime

# The April 2025 close, and the baseline build a week earlier that incremental runs start from.
CLOSE = datetime(2025, 5, 1, 8)
EARLIER_BUILD = datetime(2025, 4, 24, 8)

JANUARY_CLOSE = datetime(2025, 2, 1, 8)
EARLIER_DAILY_RUNS = (datetime(2025, 4, 29, 8), datetime(2025, 4, 30, 8))
EARLIER_GATED_RUNS = (datetime(2025, 1, 25, 8), JANUARY_CLOSE, JANUARY_CLOSE)
RETENTION_PASSES = (date(2027, 1, 1), date(2030, 1, 1))
MERCHANT_SNAPSHOTS = (datetime(2025, 1, 1, 8), datetime(2025, 3, 1, 8))
FRESHNESS_CHECKS = (CLOSE, datetime(2025, 7, 30))

# Models are trained on data before these cutoff dates and score data on or after them.
CLOSING_MONTH = date(2025, 4, 1)
CLOSING_MONTH_DAYS = 30
PREVIOUS_MONTH = date(2025, 3, 1)
