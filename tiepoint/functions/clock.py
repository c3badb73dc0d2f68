"""Date and time expressions that are independent of the session time zone.

Source timestamps are timezone-naive. Built-ins such as ``date_trunc`` and ``timestamp_diff`` would first interpret
them in the session time zone, which shifts them around daylight saving transitions.
"""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, isnull, lit, trunc

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)

# Date partition values in ISO format; None represents the null-date partition.
Dates = Collection[str | None]


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Timezone-aware values are converted to UTC first."""
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def chronological(text: str) -> tuple[int, str]:
    """Return a sort key for a Spark date or timestamp string, whose year may be signed and of any length."""
    year_end = text.index("-", 1)
    return int(text[:year_end]), text[year_end:]


def utc_now() -> Column:
    """Return the query start time in UTC as a ``timestamp_ntz``."""
    return expr(
        "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_micros(now()) * 0.000001)"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    start, end = (
        col(column) if isinstance(column, str) else column for column in (start, end)
    )
    return (end - start).cast("decimal(20,6)")


def period_number(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Return the index of the timestamp's time bucket, counting periods of ``period_seconds`` from the Unix epoch."""
    return floor(seconds_between(moment(EPOCH), timestamp) / period_seconds).cast(
        "bigint"
    )


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def month_of(date_col: str) -> Column:
    """Truncate a date column to the first day of the month."""
    return trunc(date_col, "month")


def on_dates(date_col: str, dates: Dates) -> Column:
    """Build a filter for the given dates that supports predicate pushdown."""
    date_literals = ", ".join(f"DATE '{date}'" for date in sorted(filter(None, dates)))
    predicate = (
        expr(f"`{date_col}` IN ({date_literals})") if date_literals else lit(False)
    )
    return predicate | isnull(date_col) if None in dates else predicate
