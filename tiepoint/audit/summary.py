"""Summarize a tie-out in a single row so that two runs can be compared by fingerprint.

The digest text has one line per grain key, so its size scales with the number of days, entities and
currencies rather than the number of events. It excludes run timestamps and invocation IDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, md5, sha2

from tiepoint.ledger.tieout import (
    AMOUNT_VARIANCE,
    GL_ONLY,
    GRAIN,
    MATCHED,
    SETTLEMENT_ONLY,
    is_exception,
)

# Digest text format: the columns in each line, the value separator and the line separator.
DIGEST_COLUMNS = (
    "tieout_key",
    "evidence_hash",
    "latest_source_activity_at",
    "tieout_fingerprint",
)
VALUE_SEPARATOR, LINE_SEPARATOR = "|", "||"

COUNT_COLUMNS = (
    "row_count",
    "matched_count",
    "exception_count",
    "amount_variance_count",
    "gl_only_count",
    "settlement_only_count",
)


def summarize_tieout(tieout_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return status counts and the SHA-256 hash of the digest text, optionally grouped by ``group_cols``.

    For an empty tie-out, the status counts are null rather than zero because nothing was reconciled.
    """
    status = col("reconciliation_status")
    conditions = (
        status == MATCHED,
        is_exception(),
        status == AMOUNT_VARIANCE,
        status == GL_ONLY,
        status == SETTLEMENT_ONLY,
    )
    counts = [F.count("*"), *(F.sum(condition.cast("int")) for condition in conditions)]
    return tieout_df.groupBy(*group_cols).agg(
        *(count.alias(name) for name, count in zip(COUNT_COLUMNS, counts, strict=True)),
        sha2(coalesce(_digest_text(), lit("")), 256).alias("output_fingerprint"),
    )


def replay_fingerprint(tieout_df: DataFrame) -> DataFrame:
    """Return the row count and the MD5 hash of the digest text. The hash is null if the text has no lines."""
    return tieout_df.agg(
        F.count("*").alias("row_count"), md5(_digest_text()).alias("output_fingerprint")
    )


def _digest_text() -> Column:
    """Aggregate the digest lines in grain order, skipping rows with a null source activity timestamp."""
    line_sql = f" || '{VALUE_SEPARATOR}' || ".join(
        f"CAST({name} AS STRING)" for name in DIGEST_COLUMNS
    )
    order_by_sql = ", ".join(f"{key} NULLS LAST" for key in (*GRAIN, line_sql))
    return expr(
        f"listagg({line_sql}, '{LINE_SEPARATOR}') WITHIN GROUP (ORDER BY {order_by_sql})"
    )
