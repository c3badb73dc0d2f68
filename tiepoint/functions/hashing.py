"""Deterministic hashes that an auditor can recompute to verify any stored row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    try_to_binary,
    when,
)

# These define the hash input format; changing either value invalidates all stored evidence hashes.
NULL_MARKER = "_evidence_hash_null_"
SEPARATOR = "|"


def evidence_hash(*columns: str) -> Column:
    """Return the hex SHA-256 of the given columns, in order, after upper-casing and trimming their values.

    Nulls use a lower-case sentinel, which cannot collide with an upper-cased value. The hash depends on each
    value's string representation, so pass amounts as decimals of scale 2 and timestamps as ``timestamp_ntz``.
    """
    parts = ", ".join(
        f"coalesce(trim(upper(CAST(`{name}` AS STRING))), '{NULL_MARKER}')"
        for name in columns
    )
    return expr(f"sha2(concat_ws('{SEPARATOR}', {parts}), 256)")


def pack_digest(digest_col: str) -> Column:
    """Pack hex digests into 32 bytes to reduce shuffle size. Other strings get a 33-byte prefix to avoid collisions."""
    digest_bytes = try_to_binary(digest_col, lit("hex"))
    is_digest = (octet_length(digest_col) == 64) & (
        lower(F.hex(digest_bytes)) == col(digest_col)
    )
    return when(is_digest, digest_bytes).otherwise(
        concat(lit(bytes(33)), col(digest_col).cast("binary"))
    )
