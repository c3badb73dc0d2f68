"""Internal consistency checks for archived evidence whose raw sources are no longer available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, expr, isnotnull, struct

from tiepoint.controls.declared import BAD_RECONCILIATION_STATUS, BAD_VARIANCE_STATUS
from tiepoint.functions.hashing import evidence_hash
from tiepoint.ledger.tieout import FINAL, GRAIN, HASH_INPUTS, has_complete_grain
from tiepoint.operators.joins import lookup


def find_inconsistent_statuses(archive: DataFrame) -> DataFrame:
    """Return rows whose statuses are inconsistent with their variance and activity flags."""
    return archive.select(
        "invocation_id",
        *GRAIN,
        "variance",
        "variance_status",
        "reconciliation_status",
        expr(BAD_VARIANCE_STATUS).alias("bad_variance_status"),
        expr(BAD_RECONCILIATION_STATUS).alias("bad_reconciliation_status"),
    ).filter("bad_variance_status OR bad_reconciliation_status")


def find_duplicate_grains(archive: DataFrame) -> DataFrame:
    """Return grains that appear more than once within a run."""
    return (
        archive.groupBy("invocation_id", *GRAIN)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_hash_mismatches(archive: DataFrame) -> DataFrame:
    """Return rows whose stored hash is missing or differs from the hash recomputed from their values."""
    recomputed_hash = evidence_hash(*HASH_INPUTS["evidence_hash"]).alias(
        "recomputed_hash"
    )
    rehashed = archive.select("invocation_id", *GRAIN, "evidence_hash", recomputed_hash)
    return rehashed.filter(~equal_null("evidence_hash", "recomputed_hash"))


def find_changes_after_certification(archive: DataFrame) -> DataFrame:
    """Return runs that recorded a different result for a grain after its first certification."""
    valid_rows = archive.filter(has_complete_grain() & isnotnull("evidence_hash"))
    baselines = (
        valid_rows.filter(col("certification_status") == FINAL)
        .groupBy(*GRAIN)
        .agg(
            F.min(struct("loaded_at", "invocation_id", "evidence_hash")).alias(
                "certified"
            )
        )
    )
    results = valid_rows.groupBy(*GRAIN, "invocation_id", "evidence_hash").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    is_later_change = expr(
        "loaded_at > certified.loaded_at AND evidence_hash <> certified.evidence_hash"
    )
    return lookup(results, baselines, GRAIN, "inner", condition=is_later_change).select(
        *GRAIN,
        "invocation_id",
        "evidence_hash",
        col("certified.invocation_id").alias("certified_invocation_id"),
        col("certified.loaded_at").alias("certified_at"),
        col("certified.evidence_hash").alias("certified_hash"),
    )
