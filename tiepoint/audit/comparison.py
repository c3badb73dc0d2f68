"""Compare two builds of the same table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    equal_null,
    expr,
    isnotnull,
    isnull,
    sha2,
    sort_array,
    when,
    zeroifnull,
)

from tiepoint.functions.hashing import pack_digest
from tiepoint.functions.money import TOTAL_TYPE, total, total_or_zero
from tiepoint.ledger.tieout import GRAIN
from tiepoint.operators.frames import union_with_label

UNCHANGED = "UNCHANGED"

_BUILDS = ("before", "after")


def compare_tieouts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report whether each ``tieout_key`` was added or removed, or its result or lineage changed.

    A key has multiple rows only when grain values differ in case or padding, or when a grain with a
    null column appears once per side, so its hashes are compared as short sorted arrays.
    """
    return (
        union_with_label({"before": before, "after": after}, "build")
        .groupBy("tieout_key", "posting_date")
        .agg(
            _classify_change(),
            _differs("evidence_hash").alias("evidence_changed"),
            _differs("tieout_fingerprint").alias("lineage_changed"),
            *(
                total(_value_in_build(build, "variance")).alias(f"variance_{build}")
                for build in _BUILDS
            ),
        )
    )


def compute_grain_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each changed grain with its net amounts, variance and counts before and after, and each side's adjustment.

    A missing row counts as zero. ``needs_booking`` is false when only counts or lineage changed, and
    ``change_hash`` identifies the grain's new state.
    """
    metrics = [
        *((name, total_or_zero) for name in ("settlement_net", "gl_net", "variance")),
        *(
            (name, lambda count: zeroifnull(F.sum(count)))
            for name in ("settlement_event_count", "gl_entry_count")
        ),
    ]
    new_state = concat_ws(
        "|",
        _collect_sorted_values("after", "evidence_hash"),
        _collect_sorted_values("after", "tieout_fingerprint"),
    )
    adjustments = {
        f"{side}_adjustment": (
            col(f"{side}_net_after") - col(f"{side}_net_before")
        ).cast(TOTAL_TYPE)
        for side in ("settlement", "gl")
    }
    return (
        union_with_label({"before": before, "after": after}, "build")
        .groupBy("tieout_key", *GRAIN)
        .agg(
            _classify_change(),
            sha2(new_state, 256).alias("change_hash"),
            *(
                agg_func(_value_in_build(build, name)).alias(f"{name}_{build}")
                for name, agg_func in metrics
                for build in _BUILDS
            ),
        )
        .filter(col("change_kind") != UNCHANGED)
        .withColumns(adjustments)
        .withColumn(
            "needs_booking", expr("settlement_adjustment <> 0 OR gl_adjustment <> 0")
        )
    )


def detect_fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return events that differ between the incremental fact table and a full rebuild, with the drift type."""

    def select_with_prefix(fact: DataFrame, prefix: str) -> DataFrame:
        return fact.select(
            "event_id",
            pack_digest("source_record_fingerprint").alias(f"{prefix}_version"),
            col("accounting_date").alias(f"{prefix}_date"),
            col("legal_entity").alias(f"{prefix}_entity"),
            col("signed_net_amount").alias(f"{prefix}_amount"),
        )

    drift = (
        when(isnull("stored_version"), "MISSING")
        .when(isnull("rebuilt_version"), "RETRACTED")
        .when(col("stored_version") != col("rebuilt_version"), "OLD_VERSION")
        .when(~equal_null("stored_entity", "rebuilt_entity"), "OLD_ENTITY")
    )
    output_columns = (
        f"{prefix}_{field}"
        for field in ("date", "entity", "amount")
        for prefix in ("stored", "rebuilt")
    )
    return (
        select_with_prefix(stored, "stored")
        .join(select_with_prefix(rebuilt, "rebuilt"), "event_id", "full")
        .select("event_id", drift.alias("drift"), *output_columns)
        .filter(isnotnull("drift"))
    )


def _value_in_build(build: str, column: str) -> Column:
    return when(col("build") == build, col(column))


def _collect_sorted_values(build: str, column: str) -> Column:
    return sort_array(collect_list(_value_in_build(build, column)))


def _is_absent_from(build: str) -> Column:
    return F.count(_value_in_build(build, "build")) == 0


def _differs(column: str) -> Column:
    in_both = ~_is_absent_from("before") & ~_is_absent_from("after")
    return when(
        in_both,
        _collect_sorted_values("before", column)
        != _collect_sorted_values("after", column),
    )


def _classify_change() -> Column:
    return (
        when(_is_absent_from("before"), "ADDED")
        .when(_is_absent_from("after"), "REMOVED")
        .when(_differs("evidence_hash") | _differs("tieout_fingerprint"), "CHANGED")
        .otherwise(UNCHANGED)
        .alias("change_kind")
    )
