"""Tie-out exception analysis: supporting records, merchant breakdowns, aging and offsetting variances."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from tiepoint.audit.certification import with_is_open
from tiepoint.functions.clock import day_of
from tiepoint.functions.money import total, total_or_zero
from tiepoint.ledger.subledger import GL_SIDE, SETTLEMENT_SIDE
from tiepoint.ledger.tieout import GRAIN, has_complete_grain, is_exception
from tiepoint.operators.joins import lookup
from tiepoint.policy import DEFAULT_POLICY
from tiepoint.sources.scratch import materialize


def filter_actionable_exceptions(tieout: DataFrame) -> DataFrame:
    """Return exceptions with a non-null date, entity and currency. The rest need their data fixed first."""
    return tieout.filter(is_exception() & has_complete_grain())


def sum_side_amounts(side: str) -> Column:
    """Return an aggregate expression that sums the record amounts for ``side``, defaulting to zero."""
    return total_or_zero(when(col("side") == side, col("amount")))


def posting_run_date() -> Column:
    """Return the business date of a record's nightly posting run, which posts the prior day's payment system writes."""
    return date_sub(day_of("written_at"), (col("side") == GL_SIDE).cast("int"))


def get_supporting_records(tieout: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``records`` that contribute to each exception, with its ``tieout_key`` and status.

    The join uses side and exact grain because ``tieout_key`` is not always unique. Exceptions are
    materialized first so that Spark knows their size and can filter the records as they are scanned.
    """
    stack_expr = f"stack(2, '{SETTLEMENT_SIDE}', settlement_event_count, '{GL_SIDE}', gl_entry_count)"
    exception_sides = (
        tieout.filter(is_exception())
        .selectExpr(
            "tieout_key",
            *GRAIN,
            "reconciliation_status",
            f"{stack_expr} AS (side, record_count)",
        )
        .filter("record_count > 0")
        .drop("record_count")
    )
    return lookup(
        records,
        materialize(exception_sides),
        ["side", *GRAIN],
        "inner",
        match_nulls=True,
    )


def compute_merchant_variances(tieout: DataFrame, records: DataFrame) -> DataFrame:
    """Break down each actionable exception by merchant, keeping those whose settlement and GL totals differ."""
    merchant_variances = (
        records.groupBy(*GRAIN, "merchant_id")
        .agg(
            sum_side_amounts(SETTLEMENT_SIDE).alias("settlement_net"),
            sum_side_amounts(GL_SIDE).alias("gl_net"),
        )
        .withColumn("variance", col("settlement_net") - col("gl_net"))
        .filter("variance <> 0")
    )
    return lookup(
        merchant_variances,
        filter_actionable_exceptions(tieout).select(*GRAIN),
        GRAIN,
        "left_semi",
    )


def summarize_open_exceptions(
    tieout: DataFrame,
    resolutions: DataFrame,
    as_of: date,
    reprocess_days: int = DEFAULT_POLICY.reprocess_days,
) -> DataFrame:
    """Summarize open exception counts, variances and ages. Daily runs skip those outside the reprocessing window."""
    age = datediff(lit(as_of), "posting_date")
    return (
        with_is_open(tieout, resolutions)
        .filter("is_open")
        .groupBy("legal_entity", "currency", "investigation_priority")
        .agg(
            count("*").alias("open_count"),
            total("absolute_variance").alias("open_variance"),
            count_if(age > reprocess_days).alias("beyond_window_count"),
            F.max(age).alias("oldest_age_days"),
        )
    )


def find_timing_pairs(
    tieout: DataFrame,
    max_gap_days: int = DEFAULT_POLICY.reprocess_days,
    group_keys: Sequence[str] = ("legal_entity", "currency"),
) -> DataFrame:
    """Greedily pair nearby dates with offsetting variances, preferring the smallest gap, then the earliest date.

    Rows are partitioned by ``group_keys`` and absolute variance, and each is paired at most once. A partition
    has one row per date, so each row has at most ``max_gap_days`` later candidates.
    """
    partition_keys = [*group_keys, "absolute_variance"]
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(unix_date("posting_date"))
        .rangeBetween(1, max_gap_days)
    )
    candidate = struct(
        datediff("later.posting_date", "posting_date").alias("gap_days"),
        col("posting_date").alias("first_date"),
        col("later.posting_date").alias("second_date"),
        "variance",
    )

    def append_if_disjoint(acc: Column, pair: Column) -> Column:
        paired_dates = concat(acc["first_date"], acc["second_date"])
        candidate_dates = array(pair["first_date"], pair["second_date"])
        return when(arrays_overlap(paired_dates, candidate_dates), acc).otherwise(
            array_append(acc, pair)
        )

    return (
        tieout.filter(has_complete_grain() & (col("variance") != 0))
        .withColumn(
            "reachable", collect_list(struct("posting_date", "variance")).over(window)
        )
        .withColumn("later", explode("reachable"))
        .filter("variance + later.variance = 0")
        .groupBy(*partition_keys)
        .agg(sort_array(collect_list(candidate)).alias("candidates"))
        .select(
            "*",
            inline(
                aggregate("candidates", array(get("candidates", 0)), append_if_disjoint)
            ),
        )
        .select(*group_keys, "first_date", "second_date", "gap_days", "variance")
    )
