"""Period certification. A period is one calendar month for one legal entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    trim,
    upper,
    when,
)

from tiepoint.functions.clock import month_of
from tiepoint.functions.money import total_or_zero
from tiepoint.ledger.tieout import FINAL, GRAIN, PROVISIONAL, is_exception
from tiepoint.operators.joins import lookup

PERIOD_KEYS = ("legal_entity", "period_start")


def with_period(df: DataFrame) -> DataFrame:
    """Add ``period_start``, the first day of each row's posting month."""
    return df.withColumn("period_start", month_of("posting_date"))


def standardize_tickets(resolutions: DataFrame) -> DataFrame:
    """Uppercase the currency codes of exception tickets to match the tie-out."""
    return resolutions.withColumn("currency", upper("currency"))


def filter_documented_resolutions(resolutions: DataFrame) -> DataFrame:
    """Return resolved tickets with a non-blank note, as required for certification."""
    return standardize_tickets(resolutions).filter(
        isnotnull("resolved_at") & (trim("note") != "")
    )


def with_is_open(tieout: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Add ``is_open``: whether the row is an exception that still lacks a documented resolution."""
    resolution_counts = (
        filter_documented_resolutions(resolutions)
        .groupBy(*GRAIN)
        .agg(count("*").alias("tickets"))
    )
    flagged = lookup(tieout, resolution_counts, GRAIN).withColumn(
        "is_open", is_exception() & isnull("tickets")
    )
    return flagged.drop("tickets")


def get_first_approvals(approvals: DataFrame) -> DataFrame:
    """Return the earliest approval timestamp for each period."""
    approved = approvals.filter(isnotnull("approved_at"))
    return approved.groupBy(*PERIOD_KEYS).agg(F.min("approved_at").alias("approved_at"))


def assess_periods(
    tieout: DataFrame, resolutions: DataFrame, approvals: DataFrame
) -> DataFrame:
    """Compute each period's certification status: FINAL once it is approved and has no open exceptions."""
    period_rows = with_period(tieout).filter(
        isnotnull("legal_entity") & isnotnull("period_start")
    )
    period_counts = (
        with_is_open(period_rows, resolutions)
        .groupBy(*PERIOD_KEYS)
        .agg(
            count("*").alias("row_count"),
            count_if(is_exception()).alias("exception_count"),
            count_if("is_open").alias("unresolved_count"),
        )
    )
    is_certifiable = isnotnull("approved_at") & (col("unresolved_count") == 0)
    return lookup(
        period_counts, get_first_approvals(approvals), PERIOD_KEYS
    ).withColumn(
        "certification_status", when(is_certifiable, FINAL).otherwise(PROVISIONAL)
    )


def get_certified_periods(tieout: DataFrame) -> DataFrame:
    """Return the distinct periods with rows marked FINAL."""
    return (
        with_period(tieout.filter(col("certification_status") == FINAL))
        .select(*PERIOD_KEYS)
        .distinct()
    )


def filter_to_periods(tieout: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the rows that belong to one of ``periods``."""
    return lookup(with_period(tieout), periods, PERIOD_KEYS, "left_semi").drop(
        "period_start"
    )


def exclude_periods(tieout: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the rows outside ``periods``, including those with a null entity or date."""
    return lookup(with_period(tieout), periods, PERIOD_KEYS, "left_anti").drop(
        "period_start"
    )


def mark_certified(tieout: DataFrame, periods: DataFrame) -> DataFrame:
    """Mark the tie-out rows in ``periods`` as FINAL, leaving all metrics and hashes unchanged."""
    certified = filter_to_periods(tieout, periods).withColumn(
        "certification_status", lit(FINAL)
    )
    return certified.unionByName(exclude_periods(tieout, periods))


def find_activity_after_approval(records: DataFrame, approvals: DataFrame) -> DataFrame:
    """Summarize each side's records written after their period was approved (cut-off control)."""
    is_after_approval = col("written_at") > col("approved_at")
    return (
        lookup(
            with_period(records),
            get_first_approvals(approvals),
            PERIOD_KEYS,
            "inner",
            condition=is_after_approval,
        )
        .groupBy(*PERIOD_KEYS, "currency", "side", "approved_at")
        .agg(
            count("*").alias("record_count"),
            total_or_zero("amount").alias("net_amount"),
            F.max("written_at").alias("last_changed_at"),
        )
    )
