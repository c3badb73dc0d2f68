"""Balance and exposure reports. Running totals use daily or monthly aggregates, never individual events."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    when,
)

from tiepoint.functions.clock import month_of
from tiepoint.functions.money import RETURN_TYPES, total, total_or_zero
from tiepoint.ledger.subledger import book_events, with_current_entity
from tiepoint.ledger.tieout import is_exception
from tiepoint.operators.joins import lookup
from tiepoint.policy import DEFAULT_POLICY


def roll_forward(tieout: DataFrame) -> DataFrame:
    """Compute monthly settlement and GL payable balances. Timing differences net out of ``closing_variance``."""
    monthly_totals = (
        tieout.filter(isnotnull("posting_date"))
        .groupBy(
            "legal_entity", "currency", month_of("posting_date").alias("period_start")
        )
        .agg(
            total("settlement_net").alias("settlement_movement"),
            total("gl_net").alias("gl_movement"),
            count_if(is_exception()).alias("exception_count"),
        )
    )
    window = Window.partitionBy("legal_entity", "currency").orderBy("period_start")
    settlement_closing = F.sum("settlement_movement").over(window)
    gl_closing = F.sum("gl_movement").over(window)
    return monthly_totals.select(
        "legal_entity",
        "currency",
        "period_start",
        (settlement_closing - col("settlement_movement")).alias("settlement_opening"),
        "settlement_movement",
        settlement_closing.alias("settlement_closing"),
        (gl_closing - col("gl_movement")).alias("gl_opening"),
        "gl_movement",
        gl_closing.alias("gl_closing"),
        (settlement_closing - gl_closing).alias("closing_variance"),
        "exception_count",
    )


def build_merchant_statements(final_events: DataFrame) -> DataFrame:
    """Return daily net settlements per merchant and currency, with opening and closing balances."""
    daily_totals = (
        final_events.filter(isnotnull("merchant_id") & isnotnull("accounting_date"))
        .groupBy("merchant_id", "currency", "accounting_date")
        .agg(
            count("*").alias("event_count"),
            total_or_zero("signed_net_amount").alias("day_net"),
        )
    )
    closing_balance = F.sum("day_net").over(
        Window.partitionBy("merchant_id", "currency").orderBy("accounting_date")
    )
    return daily_totals.select(
        "merchant_id",
        "currency",
        "accounting_date",
        "event_count",
        (closing_balance - col("day_net")).alias("opening_balance"),
        "day_net",
        closing_balance.alias("closing_balance"),
    )


def summarize_settlement_outcomes(final_events: DataFrame) -> DataFrame:
    """Net each settlement against its returns and adjustments, and classify it by how much was returned."""

    def sum_net_amount(*event_types: str) -> Column:
        return total_or_zero(
            when(col("event_type").isin(*event_types), col("signed_net_amount"))
        )

    settled_net = sum_net_amount("SETTLED")
    returned_net = sum_net_amount(*RETURN_TYPES)
    lifecycle_state = (
        when(~bool_or(col("event_type") == "SETTLED"), "NEVER_SETTLED")
        .when(returned_net == 0, "INTACT")
        .when(settled_net + returned_net > 0, "PARTLY_RETURNED")
        .when(settled_net + returned_net == 0, "FULLY_RETURNED")
        .otherwise("OVER_RETURNED")
    )
    return (
        final_events.filter(isnotnull("settlement_id") & isnotnull("signed_net_amount"))
        .groupBy("settlement_id", "currency")
        .agg(
            count("*").alias("event_count"),
            settled_net.alias("settled_net"),
            returned_net.alias("returned_net"),
            sum_net_amount("ADJUSTED").alias("adjusted_net"),
            total("signed_net_amount").alias("remaining_net"),
            lifecycle_state.alias("lifecycle_state"),
        )
    )


def summarize_pending_by_age(
    staged_events: DataFrame,
    staged_merchants: DataFrame,
    as_of: date,
    expected_days: int = DEFAULT_POLICY.late_arrival_days,
) -> DataFrame:
    """Summarize pending events that may still enter the tie-out, split by whether finalization is overdue."""
    age = datediff(lit(as_of), "accounting_date")
    age_band = (
        when(age <= expected_days, "EXPECTED")
        .when(age > expected_days, "OVERDUE")
        .otherwise("UNDATED")
    )
    merchant_totals = (
        book_events(staged_events, "PENDING")
        .groupBy("merchant_id", "currency", age_band.alias("age_band"))
        .agg(
            count("*").alias("events"),
            total("signed_net_amount").alias("net"),
            F.min("event_ts").alias("oldest"),
        )
    )
    return (
        with_current_entity(merchant_totals, staged_merchants)
        .groupBy("legal_entity", "currency", "age_band")
        .agg(
            F.sum("events").alias("event_count"),
            total_or_zero("net").alias("pending_net"),
            F.min("oldest").alias("oldest_event_ts"),
        )
    )


def find_unmapped_merchants(
    final_events: DataFrame, staged_merchants: DataFrame
) -> DataFrame:
    """Return merchants whose finalized events map to no legal entity, with the reason and affected totals."""
    merchant_lookup = staged_merchants.select(
        "merchant_id", "legal_entity", lit(True).alias("is_registered")
    )
    reason = (
        when(isnull("merchant_id"), "NO_MERCHANT_ID")
        .when(col("is_registered"), "NO_ENTITY")
        .otherwise("UNKNOWN_MERCHANT")
    )
    activity = final_events.groupBy("merchant_id", "currency").agg(
        count("*").alias("event_count"),
        total_or_zero("signed_net_amount").alias("net_amount"),
        F.min("accounting_date").alias("first_date"),
        F.max("accounting_date").alias("last_date"),
    )
    unmapped = lookup(activity, merchant_lookup, ["merchant_id"]).filter(
        isnull("legal_entity")
    )
    return unmapped.select(
        "merchant_id",
        "currency",
        reason.alias("reason"),
        "event_count",
        "net_amount",
        "first_date",
        "last_date",
    )


def estimate_distinct_activity(
    signed_events: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate daily and monthly distinct merchant and settlement counts for each entity.

    Events are scanned once to build daily HyperLogLog sketches, which are merged for the monthly estimates.
    At the default precision the standard error is 0.8 percent, and small counts are practically exact.
    """
    id_columns = {
        "merchant_estimate": "merchant_id",
        "settlement_estimate": "settlement_id",
    }
    daily_sketches = (
        signed_events.filter(isnotnull("accounting_date"))
        .groupBy("legal_entity", col("accounting_date").alias("DAY"))
        .agg(
            count("*").alias("event_count"),
            *(
                hll_sketch_agg(column, lg_config_k).alias(name)
                for name, column in id_columns.items()
            ),
        )
        .withColumn("MONTH", month_of("DAY"))
    )
    return (
        daily_sketches.unpivot(
            ["legal_entity", "event_count", *id_columns],
            ["DAY", "MONTH"],
            "period_kind",
            "period_start",
        )
        .groupBy("legal_entity", "period_kind", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )
