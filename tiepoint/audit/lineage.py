"""Lineage of the raw history: row dispositions, changes between versions and restated totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    equal_null,
    isnotnull,
    lit,
    stack,
    struct,
    when,
)

from tiepoint.functions.clock import day_of
from tiepoint.functions.money import ledger_amount, signed_amount, total_or_zero
from tiepoint.ledger.staging import (
    EVENT_PRECEDENCE,
    JOURNAL_PRECEDENCE,
    standardize_events,
    standardize_journal,
)
from tiepoint.ledger.subledger import book_events, with_current_entity
from tiepoint.ledger.tieout import GRAIN
from tiepoint.operators.frames import union_with_label
from tiepoint.operators.versions import VersionPrecedence
from tiepoint.policy import DEFAULT_POLICY
from tiepoint.sources.raw import Sources
from tiepoint.sources.schemas import FEED_SCHEMAS

SUPERSEDED = "SUPERSEDED"


def build_completeness_bridge(
    sources: Sources, account: int = DEFAULT_POLICY.payable_account
) -> DataFrame:
    """Summarize all raw rows by disposition: superseded, out of scope, missing an amount, or summed."""
    events = standardize_events(sources.settlement_events)
    journal = standardize_journal(sources.journal_entries)
    summaries = {
        "settlement_events": _summarize_dispositions(
            events, EVENT_PRECEDENCE, col("status") == "FINAL", signed_amount()
        ),
        "journal_entries": _summarize_dispositions(
            journal, JOURNAL_PRECEDENCE, col("account") == account, ledger_amount()
        ),
    }
    return union_with_label(summaries, "relation_name")


def build_change_history(raw_events: DataFrame) -> DataFrame:
    """Return each event version that differs from the previous one, with the names of the changed columns."""
    key_col = EVENT_PRECEDENCE.key
    timestamp_col = EVENT_PRECEDENCE.stamp
    tracked_columns = [
        name
        for name in FEED_SCHEMAS["settlement_events"].names
        if name not in (key_col, timestamp_col)
    ]
    changed_columns = (
        when(~equal_null(name, f"previous.{name}"), name) for name in tracked_columns
    )
    return (
        EVENT_PRECEDENCE.timeline(
            standardize_events(raw_events), struct(timestamp_col, *tracked_columns)
        )
        .filter(isnotnull("previous"))
        .select(
            key_col,
            timestamp_col,
            col(f"previous.{timestamp_col}").alias("previous_updated_at"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
            col("previous.status").alias("old_status"),
            col("status").alias("new_status"),
            col("previous.net_amount").alias("old_net_amount"),
            col("net_amount").alias("new_net_amount"),
        )
        .filter("changed_columns <> ''")
    )


def compute_restatements(
    raw_events: DataFrame, staged_merchants: DataFrame
) -> DataFrame:
    """Compute daily changes to each grain's settlement total as late and corrected events arrive.

    The history is scanned once rather than once per day. A version is current from its arrival date until
    the earliest arrival of a higher-precedence version; it is added to its grain on the first date and
    subtracted on the second. Events are first deduplicated to one version per arrival date, so window
    partition size is bounded by the number of days.
    """
    versions = standardize_events(raw_events).withColumn(
        "landed_on", day_of("landed_at")
    )
    precedence_window = (
        Window.partitionBy("event_id")
        .orderBy(*EVENT_PRECEDENCE.best_first(), "landed_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_versions = (
        EVENT_PRECEDENCE.latest(versions, "landed_on")
        .withColumns(
            {
                "replaced_on": F.min("landed_on").over(precedence_window),
                "event_date": day_of("event_ts"),
            }
        )
        .filter("replaced_on IS NULL OR landed_on < replaced_on")
    )
    movements = (
        with_current_entity(book_events(effective_versions), staged_merchants)
        .withColumnRenamed("accounting_date", "posting_date")
        .selectExpr(
            *GRAIN,
            "signed_net_amount",
            "stack(2, landed_on, 1, replaced_on, -1) AS (known_on, step)",
        )
        .filter(isnotnull("known_on"))
    )
    cumulative_window = Window.partitionBy(*GRAIN).orderBy("known_on")
    return (
        movements.groupBy(*GRAIN, "known_on")
        .agg(
            total_or_zero(col("signed_net_amount") * col("step")).alias("net_change"),
            F.sum("step").alias("count_change"),
        )
        .filter("net_change <> 0 OR count_change <> 0")
        .select(
            *GRAIN,
            "known_on",
            F.sum("net_change").over(cumulative_window).alias("settlement_net"),
            F.sum("count_change")
            .over(cumulative_window)
            .alias("settlement_event_count"),
            "net_change",
            "count_change",
        )
    )


def _summarize_dispositions(
    versions: DataFrame, precedence: VersionPrecedence, in_scope: Column, amount: Column
) -> DataFrame:
    """Aggregate row counts and amounts by currency and disposition.

    Superseded totals are computed as all rows minus the latest versions, which avoids ranking every version.
    """
    disposition = when(
        in_scope, when(amount.isNull(), "NO_AMOUNT").otherwise("SUMMED")
    ).otherwise("OUT_OF_SCOPE")
    reclassification = stack(
        lit(2), lit(SUPERSEDED), lit(-1), disposition, lit(1)
    ).alias("disposition", "step")
    all_versions = versions.select(
        "currency",
        amount.alias("amount"),
        lit(SUPERSEDED).alias("disposition"),
        lit(1).alias("step"),
    )
    latest_adjustments = precedence.latest(versions).select(
        "currency", amount.alias("amount"), reclassification
    )
    return (
        all_versions.unionByName(latest_adjustments)
        .groupBy("currency", "disposition")
        .agg(
            F.sum("step").alias("row_count"),
            total_or_zero(col("amount") * col("step")).alias("net_amount"),
        )
        .filter("row_count > 0")
    )
