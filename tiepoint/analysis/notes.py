"""Generate draft investigation notes. Notes contain only computed facts; a reviewer confirms the root cause."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tiepoint.audit.certification import filter_documented_resolutions
from tiepoint.ledger.tieout import GRAIN, has_complete_grain
from tiepoint.operators.joins import lookup
from tiepoint.sources.scratch import checkpoint

_FINDING_TEMPLATES = {
    "duplicated_amount": "Lines that repeat an earlier posting account for %s.",
    "blank_line_count": "Lines without a debit or a credit: %s.",
    "fee_sized_amount": "Postings that are over by exactly gross less net account for %s; gross may have been posted.",
    "accrual_amount": "Manual accruals account for %s.",
    "rounding_amount": "Rounding entries account for %s.",
    "other_day_amount": "The same merchants offset %s on %s.",
    "other_entity_amount": "The same merchants offset %s in %s.",
}
_OFFSET_COLUMNS_BY_SYMPTOM = {
    "other_day_amount": ["other_days"],
    "other_entity_amount": ["other_entities"],
}


def draft_notes(symptoms: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Draft one note per exception returned by :func:`tiepoint.analysis.symptoms.diagnose_exceptions`.

    Exceptions are similar when they have the same status and symptoms. ``suggested_cause`` is the most
    frequently documented root cause of similar exceptions on earlier dates, and ``precedent_resolution_id``
    is the latest ticket with that cause. An exception's own ticket is never used.
    """
    present_symptoms = (when(col(name) != 0, name) for name in _FINDING_TEMPLATES)
    pattern = when(
        has_complete_grain(), concat_ws(" ", "reconciliation_status", *present_symptoms)
    )
    exceptions = checkpoint(symptoms.withColumn("pattern", pattern))
    return lookup(
        exceptions,
        _get_historical_causes(exceptions, resolutions),
        ["pattern", "posting_date"],
    ).select(
        "tieout_key",
        *GRAIN,
        "settlement_event_count",
        "reconciliation_status",
        "investigation_priority",
        "variance",
        "lead_merchant_id",
        col("usual.root_cause").alias("suggested_cause"),
        zeroifnull("similar_count").alias("similar_resolution_count"),
        col("usual.latest.resolution_id").alias("precedent_resolution_id"),
        _format_note().alias("note"),
        lit("DRAFT").alias("note_status"),
    )


def _get_historical_causes(exceptions: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Return the most frequent prior root cause per pattern and date, using cumulative daily counts."""
    tickets = filter_documented_resolutions(resolutions).filter(isnotnull("root_cause"))
    daily_counts = (
        lookup(tickets, exceptions.select(*GRAIN, "pattern"), GRAIN, "inner")
        .groupBy("pattern", "root_cause", "posting_date")
        .agg(
            count("*").alias("cases"),
            F.max(struct("posting_date", "resolution_id", "note")).alias("latest"),
        )
    )
    pattern_dates = exceptions.select("pattern", "posting_date").distinct()
    candidate_causes = pattern_dates.join(
        daily_counts.select("pattern", "root_cause").distinct(), "pattern"
    )
    prior_window = (
        Window.partitionBy("pattern", "root_cause")
        .orderBy("posting_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidate_causes.join(
            daily_counts, ["pattern", "root_cause", "posting_date"], "left"
        )
        .withColumns(
            {
                "cases": F.sum("cases").over(prior_window),
                "latest": F.max("latest").over(prior_window),
            }
        )
        .filter("cases > 0")
        .groupBy("pattern", "posting_date")
        .agg(
            F.sum("cases").alias("similar_count"),
            F.max(struct("cases", "latest", "root_cause")).alias("usual"),
        )
    )


def _format_note() -> Column:
    def format_when(condition: Column, template: str, *columns: str) -> Column:
        values = (
            coalesce(col(name).cast("string"), lit("(unknown)")) for name in columns
        )
        return when(condition, format_string(template, *values))

    always = lit(True)
    return concat_ws(
        " ",
        format_when(always, "%s priority:", "investigation_priority"),
        format_when(always, "%s on %s for %s in %s.", "reconciliation_status", *GRAIN),
        format_when(
            always,
            "Settlements: %s in %s event(s).",
            "settlement_net",
            "settlement_event_count",
        ),
        format_when(
            always,
            "Ledger: %s in %s line(s). Variance: %s.",
            "gl_net",
            "gl_entry_count",
            "variance",
        ),
        format_when(
            ~has_complete_grain(),
            "These records lack a date, entity or currency; fix them at the source.",
        ),
        format_when(
            isnotnull("lead_merchant_id"),
            "%s merchant(s) disagree, most of all %s with %s.",
            "disagreeing_merchant_count",
            "lead_merchant_id",
            "lead_merchant_variance",
        ),
        *(
            format_when(
                col(name) != 0,
                template,
                name,
                *_OFFSET_COLUMNS_BY_SYMPTOM.get(name, ()),
            )
            for name, template in _FINDING_TEMPLATES.items()
        ),
        format_when(
            isnotnull("usual"),
            '%s of %s earlier ticket(s) on similar exceptions found %s, most recently ticket %s: "%s"',
            "usual.cases",
            "similar_count",
            "usual.root_cause",
            "usual.latest.resolution_id",
            "usual.latest.note",
        ),
    )
