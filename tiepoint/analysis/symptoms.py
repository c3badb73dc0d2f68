"""Detect symptoms of common variance causes in each exception's records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tiepoint.analysis.exceptions import (
    posting_run_date,
    sum_side_amounts,
    find_timing_pairs,
)
from tiepoint.analysis.journal import find_duplicate_postings
from tiepoint.functions.money import total_or_zero
from tiepoint.ledger.books import Books
from tiepoint.ledger.subledger import GL_SIDE, SETTLEMENT_SIDE
from tiepoint.ledger.tieout import GRAIN, has_complete_grain, is_exception
from tiepoint.operators.frames import union_by_name
from tiepoint.operators.joins import lookup

# Variance components. Each is measured independently, so they may overlap and need not sum to the variance.
SYMPTOM_AMOUNTS = (
    "duplicated_amount",
    "fee_sized_amount",
    "accrual_amount",
    "rounding_amount",
    "other_day_amount",
    "other_entity_amount",
)
SYMPTOM_COUNTS = ("blank_line_count", "disagreeing_merchant_count")
OFFSET_LOCATION_COLUMNS = ("other_days", "other_entities")


def diagnose_exceptions(books: Books) -> DataFrame:
    """Return one row per exception with its symptoms and the merchant that contributes most to its variance.

    * ``duplicated_amount``: lines that duplicate an earlier posting.
    * ``fee_sized_amount``: the ledger is overstated by exactly gross minus net for a merchant's day or posting run.
    * ``accrual_amount``, ``rounding_amount``: lines whose memo contains "accrual" or "rounding", respectively.
    * ``other_day_amount``, ``other_entity_amount``: an identified merchant has an offsetting variance on one of the
      ``other_days``, within the reprocessing period, or in one of the ``other_entities``. Each variance offsets at
      most one other.
    * ``blank_line_count``: lines without a debit or a credit.

    An exception with a null grain column reports no symptoms, since the missing key is its only defect.
    """
    duplicates = find_duplicate_postings(books.payable_entries).select(
        *GRAIN, (-col("gl_net_amount")).alias("duplicated_amount")
    )
    has_merchant_variance = isnotnull("merchant_id") & (col("difference") != 0)
    merchant_symptoms = _compute_merchant_symptoms(books.records)
    grain_symptoms = (
        union_by_name(
            [
                merchant_symptoms,
                *_find_offsetting_variances(
                    merchant_symptoms.filter(has_merchant_variance),
                    books.policy.reprocess_days,
                ),
                duplicates,
            ]
        )
        .groupBy(*GRAIN)
        .agg(
            *(total_or_zero(name).alias(name) for name in SYMPTOM_AMOUNTS),
            F.sum("blank_line_count").alias("blank_line_count"),
            count_if(has_merchant_variance).alias("disagreeing_merchant_count"),
            F.max(
                when(
                    has_merchant_variance,
                    struct(F.abs("difference"), "merchant_id", "difference"),
                )
            ).alias("lead"),
            *(
                concat_ws(", ", sort_array(collect_set(name))).alias(name)
                for name in OFFSET_LOCATION_COLUMNS
            ),
        )
    )
    return lookup(books.tieout.filter(is_exception()), grain_symptoms, GRAIN).select(
        "tieout_key",
        *GRAIN,
        "reconciliation_status",
        "investigation_priority",
        "settlement_net",
        "gl_net",
        "variance",
        "settlement_event_count",
        "gl_entry_count",
        *(zeroifnull(name).alias(name) for name in (*SYMPTOM_AMOUNTS, *SYMPTOM_COUNTS)),
        *(nullif(name, lit("")).alias(name) for name in OFFSET_LOCATION_COLUMNS),
        col("lead.merchant_id").alias("lead_merchant_id"),
        col("lead.difference").alias("lead_merchant_variance"),
    )


def _compute_merchant_symptoms(records: DataFrame) -> DataFrame:
    """Compute symptoms per grain and merchant from that merchant's own records."""
    difference = col("difference")
    is_gross = (
        isnotnull("merchant_id")
        & (difference < 0)
        & (difference == -col("gross_excess"))
    )

    def sum_memo_variance(keyword: str) -> Column:
        return -total_or_zero(when(col("memo").rlike(f"(?i){keyword}"), col("amount")))

    metrics = {
        "difference": sum_side_amounts(SETTLEMENT_SIDE) - sum_side_amounts(GL_SIDE),
        "gross_excess": F.sum("gross_excess"),
        "accrual_amount": sum_memo_variance("accrual"),
        "rounding_amount": sum_memo_variance("rounding"),
        "blank_line_count": count_if((col("side") == GL_SIDE) & isnull("amount")),
    }
    return (
        records.filter(has_complete_grain())
        .groupBy(*GRAIN, "merchant_id", posting_run_date())
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy(*GRAIN, "merchant_id")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.sum(when(is_gross, difference)).alias("gross_runs"),
        )
        .filter("difference <> 0 OR blank_line_count > 0")
        .withColumn(
            "fee_sized_amount",
            when(is_gross, difference).when(difference < 0, col("gross_runs")),
        )
    )


def _find_offsetting_variances(
    variances: DataFrame, max_gap_days: int
) -> list[DataFrame]:
    """Pair each merchant's offsetting variances across entities on the same date, then the rest across nearby dates.

    Each window partition contains at most one row per entity.
    """
    match_keys = ("merchant_id", "currency", "posting_date", "absolute_variance")
    entity_rank = row_number().over(
        Window.partitionBy(*match_keys, "variance").orderBy("legal_entity")
    )
    pair_window = Window.partitionBy(*match_keys, "turn").orderBy("variance")
    paired = (
        variances.selectExpr(
            *GRAIN,
            "merchant_id",
            "difference AS variance",
            "abs(difference) AS absolute_variance",
        )
        .withColumn("turn", entity_rank)
        .withColumn(
            "other_entities",
            coalesce(
                lag("legal_entity").over(pair_window),
                lead("legal_entity").over(pair_window),
            ),
        )
    )
    entity_matches = paired.filter("other_entities IS NOT NULL")
    unmatched = paired.filter("other_entities IS NULL")
    timing_pairs = find_timing_pairs(
        unmatched, max_gap_days, ("merchant_id", "legal_entity", "currency")
    )
    unpivot_expr = """stack(2, first_date, variance, STRING(second_date), second_date, -variance, STRING(first_date))
        AS (posting_date, other_day_amount, other_days)"""
    return [
        entity_matches.selectExpr(
            *GRAIN, "variance AS other_entity_amount", "other_entities"
        ),
        timing_pairs.selectExpr("legal_entity", "currency", unpivot_expr),
    ]
