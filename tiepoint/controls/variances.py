"""Warning-level tie-out checks for material variances and unusually high exception rates."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    upper,
    when,
)

from tiepoint.controls.checks import PASS, WARN
from tiepoint.functions.money import AMOUNT_TYPE
from tiepoint.ledger.tieout import GRAIN, is_exception
from tiepoint.operators.joins import lookup
from tiepoint.policy import DEFAULT_POLICY

_VARIANCE_COLUMNS = (
    *GRAIN,
    "settlement_net",
    "gl_net",
    "variance",
    "absolute_variance",
)

# Keeps floating-point noise from flagging a day that merely equals a constant baseline.
_RATE_TOLERANCE = 1e-6


def filter_above_threshold(
    tieout: DataFrame, threshold: Decimal = DEFAULT_POLICY.material_variance
) -> DataFrame:
    """Return the rows whose absolute variance, in their own currency, is strictly above a global threshold."""
    return tieout.filter(col("absolute_variance") > threshold).select(
        *_VARIANCE_COLUMNS
    )


def filter_above_entity_threshold(
    tieout: DataFrame,
    thresholds: DataFrame,
    default_threshold: Decimal = DEFAULT_POLICY.material_variance,
) -> DataFrame:
    """Return the rows above the latest threshold for their entity and currency, or ``default_threshold`` if unset."""
    latest_thresholds = (
        thresholds.filter(isnotnull("threshold_amount"))
        .groupBy("legal_entity", upper("currency").alias("currency"))
        .agg(
            F.max(struct("set_at", "threshold_id", "threshold_amount")).alias("latest")
        )
    )
    threshold_amount = coalesce(
        "latest.threshold_amount", lit(default_threshold).cast(AMOUNT_TYPE)
    )
    return (
        lookup(tieout, latest_thresholds, ["legal_entity", "currency"])
        .select(
            *_VARIANCE_COLUMNS,
            threshold_amount.alias("threshold_amount"),
            "latest.threshold_id",
        )
        .filter("absolute_variance > threshold_amount")
    )


def exception_rate(
    tieout: DataFrame, max_pct: int = DEFAULT_POLICY.max_exception_pct
) -> DataFrame:
    """Return one summary row that warns when the unrounded exception percentage exceeds ``max_pct``."""
    pct_numerator = col("exception_rows").cast("decimal(20,0)") * 100
    return tieout.agg(*_exception_counts()).withColumns(
        {
            "exception_pct": try_divide(pct_numerator, "total_rows").cast(AMOUNT_TYPE),
            "threshold_pct": lit(max_pct),
            "status": when(pct_numerator > col("total_rows") * max_pct, WARN).otherwise(
                PASS
            ),
        }
    )


def detect_exception_rate_anomalies(
    tieout: DataFrame, baseline_days: int = 7, num_stddevs: float = 2.0
) -> DataFrame:
    """Compare each date's exception rate with the mean and standard deviation of the preceding calendar days.

    Each daily rate is exploded to the dates whose baseline includes it, which avoids a single-partition window.
    """
    daily_rates = (
        tieout.filter(isnotnull("posting_date"))
        .groupBy("posting_date")
        .agg(*_exception_counts())
        .withColumn("exception_pct", col("exception_rows") * 100 / col("total_rows"))
    )
    is_current_day = col("days_ahead") == 0
    prior_pct = when(~is_current_day, col("exception_pct"))
    excess_pct = col("exception_pct") - col("threshold_pct")
    return (
        daily_rates.withColumn(
            "days_ahead", explode(sequence(lit(0), lit(baseline_days)))
        )
        .groupBy(date_add("posting_date", "days_ahead").alias("posting_date"))
        .agg(
            *(
                F.max(when(is_current_day, col(name))).alias(name)
                for name in daily_rates.columns[1:]
            ),
            count(prior_pct).alias("baseline_days"),
            avg(prior_pct).alias("baseline_pct"),
            (avg(prior_pct) + num_stddevs * stddev_samp(prior_pct)).alias(
                "threshold_pct"
            ),
        )
        .filter(isnotnull("total_rows"))
        .withColumn("is_anomaly", (excess_pct > _RATE_TOLERANCE).eqNullSafe(True))
    )


def _exception_counts() -> list[Column]:
    return [
        count("*").alias("total_rows"),
        count_if(is_exception()).alias("exception_rows"),
    ]
