"""Forecast daily event counts per legal entity and currency, as a baseline for detecting incomplete feeds."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, zeroifnull

from tiepoint.ledger.tieout import GRAIN, has_complete_grain
from tiepoint.operators.frames import create_literal_df
from tiepoint.sources.scratch import checkpoint

_SERIES_KEYS = ("legal_entity", "currency")
_MONTH_END_DAYS = 2

# L2 regularization strength for the calendar coefficients. It only matters when there are very few events.
_PRIOR_PRECISION = 2.0
# A day gets half weight when its residual is this multiple of the median residual (floored at 1).
_HALF_WEIGHT_RESIDUAL = 4.0
_MAX_ITERATIONS = 100


def forecast_volumes(
    settlement_totals: DataFrame, from_date: date, days: int, history_days: int = 90
) -> DataFrame:
    """Return actual and expected event counts for ``days`` days from ``from_date``, trained on the preceding days.

    Individual series are too sparse to show seasonality, so one Poisson regression fits day-of-week, month-end
    and trend effects on the total volume, and the forecast is allocated to each series by its historical share.
    All training days are used, but outliers such as outages and spikes are down-weighted.
    """
    start_date = from_date - timedelta(days=history_days)
    end_date = from_date + timedelta(days=days - 1)
    is_training = col("posting_date") < from_date
    counts = checkpoint(
        settlement_totals.filter(
            has_complete_grain() & col("posting_date").between(start_date, end_date)
        )
    )
    daily_counts = (
        counts.filter(is_training)
        .select(*_SERIES_KEYS)
        .distinct()
        .withColumn("posting_date", explode(sequence(lit(start_date), lit(end_date))))
        .join(counts, list(GRAIN), "left")
        .select(
            *_SERIES_KEYS,
            "posting_date",
            zeroifnull("settlement_event_count").alias("actual_count")
        )
    )
    volume_by_date = dict(
        counts.filter(is_training)
        .groupBy("posting_date")
        .sum("settlement_event_count")
        .collect()
    )
    dates = [
        start_date + timedelta(days=offset) for offset in range(history_days + days)
    ]
    features = np.array(
        [_calendar_features(day, from_date, history_days) for day in dates], float
    )
    training_volumes = np.array(
        [volume_by_date.get(day, 0) for day in dates[:history_days]], float
    )
    coefficients, weights = _fit_robust_regression(
        features[:history_days], training_volumes
    )

    # Normalize the weights so that a series' share is its weighted count divided by the weighted total.
    weights = [
        *(weights / max(weights @ training_volumes, 1e-9)).tolist(),
        *[0.0] * days,
    ]
    forecast_rows = list(
        zip(dates, weights, np.exp(features @ coefficients).tolist(), strict=True)
    )
    forecast_df = create_literal_df(
        counts.sparkSession,
        forecast_rows,
        "posting_date date, weight double, volume double",
    )
    joined_df = daily_counts.join(forecast_df, "posting_date")
    share = F.sum(col("weight") * col("actual_count")).over(
        Window.partitionBy(*_SERIES_KEYS)
    )
    return joined_df.select(
        *daily_counts.columns, (share * col("volume")).alias("expected_count")
    ).filter(~is_training)


def _fit_robust_regression(
    features: np.ndarray, volumes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a Poisson regression by iteratively reweighted least squares; return the coefficients and daily weights.

    Weights are uniform during warm-up so that the calendar effects are fitted before outliers are down-weighted.
    """
    penalty = np.diag([1e-6] + [_PRIOR_PRECISION] * (features.shape[1] - 1))
    coefficients = np.zeros(features.shape[1])
    weights = np.ones(len(volumes))
    coefficients[0] = np.log(volumes.mean() + 1e-6)
    for iteration in range(_MAX_ITERATIONS):
        expected = np.exp(features @ coefficients)
        if iteration >= _MAX_ITERATIONS // 4:
            residuals = np.abs(volumes - expected) / np.sqrt(expected + 1)
            weights = 1 / (
                1
                + (residuals / (_HALF_WEIGHT_RESIDUAL * max(np.median(residuals), 1.0)))
                ** 2
            )
        hessian = (features.T * weights * expected) @ features + penalty
        newton_step = np.linalg.solve(
            hessian,
            features.T @ (weights * (volumes - expected)) - penalty @ coefficients,
        )
        coefficients += newton_step / max(np.abs(newton_step).max(), 1.0)
    return coefficients, weights


def _calendar_features(day: date, from_date: date, history_days: int) -> list[float]:
    def is_near_month_end(days: int) -> bool:
        return (day + timedelta(days=days)).month != day.month

    weekday_flags = (day.weekday() == weekday for weekday in range(7))
    return [
        1,
        *weekday_flags,
        is_near_month_end(_MONTH_END_DAYS),
        is_near_month_end(1),
        (day - from_date).days / history_days,
    ]
