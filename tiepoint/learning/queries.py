"""Model queries. Each trains on the earlier data in a folder of source tables and scores the later data."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tiepoint.analysis.symptoms import diagnose_exceptions
from tiepoint.learning.finalization import score_pending
from tiepoint.learning.root_cause import suggest_causes
from tiepoint.learning.volume import forecast_volumes
from tiepoint.ledger.books import Books
from tiepoint.ledger.tieout import aggregate_settlements
from tiepoint.schedule import CLOSING_MONTH, CLOSING_MONTH_DAYS, PREVIOUS_MONTH
from tiepoint.sources.raw import read_table


def root_cause_classifier(
    spark: SparkSession, folder: str, *, from_date: date = PREVIOUS_MONTH
) -> DataFrame:
    """Predict a root cause for each recent exception, training on the tickets of earlier exceptions."""
    resolutions = read_table(spark, folder, "exception_resolutions")
    return suggest_causes(
        diagnose_exceptions(Books.read(spark, folder)), resolutions, from_date
    )


def pending_finalization_model(
    spark: SparkSession, folder: str, *, from_date: date = CLOSING_MONTH
) -> DataFrame:
    """Predict the on-time finalization probability of events first seen as pending on or after ``from_date``."""
    return score_pending(
        read_table(spark, folder, "settlement_events"),
        datetime.combine(from_date, time.min),
    )


def daily_volume_forecast(
    spark: SparkSession,
    folder: str,
    *,
    from_date: date = CLOSING_MONTH,
    days: int = CLOSING_MONTH_DAYS
) -> DataFrame:
    """Return actual and forecast daily event counts per entity and currency, by default for the closing month."""
    return forecast_volumes(
        aggregate_settlements(Books.read(spark, folder).signed_events), from_date, days
    )
