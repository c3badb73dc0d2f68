"""Queries that replay a folder of source tables through a streaming job and return its persisted output.

The history is replayed in several chunks. After each chunk, the job restarts from its checkpoint,
processes the available data, and stops.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tiepoint.ledger.books import Books
from tiepoint.ledger.tieout import GRAIN
from tiepoint.sources.raw import Sources, read_table
from tiepoint.sources.schemas import EVENTS
from tiepoint.sources.scratch import ScratchDirectory
from tiepoint.streaming.alerts import VarianceAlerts
from tiepoint.streaming.fact import LiveFact
from tiepoint.streaming.job import materialize_merchant_entities
from tiepoint.streaming.landing import RawHistory
from tiepoint.streaming.monitors import FeedGapMonitor, FeedHealthMonitor
from tiepoint.streaming.replay import replay
from tiepoint.streaming.tieout import LiveTieout


def stream_cdc_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw event history, appended exactly once from the change stream."""
    job = RawHistory(ScratchDirectory(spark))
    for events_df in _replay_events(spark, folder):
        job.start(events_df).awaitTermination()
    return job.read()


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return an operational copy of the event fact table, with corrections and retractions applied."""
    job = LiveFact(ScratchDirectory(spark))
    merchants_df = materialize_merchant_entities(
        Books.read(spark, folder).staged_merchants
    )
    for events_df in _replay_events(spark, folder):
        job.start(events_df, merchants_df).awaitTermination()
    return job.fact.read()


def stream_variance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts still open after reconciling all streamed events against a static journal."""
    job = VarianceAlerts(ScratchDirectory(spark))
    books = Books.read(spark, folder)
    for events_df in _replay_events(spark, folder):
        job.start(
            {EVENTS: events_df}, **books.by_name("payable_entries", "staged_merchants")
        ).awaitTermination()
    return job.open_alerts.read()


def stream_live_tieout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intraday tie-out, updated incrementally from the change streams of all three sources."""
    job = LiveTieout(ScratchDirectory(spark))
    for streams in replay(
        Sources.read(spark, folder).by_name(), ScratchDirectory(spark)
    ):
        job.start(streams).awaitTermination()
    return job.tieout.read().select(
        *GRAIN,
        "settlement_net",
        "gl_net",
        "variance",
        "settlement_event_count",
        "gl_entry_count",
        "reconciliation_status",
    )


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly volume, data quality and late-arrival metrics for the event feed."""
    job = FeedHealthMonitor(ScratchDirectory(spark))
    for events_df in _replay_events(spark, folder):
        job.start(events_df).awaitTermination()
    return job.hours.read()


def stream_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps of more than a day between events for each legal entity and currency."""
    job = FeedGapMonitor(ScratchDirectory(spark))
    merchants_df = materialize_merchant_entities(
        Books.read(spark, folder).staged_merchants
    )
    for events_df in _replay_events(spark, folder):
        job.start(events_df, merchants_df).awaitTermination()
    return job.gaps.read()


def _replay_events(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    for streams in replay(
        {EVENTS: read_table(spark, folder, EVENTS)}, ScratchDirectory(spark)
    ):
        yield streams[EVENTS]
