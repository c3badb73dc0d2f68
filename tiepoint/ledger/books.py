"""All relations used in the close, exposed as lazy DataFrames over one set of sources."""

from collections.abc import Collection
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tiepoint.concurrency import run_concurrently
from tiepoint.ledger import history, staging, subledger
from tiepoint.ledger.tieout import tie_out
from tiepoint.operators.sieve import BloomFilter
from tiepoint.policy import DEFAULT_POLICY, Policy
from tiepoint.sources.raw import Sources
from tiepoint.sources.schemas import EVENTS, FEED_SCHEMAS, JOURNAL, MERCHANTS
from tiepoint.sources.scratch import ScratchDirectory


class Books:
    """The relations derived from ``sources``. Nothing is computed or stored until one of them is used."""

    def __init__(self, sources: Sources, policy: Policy = DEFAULT_POLICY):
        self.sources = sources
        self.policy = policy
        self._held: dict[str, DataFrame] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> Self:
        """Create an instance from the raw Parquet tables in ``folder``."""
        return cls(Sources.read(spark, folder), policy)

    def held(
        self, scratch: ScratchDirectory, feeds: Collection[str] = tuple(FEED_SCHEMAS)
    ) -> "Books":
        """Return a copy with ``feeds`` eagerly deduplicated to their latest versions, for reuse across actions.

        A Bloom filter identifies single-version events and journal lines, which are read from the source without
        being shuffled or copied. Merchants are fully materialized so that Spark knows their size when planning joins.
        """

        def materialize_latest(feed: str) -> DataFrame:
            if feed in self._held:
                return self._held[feed]
            if feed == MERCHANTS:
                return scratch.hold(self._current(feed))
            precedence = staging.PRECEDENCE_BY_FEED[feed]
            versions = self._versions(feed)
            duplicate_filter = BloomFilter.of_repeats(
                versions.select(precedence.key), scratch
            )
            return duplicate_filter.cleared(versions).unionByName(
                scratch.hold(precedence.latest(duplicate_filter.suspects(versions)))
            )

        books = Books(self.sources, self.policy)
        latest_dfs = run_concurrently(
            scratch.spark, *(partial(materialize_latest, feed) for feed in feeds)
        )
        books._held = self._held | dict(zip(feeds, latest_dfs, strict=True))
        return books

    def by_name(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested relations, keyed by name."""
        return {name: getattr(self, name) for name in names}

    @cached_property
    def staged_events(self) -> DataFrame:
        """The current version of every event."""
        return staging.with_event_lineage(self._current(EVENTS))

    @cached_property
    def staged_journal(self) -> DataFrame:
        """The current version of every journal line."""
        return staging.with_journal_lineage(self._current(JOURNAL))

    @cached_property
    def staged_merchants(self) -> DataFrame:
        """The current version of every merchant."""
        return staging.with_merchant_lineage(self._current(MERCHANTS))

    @cached_property
    def final_events(self) -> DataFrame:
        """Finalized events with signed amounts, for queries that do not need the legal entity."""
        return subledger.book_events(self.staged_events)

    @cached_property
    def signed_events(self) -> DataFrame:
        """Finalized events with signed amounts and the current legal entity."""
        return subledger.sign_events(self.staged_events, self.staged_merchants)

    @cached_property
    def payable_entries(self) -> DataFrame:
        """Journal lines on the merchant payable account."""
        return subledger.select_payable_entries(
            self.staged_journal, self.policy.payable_account
        )

    @cached_property
    def entity_history_current(self) -> DataFrame:
        """Current merchants in the schema of an effective-dated history table."""
        return history.build_current_history(self.staged_merchants)

    @cached_property
    def ownership_ranges(self) -> DataFrame:
        """The validity ranges during which each legal entity owned each merchant."""
        return history.ownership_ranges(self.sources.merchants)

    @cached_property
    def settlement_fact(self) -> DataFrame:
        """The event-level subledger."""
        return subledger.to_fact(self.signed_events)

    @cached_property
    def records(self) -> DataFrame:
        """The union of all events and journal lines included in the tie-out."""
        return subledger.union_events_and_entries(
            self.signed_events, self.payable_entries
        )

    @cached_property
    def tieout(self) -> DataFrame:
        """Settlements reconciled against the general ledger, one row per grain."""
        return tie_out(
            self.signed_events, self.payable_entries, self.policy.high_priority_variance
        )

    def _current(self, feed: str) -> DataFrame:
        if feed in self._held:
            return self._held[feed]
        return staging.PRECEDENCE_BY_FEED[feed].latest(self._versions(feed))

    def _versions(self, feed: str) -> DataFrame:
        precedence = staging.PRECEDENCE_BY_FEED[feed]
        return staging.STANDARDIZERS[feed](self.sources.feed(feed)).select(
            precedence.key, *precedence.columns
        )
