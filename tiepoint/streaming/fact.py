"""An operational copy of the event fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiepoint.ledger.staging import with_event_lineage
from tiepoint.ledger.subledger import (
    sign_events,
    sign_events_by_date,
    to_fact,
    drop_hash_columns,
)
from tiepoint.operators.upsert import upsert
from tiepoint.sources.scratch import ScratchDirectory
from tiepoint.sources.tables import DatePartitionedTable
from tiepoint.streaming.job import StreamJob
from tiepoint.streaming.winners import (
    get_affected_dates,
    track_latest_versions,
    get_latest_versions,
)


class LiveFact(StreamJob):
    """Upserts the event stream into a fact table and deletes retracted events.

    Each batch appends new events and rewrites only the partitions with updated or retracted events. Redeliveries
    write nothing, and applying a batch is idempotent.
    """

    @property
    def fact(self) -> DatePartitionedTable:
        """The settlement fact table."""
        return DatePartitionedTable(self.root / "settlement_fact", "accounting_date")

    def start(
        self, events_df: DataFrame, staged_merchants: DataFrame
    ) -> StreamingQuery:
        """Start or resume the job."""
        writer = track_latest_versions(
            {"settlement_events": events_df}
        ).writeStream.outputMode("update")
        return self._start(writer.foreachBatch(partial(self._apply, staged_merchants)))

    def _apply(
        self, staged_merchants: DataFrame, batch_df: DataFrame, _batch_id: int
    ) -> None:
        with ScratchDirectory(self.spark) as scratch:
            batch_df = scratch.hold(batch_df)
            latest_df = get_latest_versions(batch_df, "settlement_events")
            staged_df = with_event_lineage(latest_df)
            if self.fact.exists():
                signed_df = sign_events(staged_df, staged_merchants)
                upsert(
                    self.fact,
                    drop_hash_columns(signed_df),
                    latest_df.select("event_id"),
                    get_affected_dates(batch_df),
                    to_fact,
                )
            else:
                self.fact.replace(
                    sign_events_by_date(staged_df, staged_merchants, scratch),
                    finish=to_fact,
                    shuffle=False,
                )
