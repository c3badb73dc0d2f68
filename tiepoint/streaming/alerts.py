"""Operational alerts on tie-out exceptions, stored separately from the certified tie-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, isnull, struct, when

from tiepoint.functions.money import TOTAL_TYPE
from tiepoint.ledger.tieout import GRAIN, has_complete_grain
from tiepoint.operators.frames import union_by_name
from tiepoint.sources.tables import BatchLog, Table
from tiepoint.streaming.tieout import LiveTieout

ALERT_COLUMNS = {
    "tieout_key": "string",
    "posting_date": "date",
    "legal_entity": "string",
    "currency": "string",
    "settlement_event_count": "bigint",
    "variance": TOTAL_TYPE,
    "reconciliation_status": "string",
    "investigation_priority": "string",
    "evidence_hash": "string",
}
_TRANSITION_SCHEMA = ", ".join(
    ["transition string", *map(" ".join, ALERT_COLUMNS.items())]
)


class VarianceAlerts(LiveTieout):
    """A live tie-out that also raises, updates and clears an alert for each of its exceptions."""

    @property
    def open_alerts(self) -> Table:
        """The table of open alerts as of the latest batch."""
        return Table(self.root / "open_alerts")

    @property
    def transitions(self) -> BatchLog:
        """The log of raised, changed and cleared alerts, partitioned by ``batch_id``."""
        return BatchLog(self.root / "alert_transitions", _TRANSITION_SCHEMA)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._apply(batch_df, batch_id)
        current_df = (
            self.tieout.read().filter("needs_investigation").select(*ALERT_COLUMNS)
        )
        previous_df = (
            self.open_alerts.read()
            if self.open_alerts.exists()
            else current_df.limit(0)
        )
        self.transitions.record(batch_id, alert_transitions(previous_df, current_df))
        self.open_alerts.replace(current_df)


def alert_transitions(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the transitions between two snapshots of open alerts. Cleared alerts keep their last values."""
    # A grain key containing a null can have one alert for each side of the tie-out.
    side = when(~has_complete_grain(), col("settlement_event_count") > 0).alias("side")
    snapshots = {"before": previous_df, "after": current_df}
    transition = (
        when(isnull("before"), "RAISED")
        .when(isnull("after"), "CLEARED")
        .otherwise("CHANGED")
    )
    return (
        union_by_name(
            df.select(*GRAIN, side, struct(*ALERT_COLUMNS).alias(name))
            for name, df in snapshots.items()
        )
        .groupBy(*GRAIN, "side")
        .agg(*(F.max(name).alias(name) for name in snapshots))
        .filter(~equal_null("before", "after"))
        .select(
            transition.alias("transition"), coalesce("after", "before").alias("alert")
        )
        .select("transition", "alert.*")
    )
