"""An intraday tie-out that is updated incrementally from each micro-batch's deltas instead of being recomputed.

Changes are appended as ledger entries rather than applied in place. A changed record produces one *movement* that
reverses its old amount and one that adds the new amount, so writes scale with the number of changes in the batch.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, expr, lit, nullifzero, when
from pyspark.sql.streaming import StreamingQuery

from tiepoint.concurrency import run_concurrently
from tiepoint.functions.clock import day_of
from tiepoint.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    ledger_amount,
    signed_amount,
    total,
    total_or_zero,
)
from tiepoint.ledger.subledger import with_current_entity
from tiepoint.ledger.tieout import (
    GRAIN,
    classify,
    has_complete_grain,
    triage,
    with_activity_flags,
    with_hashes,
)
from tiepoint.operators.frames import create_literal_df, union_by_name, union_with_label
from tiepoint.operators.joins import lookup, pick
from tiepoint.policy import DEFAULT_POLICY, Policy
from tiepoint.sources.files import Location
from tiepoint.sources.schemas import EVENTS, JOURNAL, MERCHANTS
from tiepoint.sources.scratch import ScratchDirectory
from tiepoint.sources.tables import Table
from tiepoint.streaming.job import StreamJob
from tiepoint.streaming.ledgers import RunningLedger
from tiepoint.streaming.winners import (
    get_affected_dates,
    track_latest_versions,
    get_latest_versions,
)

# The tie-out's (net, count) column names for each feed.
_MEASURES = {
    EVENTS: ("settlement_net", "settlement_event_count"),
    JOURNAL: ("gl_net", "gl_entry_count"),
}

_MOVEMENT_SCHEMA = (
    "feed string, record_id string, posting_date date, merchant_id string, posted_entity string, "
    f"currency string, amount {AMOUNT_TYPE}, records bigint"
)
_TOTAL_SCHEMA = f"posting_date date, merchant_id string, currency string, net {TOTAL_TYPE}, records bigint"
_ADJUSTMENT_SCHEMA = f"feed string, posting_date date, legal_entity string, currency string, net {TOTAL_TYPE}, records bigint"
_ASSIGNMENT_SCHEMA = (
    "posting_date date, merchant_id string, legal_entity string, records bigint"
)

# Entity assignments apply to all dates, so they are stored in the null date partition.
_NULL_DATE_PARTITIONS = {None}


class LiveTieout(StreamJob):
    """Maintains a tie-out from the source change streams, regardless of how they are interleaved.

    Every table is labelled with its last committed batch, which makes retries idempotent. A batch reads
    only the date partitions of the records it changes.

    Attributes:
        tieout: Net amounts, counts, statuses and evidence hashes per grain.
        movements: Records added to (``records`` is 1) or removed from (-1) the totals. Events are keyed by
            merchant rather than legal entity, so they stay valid when the merchant is reassigned.
        merchant_totals: Event movements aggregated by merchant, date and currency, enough to apply a reassignment.
        assignments: Signed entries that add merchants to or remove them from legal entities.
    """

    def __init__(
        self,
        root: Location,
        interval: str | None = None,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(root, interval)
        self.policy = policy
        self.tieout = Table(root / "live_tieout")
        self.movements = RunningLedger(root / "movements", _MOVEMENT_SCHEMA)
        self.merchant_totals = RunningLedger(root / "merchant_totals", _TOTAL_SCHEMA)
        self.assignments = RunningLedger(
            root / "entity_assignments", _ASSIGNMENT_SCHEMA
        )

    def start(
        self,
        streams: Mapping[str, DataFrame],
        *,
        payable_entries: DataFrame | None = None,
        staged_merchants: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start or resume the job on ``streams``, keyed by feed name.

        If the journal or merchant feed is not streamed, pass it as a static DataFrame in ``payable_entries`` or
        ``staged_merchants``. Static inputs are read only once, on the first start.
        """
        if not self.tieout.exists():
            self._open(payable_entries, staged_merchants)
        return self._start(
            track_latest_versions(streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def _open(
        self, payable_entries: DataFrame | None, staged_merchants: DataFrame | None
    ) -> None:
        if staged_merchants is not None:
            self.assignments.post(
                "opening",
                staged_merchants.selectExpr(
                    "merchant_id", "legal_entity", "1 AS records"
                ),
            )
        postings_df = create_literal_df(self.spark, [], _ADJUSTMENT_SCHEMA)
        if payable_entries is not None:
            postings_df = payable_entries.withColumns(
                {"feed": lit(JOURNAL), "net": col("gl_net_amount"), "records": lit(1)}
            )
        self.tieout.replace(self._tie_out(_totals_to_adjustments(postings_df)))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch {batch_id}"
        with ScratchDirectory(self.spark) as scratch:
            # Evaluating the batch updates the state store, so materialize it even when retrying a committed batch.
            batch_df = scratch.hold(batch_df)
            if self.tieout.label() == batch_label:
                return
            movements_df, reassignments_df = run_concurrently(
                self.spark,
                lambda: scratch.hold(self._new_movements(batch_df, batch_label)),
                lambda: (
                    self._merchant_moves(batch_df, batch_label, scratch)
                    if MERCHANTS in batch_df.columns
                    else None
                ),
            )
            # Only the movements ledger needs record-level detail. All other steps use the aggregated totals.
            totals_df = scratch.hold(_aggregate_movements(movements_df))
            adjustments_df, _ = run_concurrently(
                self.spark,
                lambda: self._attribute(totals_df, reassignments_df, batch_label),
                lambda: self.movements.post(batch_label, movements_df, summed=True),
            )
            # _attribute reads the previous version of merchant_totals, so commit only afterwards to avoid a race.
            self.merchant_totals.post(
                batch_label, totals_df.filter(col("feed") == EVENTS), summed=True
            )
            self.tieout.replace(
                self._tie_out(
                    union_by_name(
                        [_balances_to_adjustments(self.tieout.read()), adjustments_df]
                    )
                ),
                label=batch_label,
            )

    def _attribute(
        self, totals_df: DataFrame, reassignments_df: DataFrame | None, batch_label: str
    ) -> DataFrame:
        """Persist merchant reassignments and return adjustments per feed and grain for them and the batch totals."""
        assignments_df = self.assignments.before(batch_label, _NULL_DATE_PARTITIONS)
        adjustment_dfs = []
        if reassignments_df is not None and not reassignments_df.isEmpty():
            unpivot_expr = (
                "stack(2, former_entity, -1, legal_entity, 1) AS (legal_entity, sign)"
            )
            assignment_deltas_df = reassignments_df.selectExpr(
                "merchant_id", unpivot_expr
            )
            entries_df = assignment_deltas_df.withColumnRenamed("sign", "records")
            self.assignments.post(batch_label, entries_df)
            assignments_df = union_by_name([assignments_df, entries_df])
            if not self.merchant_totals.starts_with(batch_label):
                prior_totals_df = self.merchant_totals.before(
                    batch_label, get_affected_dates(reassignments_df)
                )
                adjustment_dfs.append(
                    _build_entity_transfers(prior_totals_df, assignment_deltas_df)
                )
        merchants_df = totals_df.select("merchant_id").distinct()
        enriched_df = with_current_entity(
            totals_df, self._entities_of(merchants_df, assignments_df)
        )
        entity = coalesce("posted_entity", "legal_entity")
        return union_by_name(
            [
                *adjustment_dfs,
                _totals_to_adjustments(enriched_df.withColumn("legal_entity", entity)),
            ]
        )

    def _new_movements(self, batch_df: DataFrame, batch_label: str) -> DataFrame:
        """Return the deltas between the current and previously posted contributions of the batch's records."""
        current_df = self._contributions(batch_df).withColumn("records", lit(1))
        if self.movements.starts_with(batch_label):
            return self.movements.balances(current_df)
        changed_df = batch_df.filter(col("feed") != MERCHANTS)
        prior_df = pick(
            self.movements.before(batch_label, get_affected_dates(changed_df)),
            changed_df.select("record_id", "feed"),
        )
        return self.movements.balances(
            union_by_name([current_df, prior_df.withColumn("records", -col("records"))])
        )

    def _contributions(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's latest versions that count toward the tie-out: final events and payable entries."""
        final_events_df = get_latest_versions(batch_df, EVENTS).filter(
            "status = 'FINAL'"
        )
        contributions_by_feed = {
            EVENTS: final_events_df.select(
                col("event_id").alias("record_id"),
                day_of("event_ts").alias("posting_date"),
                "merchant_id",
                "currency",
                signed_amount().alias("amount"),
            )
        }
        if JOURNAL in batch_df.columns:
            payable_df = get_latest_versions(batch_df, JOURNAL).filter(
                col("account") == self.policy.payable_account
            )
            contributions_by_feed[JOURNAL] = payable_df.select(
                col("je_id").alias("record_id"),
                "posting_date",
                col("legal_entity").alias("posted_entity"),
                "currency",
                ledger_amount().alias("amount"),
            )
        return union_with_label(contributions_by_feed, "feed")

    def _merchant_moves(
        self, batch_df: DataFrame, batch_label: str, scratch: ScratchDirectory
    ) -> DataFrame:
        """Return the merchants whose legal entity changes in this batch, with their event dates.

        ``former_entity`` is null for previously unseen merchants.
        """
        columns = (
            col("record_id").alias("merchant_id"),
            f"{MERCHANTS}.legal_entity",
            "bookings",
        )
        current_df = scratch.hold(
            batch_df.filter(col("feed") == MERCHANTS).select(*columns)
        )
        prior_df = self._entities_of(
            current_df, self.assignments.before(batch_label, _NULL_DATE_PARTITIONS)
        )
        joined_df = lookup(
            current_df,
            prior_df.withColumnRenamed("legal_entity", "former_entity"),
            ["merchant_id"],
        )
        return scratch.hold(
            joined_df.filter(~equal_null("legal_entity", "former_entity"))
        )

    def _entities_of(
        self, merchants_df: DataFrame, assignments_df: DataFrame
    ) -> DataFrame:
        """Look up each merchant's assigned legal entity. ``merchants_df`` must have one row per merchant."""
        balances_df = self.assignments.balances(
            pick(assignments_df, merchants_df.select("merchant_id"))
        )
        return balances_df.filter("records > 0 AND legal_entity IS NOT NULL").select(
            "merchant_id", "legal_entity"
        )

    def _tie_out(self, adjustments_df: DataFrame) -> DataFrame:
        """Aggregate adjustments by feed and grain, and classify the grains that still have records."""

        def mask_by_feed(feed: str, column: str) -> Column:
            return when(col("feed") == feed, col(column))

        # Settlement and GL rows are not matched when a grain column is null, as in the batch tie-out.
        unpaired_side = when(~has_complete_grain(), col("feed")).alias("unpaired_side")
        totals_df = (
            adjustments_df.groupBy(*GRAIN, unpaired_side)
            .agg(
                *(
                    total_or_zero(mask_by_feed(feed, "net")).alias(net_col)
                    for feed, (net_col, _) in _MEASURES.items()
                ),
                *(
                    nullifzero(F.sum(mask_by_feed(feed, "records"))).alias(count_col)
                    for feed, (_, count_col) in _MEASURES.items()
                ),
            )
            .filter("settlement_event_count > 0 OR gl_entry_count > 0")
            .drop("unpaired_side")
        )
        triaged_df = triage(
            classify(with_activity_flags(totals_df)), self.policy.high_priority_variance
        )
        return with_hashes(triaged_df, "tieout_key", "evidence_hash")


def _aggregate_movements(movements_df: DataFrame) -> DataFrame:
    """Sum movements by feed, date, currency and merchant or posted entity, dropping groups with zero net and count."""
    grouped = movements_df.groupBy(
        "feed", "posting_date", "merchant_id", "posted_entity", "currency"
    )
    totals_df = grouped.agg(
        total(expr("amount * records")).alias("net"), F.sum("records").alias("records")
    )
    return totals_df.filter("net <> 0 OR records <> 0")


def _totals_to_adjustments(totals_df: DataFrame) -> DataFrame:
    """Select net and count adjustments per feed and grain from totals that already include ``legal_entity``."""
    return totals_df.select("feed", *GRAIN, "net", "records")


def _balances_to_adjustments(tieout_df: DataFrame) -> DataFrame:
    """Unpivot the stored tie-out totals into the adjustment schema."""
    stack_args = ", ".join(
        f"'{feed}', {net_col}, {count_col}"
        for feed, (net_col, count_col) in _MEASURES.items()
    )
    return tieout_df.selectExpr(
        *GRAIN, f"stack({len(_MEASURES)}, {stack_args}) AS (feed, net, records)"
    )


def _build_entity_transfers(
    merchant_totals_df: DataFrame, assignment_deltas_df: DataFrame
) -> DataFrame:
    """Build adjustments that transfer reassigned merchants' prior event totals from the old entity to the new one."""
    transfers_df = lookup(
        merchant_totals_df, assignment_deltas_df, ["merchant_id"], "inner"
    )
    return transfers_df.selectExpr(
        f"'{EVENTS}' AS feed", *GRAIN, "sign * net AS net", "sign * records AS records"
    )
