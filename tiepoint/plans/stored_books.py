"""Books backed by the tables written by the most recent close."""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tiepoint.functions.money import AMOUNT_TYPE
from tiepoint.ledger.books import Books
from tiepoint.ledger.subledger import GL_SIDE, SETTLEMENT_SIDE, union_events_and_entries
from tiepoint.ledger.tieout import GRAIN
from tiepoint.operators.frames import union_by_name
from tiepoint.plans.warehouse import Warehouse

CHANGED_SINCE_CLOSE = "CHANGED_SINCE_CLOSE"


class StoredBooks(Books):
    """Books that read the stored fact and tie-out tables instead of recomputing them from the event history.

    Used for investigations, since they match the figures reported to accounting and are much cheaper than a rebuild.
    The journal is limited to the rows that had landed when the tie-out was last written.
    """

    def __init__(self, books: Books, warehouse: Warehouse):
        sources = books.sources
        if (
            cutoff := warehouse.journal_cutoff()
        ) and "landed_at" in sources.journal_entries.columns:
            sources = sources.landed_before(
                datetime.fromisoformat(cutoff) + timedelta(microseconds=1)
            )
        super().__init__(sources, books.policy)
        self.warehouse = warehouse

    @cached_property
    def settlement_fact(self) -> DataFrame:
        """The stored event-level fact table."""
        return self.warehouse.fact.read()

    @cached_property
    def records(self) -> DataFrame:
        """The stored events and payable journal lines, adjusted so they always sum to the stored tie-out.

        A close does not rewrite old or certified dates, even if their records have changed. Each affected side of
        such a grain gets an adjustment record, with ID ``CHANGED_SINCE_CLOSE``, that offsets the difference.
        """
        detail_records = union_events_and_entries(
            self.settlement_fact, self.payable_entries
        )
        unpivot_expr = f"stack(2, '{SETTLEMENT_SIDE}', settlement_net, '{GL_SIDE}', gl_net) AS (side, amount)"
        adjustments = (
            union_by_name(
                [
                    self.tieout.selectExpr(*GRAIN, unpivot_expr),
                    detail_records.selectExpr(*GRAIN, "side", "-amount AS amount"),
                ]
            )
            .groupBy(*GRAIN, "side")
            .agg(
                F.sum("amount").cast(AMOUNT_TYPE).alias("amount"),
                lit(CHANGED_SINCE_CLOSE).alias("record_id"),
            )
        )
        return union_by_name([detail_records, adjustments.filter("amount <> 0")])

    @cached_property
    def tieout(self) -> DataFrame:
        """The stored tie-out."""
        return self.warehouse.tieout.read()
