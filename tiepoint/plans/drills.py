"""A crash recovery drill that shows auditors the warehouse state after a run fails mid-write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tiepoint.audit.summary import summarize_tieout
from tiepoint.functions.money import TOTAL_TYPE, total_or_zero
from tiepoint.ledger.books import Books
from tiepoint.operators.frames import create_literal_df, union_by_name
from tiepoint.plans.close import close
from tiepoint.plans.warehouse import Run, Warehouse
from tiepoint.sources.tables import DatePartitionedTable

_STATE_SCHEMA = f"fact_rows bigint, fact_net {TOTAL_TYPE}, tieout_rows bigint, output_fingerprint string, log_rows bigint"


class _SimulatedCrash(Exception):
    """Raised to interrupt a run deliberately."""


class _CrashingTable(DatePartitionedTable):
    """A table that fails after writing its new data files but before committing them."""

    def _publish(self, *_) -> None:
        raise _SimulatedCrash


def simulate_interrupted_close(books: Books, warehouse: Warehouse, run: Run) -> None:
    """Run a close and inject a failure into the tie-out write, after the fact table has been updated."""
    crashing_warehouse = Warehouse(warehouse.root)
    tieout = warehouse.tieout
    crashing_warehouse.tieout = _CrashingTable(
        tieout.location, tieout.date_column, tieout.sort_columns
    )
    try:
        close(books, crashing_warehouse, run)
    except _SimulatedCrash:
        return
    raise RuntimeError(
        f"{run.invocation_id} ended without writing its tie-out, so there was nothing to cut off"
    )


def summarize_stored_state(warehouse: Warehouse) -> DataFrame:
    """Return one row of control totals for the committed state of the fact table, tie-out and run log.

    Fact and tie-out metrics are null if the table has never been built.
    """
    summaries = [
        create_literal_df(warehouse.spark, [(None, None, None, None, 0)], _STATE_SCHEMA)
    ]
    if warehouse.fact.exists():
        totals = count("*").alias("fact_rows"), total_or_zero(
            "signed_net_amount"
        ).alias("fact_net")
        summaries.append(warehouse.fact.read().agg(*totals))
    if warehouse.tieout.exists():
        summaries.append(
            summarize_tieout(warehouse.tieout.read()).selectExpr(
                "row_count AS tieout_rows", "output_fingerprint"
            )
        )
    if warehouse.run_log.exists():
        summaries.append(warehouse.run_log.read().agg(count("*").alias("log_rows")))
    return union_by_name(summaries).agg(
        *(F.max(name).alias(name) for name in summaries[0].columns)
    )
