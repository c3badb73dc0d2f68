"""Mark periods FINAL in the stored tie-out and prevent later runs from modifying them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tiepoint.audit import certification
from tiepoint.audit.comparison import compute_grain_changes
from tiepoint.ledger.tieout import FINAL, GRAIN, PROVISIONAL
from tiepoint.operators.frames import collect_distinct_dates, union_by_name
from tiepoint.operators.joins import lookup
from tiepoint.plans.warehouse import Run, Warehouse
from tiepoint.sources.scratch import checkpoint


def certify(warehouse: Warehouse, resolutions: DataFrame, approvals: DataFrame) -> None:
    """Write each period's certification status, and mark the tie-out rows of periods that have become FINAL.

    Certification is irreversible: a period stays FINAL even if a ticket is later reopened.
    """
    tieout = warehouse.tieout.read()
    status = col("certification_status")
    certified = certification.get_certified_periods(tieout).withColumn(
        "signed_as", lit(FINAL)
    )
    assessed = lookup(
        certification.assess_periods(tieout, resolutions, approvals),
        certified,
        certification.PERIOD_KEYS,
    )
    warehouse.periods.replace(
        assessed.withColumn("certification_status", coalesce("signed_as", status)).drop(
            "signed_as"
        )
    )

    final_periods = (
        warehouse.periods.read()
        .filter(status == FINAL)
        .select(*certification.PERIOD_KEYS)
    )
    dates = collect_distinct_dates(
        certification.filter_to_periods(
            tieout.filter(status == PROVISIONAL), final_periods
        ),
        "posting_date",
    )
    if dates:
        updated_rows = certification.mark_certified(
            warehouse.tieout.read_dates(dates), final_periods
        )
        warehouse.tieout.replace_dates(updated_rows, label=warehouse.journal_cutoff())


def preserve_certified_rows(
    warehouse: Warehouse,
    proposed: DataFrame,
    run: Run,
    date_filter: Column | None = None,
) -> DataFrame:
    """Return the ``proposed`` tie-out rows, substituting the stored rows for certified periods.

    Also updates ``withheld_changes`` with one row per grain that differs from its certified version, with both
    sides' amounts, for accounting to book in an open period. ``date_filter`` selects the posting dates that
    ``proposed`` replaces, and defaults to all dates.
    """
    if not warehouse.periods.exists():
        return proposed
    date_filter = lit(True) if date_filter is None else date_filter
    tieout = warehouse.tieout.read()
    periods = checkpoint(certification.get_certified_periods(tieout))
    proposed = checkpoint(proposed)
    certified_rows = certification.filter_to_periods(
        tieout.filter(date_filter), periods
    )
    _record_withheld_changes(
        warehouse,
        run.stamp(
            compute_grain_changes(
                certified_rows, certification.filter_to_periods(proposed, periods)
            )
        ),
        date_filter,
    )
    return certified_rows.unionByName(certification.exclude_periods(proposed, periods))


def _record_withheld_changes(
    warehouse: Warehouse, changes: DataFrame, date_filter: Column
) -> None:
    """Replace the withheld changes within ``date_filter``. Unchanged entries keep the run that first detected them."""
    if warehouse.withheld_changes.exists():
        existing = warehouse.withheld_changes.read()
        join_keys = [*GRAIN, "change_hash"]
        unchanged = lookup(
            existing,
            changes.select(*join_keys),
            join_keys,
            "left_semi",
            match_nulls=True,
        )
        inserts = lookup(
            changes,
            existing.select(*join_keys),
            join_keys,
            "left_anti",
            match_nulls=True,
        )
        changes = union_by_name([existing.filter(~date_filter), unchanged, inserts])
    warehouse.withheld_changes.replace(changes.hint("rebalance"))
