"""Archive each run's audit evidence and purge it when its retention period ends.

A run consists of all rows with the same ``invocation_id``. The archive is partitioned by expiry month, so a purge
drops whole partitions and rewrites at most one. As with every table, files from earlier versions remain until the
paths listed by :meth:`~tiepoint.sources.tables.Table.superseded` are cleaned up.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit

from tiepoint.functions.clock import month_of
from tiepoint.operators.frames import collect_distinct_dates, union_by_name
from tiepoint.operators.joins import lookup
from tiepoint.plans.warehouse import Warehouse
from tiepoint.policy import DEFAULT_POLICY


def archive_runs(
    warehouse: Warehouse,
    evidence: DataFrame,
    years: int = DEFAULT_POLICY.retention_years,
) -> None:
    """Archive runs that have never been archived, retaining each for ``years`` after its latest ``loaded_at``."""
    for table in (warehouse.archive, warehouse.disposals):
        if table.exists():
            evidence = _exclude_known_runs(evidence, table.read())
    retain_until = add_months(F.max("loaded_at").cast("date"), 12 * years).alias(
        "retain_until"
    )
    with_expiry = lookup(
        evidence,
        evidence.groupBy("invocation_id").agg(retain_until),
        ["invocation_id"],
        match_nulls=True,
    )
    warehouse.archive.amend(
        with_expiry.withColumn("expiry_month", month_of("retain_until"))
    )


def dispose_expired(warehouse: Warehouse, purge_date: date) -> None:
    """Log the disposal of runs whose retention ended before ``purge_date``, then remove them from the archive.

    If a purge is interrupted between the two steps, the next one completes it without logging duplicates.
    """
    is_expired = col("retain_until") < purge_date
    expired = warehouse.archive.read().filter(
        is_expired & (col("expiry_month") < purge_date)
    )
    if expiry_months := collect_distinct_dates(expired, "expiry_month"):
        disposals = _summarize_runs(expired).withColumn("disposed_on", lit(purge_date))
        if warehouse.disposals.exists():
            disposals = _exclude_known_runs(disposals, warehouse.disposals.read())
        warehouse.disposals.record(
            f"{purge_date}-version-{warehouse.archive.version()}", disposals
        )
        warehouse.archive.amend(
            warehouse.archive.read_dates(expiry_months).filter(~is_expired),
            expiry_months,
        )


def build_retention_register(warehouse: Warehouse) -> DataFrame:
    """Return one row for every run ever archived, with its disposal date and current row count."""
    archived_runs = _summarize_runs(warehouse.archive.read())
    summary_dfs = [
        archived_runs.selectExpr(
            "*", "DATE(NULL) AS disposed_on", "archived_rows AS stored_rows"
        )
    ]
    if warehouse.disposals.exists():
        summary_dfs.append(warehouse.disposals.read().withColumn("stored_rows", lit(0)))
    all_runs = union_by_name(summary_dfs)
    return all_runs.groupBy("invocation_id").agg(
        *(F.max(name).alias(name) for name in all_runs.columns[1:])
    )


def _summarize_runs(evidence: DataFrame) -> DataFrame:
    return evidence.groupBy("invocation_id", "retain_until").agg(
        count("*").alias("archived_rows"),
        F.min("posting_date").alias("first_date"),
        F.max("posting_date").alias("last_date"),
    )


def _exclude_known_runs(df: DataFrame, known_runs: DataFrame) -> DataFrame:
    return lookup(
        df,
        known_runs.select("invocation_id").distinct(),
        ["invocation_id"],
        "left_anti",
        match_nulls=True,
    )
