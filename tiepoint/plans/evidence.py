"""Audit evidence for a run: a run log entry and an immutable extract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2

from tiepoint.audit.summary import COUNT_COLUMNS, summarize_tieout
from tiepoint.functions.clock import moment, utc_now
from tiepoint.ledger.tieout import GRAIN
from tiepoint.plans.warehouse import Run, Warehouse

# The name of the control in the run log. It is part of every run_log_id.
MODEL_NAME = "audit_merchant_payable_tieout"


def log_run(warehouse: Warehouse, run: Run) -> None:
    """Append a summary of the entire tie-out table to the run log, unless the run is already logged."""
    entry = run.stamp(summarize_tieout(warehouse.tieout.read())).select(
        sha2(lit(f"{run.invocation_id}|{MODEL_NAME}"), 256).alias("run_log_id"),
        "invocation_id",
        "run_started_at_utc",
        utc_now().alias("run_completed_at_utc"),
        lit(run.target_name).alias("target_name"),
        lit(warehouse.root.path).alias("target_schema"),
        lit(MODEL_NAME).alias("model_name"),
        lit(warehouse.tieout.location.path).alias("model_relation"),
        *(col(name).cast("int") for name in COUNT_COLUMNS),
        "output_fingerprint",
        lit("SUCCESS").alias("result_status"),
        utc_now().alias("created_at_utc"),
    )
    warehouse.run_log.record(run.invocation_id, entry)


def write_extract(warehouse: Warehouse, tieout: DataFrame, run: Run) -> None:
    """Atomically write the run's evidence rows and their summary.

    Raises:
        FileExistsError: The invocation already has an extract, which is left unchanged.
    """
    extract_dir = warehouse.evidence(run.invocation_id)
    if extract_dir.exists():
        raise FileExistsError(extract_dir.path)
    staging_dir = extract_dir.draft()
    tieout.select(
        *GRAIN,
        "settlement_net",
        "gl_net",
        "variance",
        "variance_status",
        "reconciliation_status",
        "needs_investigation",
        "investigation_priority",
        "deterministic_root_cause_hint",
        "evidence_hash",
        moment(run.started_at).alias("loaded_at"),
        lit(run.invocation_id).alias("invocation_id"),
        "certification_status",
    ).write.parquet((staging_dir / "rows").path)
    run.stamp(summarize_tieout(tieout)).write.parquet((staging_dir / "summary").path)
    extract_dir.publish(staging_dir)


def read_extract(
    warehouse: Warehouse, invocation_id: str, dataset: str = "rows"
) -> DataFrame:
    """Read the ``rows`` or ``summary`` dataset of a stored extract."""
    return warehouse.spark.read.parquet(
        (warehouse.evidence(invocation_id) / dataset).path
    )
