"""Warehouse table layout and run metadata for the close."""

import re
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tiepoint.functions.clock import moment
from tiepoint.ledger.columns import FACT_DESCRIPTIONS, TIEOUT_DESCRIPTIONS
from tiepoint.sources.files import Location
from tiepoint.sources.keyed import KeyedTable
from tiepoint.sources.raw import Sources
from tiepoint.sources.tables import DatePartitionedTable, AppendOnlyLog, Table


class Warehouse:
    """The tables and logs stored under one root directory."""

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark
        self.fact = KeyedTable(
            root / "settlement_fact",
            "accounting_date",
            "event_id",
            "source_updated_at",
            FACT_DESCRIPTIONS,
        )
        self.tieout = DatePartitionedTable(
            root / "tieout",
            "posting_date",
            ("legal_entity", "currency"),
            one_file_per_date=True,
            descriptions=TIEOUT_DESCRIPTIONS,
        )
        self.periods = Table(root / "periods")
        self.merchant_history = Table(root / "merchant_history")
        self.run_log = AppendOnlyLog(root / "run_log")
        self.control_results = AppendOnlyLog(root / "control_results")
        self.build_outcomes = AppendOnlyLog(root / "build_outcomes")
        self.withheld_changes = Table(root / "outstanding_changes")
        self.archive = DatePartitionedTable(root / "archive", "expiry_month")
        self.disposals = AppendOnlyLog(root / "disposals")

    def is_built(self) -> bool:
        """Return whether both the fact and tie-out tables exist."""
        return self.fact.exists() and self.tieout.exists()

    def journal_cutoff(self) -> str | None:
        """Return the latest journal ``landed_at`` visible to the stored tie-out, read from that table's label."""
        return self.tieout.label() if self.tieout.exists() else None

    def stored(self) -> dict[str, Table | AppendOnlyLog]:
        """Return the tables and logs that have been written, keyed by attribute name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table | AppendOnlyLog) and table.exists()
        }

    def raw(self, feed: str) -> Table:
        """Return the table of typed rows loaded from a feed's extracts."""
        return Table(self.root / f"raw/{feed}")

    def loaded_sources(self) -> Sources:
        """Return the raw tables of all feeds as the sources for a close."""
        return Sources(lambda feed: self.raw(feed).read())

    def rejects(self, feed: str) -> Table:
        """Return the table of lines rejected by a feed's latest load."""
        return Table(self.root / f"rejects/{feed}")

    def evidence(self, invocation_id: str) -> Location:
        """Return the directory of a run's evidence extract."""
        return self.root / f"evidence/{invocation_id}"


@dataclass(frozen=True)
class Run:
    """Metadata for one invocation of a job.

    Attributes:
        invocation_id: Run identifier used in logs and directory names.
        run_date: Reference date from which the reprocessing window is counted back.
        started_at: Start time of the run, in UTC.
        target_name: Environment that the run writes to.
    """

    invocation_id: str
    run_date: date
    started_at: datetime
    target_name: str = "default"

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.invocation_id):
            raise ValueError(
                f"invocation id {self.invocation_id!r} cannot be used as a folder name"
            )

    @classmethod
    def daily(cls, started_at: datetime) -> Self:
        """Create the scheduled daily close run for the date of ``started_at``."""
        return cls(f"close-{started_at.date()}", started_at.date(), started_at)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Prepend this run's invocation ID and start time columns to ``df``."""
        return df.select(
            lit(self.invocation_id).alias("invocation_id"),
            moment(self.started_at.replace(microsecond=0)).alias("run_started_at_utc"),
            "*",
        )
