"""Running balances maintained by appending signed deltas from each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiepoint.functions.clock import Dates
from tiepoint.operators.frames import create_literal_df, union_by_name
from tiepoint.sources.files import Location
from tiepoint.sources.tables import DatePartitionedTable


class RunningLedger:
    """A ledger of signed entries, partitioned by ``posting_date``.

    Balances are the sums of ``records`` and, if present, ``net``, grouped by all other columns. Once a partition has
    accumulated many batches, it is compacted: entries are aggregated and zero balances are dropped. Table size
    therefore scales with the number of nonzero balances rather than the age of the stream.
    """

    def __init__(self, location: Location, schema: str):
        self.table = DatePartitionedTable(location, "posting_date")
        self._no_entries = create_literal_df(location.spark, [], schema)

    def before(self, batch_label: str, dates: Dates) -> DataFrame:
        """Read the entries for ``dates``, excluding any written by a previous attempt at this batch."""
        version = self._version_before(batch_label)
        return self.table.read_dates(dates, version) if version else self._no_entries

    def starts_with(self, batch_label: str) -> bool:
        """Return whether this is the ledger's first batch, in which case there are no prior entries to read."""
        return not self._version_before(batch_label)

    def post(
        self, batch_label: str, entries_df: DataFrame, *, summed: bool = False
    ) -> None:
        """Append a batch's entries idempotently, skipping the write if a previous attempt committed them.

        Set ``summed`` if the entries are already aggregated, e.g. by :meth:`balances`. They are then re-aggregated
        only when a partition is compacted.
        """
        if not self._has(batch_label):
            dates_to_compact = (
                self.table.fragmented_dates() if self.table.exists() else set()
            )
            df = union_by_name(
                [self.before(batch_label, dates_to_compact), entries_df]
            ).select(*self._no_entries.columns)
            self.table.amend(
                df if summed and not dates_to_compact else self.balances(df),
                dates_to_compact,
                batch_label,
            )

    def balances(self, entries_df: DataFrame) -> DataFrame:
        """Aggregate entries into balances, dropping groups whose measures all sum to zero."""
        dtypes = dict(self._no_entries.dtypes)
        measure_cols = [name for name in dtypes if name in ("net", "records")]
        grouped = union_by_name([self._no_entries, entries_df]).groupBy(
            *(name for name in dtypes if name not in measure_cols)
        )
        balances_df = grouped.agg(
            *(F.sum(name).cast(dtypes[name]).alias(name) for name in measure_cols)
        )
        return balances_df.filter(" OR ".join(f"{name} <> 0" for name in measure_cols))

    def _version_before(self, batch_label: str) -> int:
        return self.table.version() - self._has(batch_label)

    def _has(self, batch_label: str) -> bool:
        return self.table.exists() and self.table.label() == batch_label
