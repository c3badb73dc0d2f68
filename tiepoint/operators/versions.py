"""Deduplicate a change log to the current version of each record."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    first,
    isnotnull,
    lit,
    row_number,
)

from tiepoint.operators.joins import pick
from tiepoint.operators.sequences import with_previous


@dataclass(frozen=True)
class VersionPrecedence:
    """Rules for ranking the versions of a record. Nulls rank last in every column.

    Attributes:
        key: Column that identifies the record.
        stamp: Column holding the version's write timestamp; the latest ranks first.
        tie_breakers: All other business columns, so that the ranking is deterministic.
            Sorted ascending.
        latest_wins: The date and timestamp tie-breakers that are sorted descending instead.
    """

    key: str
    stamp: str
    tie_breakers: tuple[str, ...]
    latest_wins: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that make up a version, in order of precedence."""
        return (self.stamp, *self.tie_breakers)

    def best_first(self) -> list[Column]:
        """Return the sort order that puts the current version first."""
        return [
            desc_nulls_last(name) if self._descends(name) else asc_nulls_last(name)
            for name in self.columns
        ]

    def ranked_version(self) -> Column:
        """Build a sortable struct whose minimum is the current version, for streams, which cannot rank rows."""
        fields = []
        for name in self.columns:
            fields.append(f"{name} IS NULL AS {name}_missing")
            if self._descends(name):
                fields.append(
                    f"TIMESTAMP_NTZ '1970-01-01' - CAST({name} AS TIMESTAMP_NTZ) AS {name}_age"
                )
            fields.append(name)
        return expr(f"struct({', '.join(fields)})")

    def latest(self, versions: DataFrame, *extra_keys: str) -> DataFrame:
        """Return the top-ranked version per record key, or per combination of record key and ``extra_keys``.

        Spark also applies the rank limit before the shuffle, so a record with millions of versions shuffles
        only one row per input split.
        """
        rank = row_number().over(
            Window.partitionBy(self.key, *extra_keys).orderBy(*self.best_first())
        )
        return versions.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    def timeline(self, versions: DataFrame, lag_expr: Column) -> DataFrame:
        """Deduplicate by key and non-null timestamp, and add the prior version's ``lag_expr`` as ``previous``."""
        deduplicated = self.latest(versions.filter(isnotnull(self.stamp)), self.stamp)
        return with_previous(deduplicated, self.key, self.stamp, lag_expr, "previous")

    def replacements(self, history: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the changes that supersede ``history`` (flagged ``is_new``), and the versions they replace."""
        existing = self.latest(pick(history, changes.select(self.key))).withColumn(
            "is_new", lit(False)
        )
        incoming = self.latest(changes).withColumn("is_new", lit(True))
        key_window = Window.partitionBy(self.key).orderBy(*self.best_first(), "is_new")
        combined = existing.unionByName(incoming).withColumn(
            "_replaced", first("is_new").over(key_window)
        )
        return combined.filter("_replaced").drop("_replaced")

    def contenders(
        self, versions: DataFrame, predicate: Column, since: date | None = None
    ) -> DataFrame:
        """Return the versions that match ``predicate``, plus every version that could supersede one of them.

        A matching version ranks first in this subset if and only if it does in the full log, so recomputing a few days
        avoids shuffling years of history. All versions written on or after ``since`` are included, which resolves
        recent matches without a join. For older matches, the record's remaining versions are fetched by key.
        """
        is_recent = col(self.stamp) >= lit(since).cast("timestamp_ntz")
        older = versions.filter(~is_recent.eqNullSafe(True))
        related_versions = pick(
            older.filter(~predicate.eqNullSafe(True)),
            older.filter(predicate).select(self.key),
        )
        return versions.filter(predicate | is_recent).unionByName(related_versions)

    def _descends(self, name: str) -> bool:
        return name == self.stamp or name in self.latest_wins
