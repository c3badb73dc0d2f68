"""Upserts into date-partitioned tables with minimal rewrites."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiepoint.functions.clock import Dates
from tiepoint.operators.joins import lookup, pick
from tiepoint.operators.sieve import BloomFilter
from tiepoint.sources.scratch import ScratchDirectory
from tiepoint.sources.tables import DatePartitionedTable


def merge_rows(existing: DataFrame, updates: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the ``existing`` rows that match ``keys`` and add ``updates``. ``keys`` must contain only key columns."""
    return lookup(
        existing, keys, keys.columns, "left_anti", match_nulls=True
    ).unionByName(updates)


def upsert(
    table: DatePartitionedTable,
    updates: DataFrame,
    keys: DataFrame,
    candidate_dates: Dates,
    derive_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> set[str | None]:
    """Replace the table's records that match ``keys`` with ``updates``; a key with no update row is deleted.

    Only ``candidate_dates``, the partitions that may contain those keys, are searched. Unchanged rows cause no write,
    new rows are appended, and a partition is rewritten only if it has deletes or is fragmented. Returns the dates
    that changed. ``updates`` and ``keys`` are scanned several times, so materialize them first.

    ``derive_columns`` computes the table's remaining columns from those of ``updates``, row by row. Rows are compared
    and shuffled without the derived columns.
    """
    matched = pick(
        table.read_dates(candidate_dates).select(*updates.columns), keys
    ).withColumn("_copies", lit(-1))
    grouped = matched.unionByName(updates.withColumn("_copies", lit(1))).groupBy(
        *updates.columns
    )
    with ScratchDirectory(updates.sparkSession) as scratch:
        changes = scratch.hold(
            grouped.agg(F.sum("_copies").alias("_copies")).filter("_copies <> 0")
        )
        changes_by_date = changes.groupBy(col(table.date_column).cast("string"))
        has_deletes_by_date = dict(changes_by_date.agg(F.min("_copies") < 0).collect())
        if has_deletes_by_date:
            fragmented_dates = table.fragmented_dates()
            dates_with_deletes = {
                date for date, has_deletes in has_deletes_by_date.items() if has_deletes
            } - fragmented_dates
            delete_keys = changes.filter("_copies < 0").select(*keys.columns)
            # Most rows in a partition with deletes are unchanged, so shuffle only the Bloom filter matches.
            bloom_filter = BloomFilter.of(delete_keys)
            existing = table.read_dates(dates_with_deletes)
            candidates = bloom_filter.suspects(existing).unionByName(
                table.read_dates(fragmented_dates)
            )
            retained = lookup(
                candidates,
                delete_keys.hint("merge"),
                keys.columns,
                "left_anti",
                match_nulls=True,
            )
            inserts = changes.filter("_copies > 0").drop("_copies")
            table.revise(
                inserts,
                bloom_filter.cleared(existing),
                retained,
                dates_with_deletes | fragmented_dates,
                derive_columns,
            )
    return set(has_deletes_by_date)
