"""A date-partitioned table that looks up a key's partitions and the latest timestamp without a table scan."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from tiepoint.concurrency import run_concurrently
from tiepoint.functions.clock import chronological
from tiepoint.operators.frames import collect_distinct_dates
from tiepoint.sources.files import Location
from tiepoint.sources.tables import DatePartitionedTable, date_of

# Each key index bucket covers at most this many bytes of written data, roughly ten million keys.
BUCKET_BYTES = 2 << 30


class KeyedTable(DatePartitionedTable):
    """A :class:`DatePartitionedTable` with a key column, ``key``, and a timestamp column, ``stamp``.

    Before a write is committed, each new directory's maximum timestamp is recorded in the manifest, and its keys are
    appended to a *key index*: a narrow Spark table of key hash and date, bucketed by the hash. A join with the index
    shuffles only the other side. Entries are not removed, so lookups may have false positives but no false negatives.
    A full index is rebuilt from the current rows, with capacity for twice as many.
    """

    def __init__(
        self,
        location: Location,
        date_column: str,
        key: str,
        stamp: str,
        descriptions: Mapping[str, str] | None = None,
    ):
        super().__init__(location, date_column, descriptions=descriptions)
        self.key = key
        self.stamp = stamp

    def greatest_stamp(self) -> str | None:
        """Return the table's maximum timestamp as a string."""
        return max(
            filter(None, self._notes()["stamps"].values()),
            key=chronological,
            default=None,
        )

    def dates_holding(self, keys: DataFrame) -> set[str | None]:
        """Return the partition dates that may contain any of ``keys``."""
        with self._directory(self._notes()) as index_table:
            key_hashes_df = keys.select(xxhash64(self.key).alias("key_hash"))
            return collect_distinct_dates(
                self.location.spark.table(index_table).join(
                    key_hashes_df, "key_hash", "left_semi"
                ),
                "stored_on",
            )

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced data directories and earlier key indexes."""
        index_root = self.location / "_keys"
        current_index = self._notes()["directory"]
        return super().superseded() + [
            (index_root / name).path
            for name in index_root.names()
            if name != current_index
        ]

    def _notes(self) -> dict:
        if not self._listing().get("notes"):
            # Written as a plain DatePartitionedTable. An empty write backfills the metadata and key index.
            self.amend(self.read_dates(()), label=self.label())
        return self._listing()["notes"]

    def _take_notes(
        self, base_version: int, schema: StructType, folders: Iterable[str]
    ) -> dict:
        metadata = (base_version and self._listing(base_version).get("notes")) or {
            "stamps": {}
        }
        retained_timestamps = {
            name: metadata["stamps"][name]
            for name in folders
            if name in metadata["stamps"]
        }
        new_dirs = unindexed_dirs = [
            name for name in folders if name not in retained_timestamps
        ]
        written_bytes = self._size_of({name.partition("/")[0] for name in new_dirs})
        if (
            retained_timestamps
            and metadata["bytes"] + written_bytes <= metadata["buckets"] * BUCKET_BYTES
        ):
            metadata["bytes"] += written_bytes
        else:
            total_bytes, unindexed_dirs = self._size_of(
                retained_timestamps
            ) + written_bytes, list(folders)
            metadata = {
                "directory": uuid4().hex,
                "bytes": total_bytes,
                "buckets": 2 * total_bytes // BUCKET_BYTES + 1,
            }

        def collect_max_timestamps() -> dict:
            by_date = self._scan(schema, new_dirs).groupBy(
                col(self.date_column).cast("string")
            )
            return dict(by_date.agg(F.max(self.stamp).cast("string")).collect())

        def update_key_index() -> None:
            entries_df = self._scan(schema, unindexed_dirs).select(
                xxhash64(self.key).alias("key_hash"), self.date_column
            )
            with self._directory(metadata) as index_table:
                entries_df.repartition(
                    metadata["buckets"], "key_hash"
                ).write.insertInto(index_table)

        max_timestamps, _ = run_concurrently(
            self.location.spark, collect_max_timestamps, update_key_index
        )
        return metadata | {
            "stamps": retained_timestamps
            | {name: max_timestamps[date_of(name)] for name in new_dirs}
        }

    def _size_of(self, folders: Iterable[str]) -> int:
        return sum((self.location / name).size() for name in folders)

    @contextmanager
    def _directory(self, notes: Mapping) -> Iterator[str]:
        """Temporarily register the key index as an external table, since Spark tracks bucketing only in its catalog."""
        spark = self.location.spark
        index_table = f"tiepoint_keys_{uuid4().hex}"
        path = (
            (self.location / f"_keys/{notes['directory']}")
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"""CREATE TABLE {index_table} (key_hash BIGINT, stored_on DATE) USING parquet
            CLUSTERED BY (key_hash) INTO {notes["buckets"]} BUCKETS LOCATION '{path}'"""
        )
        try:
            yield index_table
        finally:
            spark.sql(f"DROP TABLE {index_table}")
