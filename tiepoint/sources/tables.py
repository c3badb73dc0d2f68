"""Versioned Parquet tables with atomic commits and snapshot reads.

Overwriting Parquet in place deletes the old files first and swaps partitions one at a time, so a run that
fails midway would leave accounting with a partial table. Here Spark writes to a new directory, and a small
versioned manifest then lists the directories that make up the table::

    <table>/write=<id>/posting_date=2025-01-31/part-*.parquet
    <table>/_versions/00000007.json

Nothing is deleted, so earlier versions stay readable as audit evidence, and a job can read a table while it
writes the next version. Each table is meant to have a single writer; a write that conflicts with a
concurrent commit fails instead of discarding that commit's rows.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tiepoint.functions.clock import Dates, chronological, on_dates
from tiepoint.operators.frames import create_literal_df, union_by_name
from tiepoint.sources.files import Location

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Most stored bytes are hex digests, which Snappy cannot compress and Zstandard halves.
COMPRESSION = "zstd"
# Higher Zstandard levels find short accidental matches in digests, which cost more than they save.
DIGEST_OPTIONS = {"parquet.compression.codec.zstd.level": "1"}

# A date partition is due for compaction once its files originate from this many directories.
MAX_FOLDERS_PER_DATE = 16


class Table:
    """A versioned table that is fully overwritten by each write."""

    def __init__(self, location: Location):
        self.location = location
        # Versions are immutable, so cache the scan to avoid listing the same files again.
        self._last_scan: dict[int, DataFrame] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version_file(1).exists()

    def version(self) -> int:
        """Return the latest version, or 0 if none. Uses binary search, as streams commit too many versions to list."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._version_file(version).exists(),
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect the result."""
        version = version or self.version()
        if version not in self._last_scan:
            manifest = self._listing(version)
            self._last_scan = {
                version: self._scan(_parse_schema(manifest), manifest["folders"])
            }
        return self._last_scan[version]

    def replace(self, rows: DataFrame, *, label: str | None = None) -> None:
        """Overwrite the table with ``rows``. A ``label`` lets a retry detect that its write was already committed."""
        base_version = self.version()
        write_dir = _generate_folder_name()
        rows.write.parquet((self.location / write_dir).path, compression=COMPRESSION)
        self._publish(base_version + 1, rows.schema, [write_dir], label)

    def label(self) -> str | None:
        """Return the label of the latest commit."""
        return self._listing()["label"]

    def superseded(self) -> list[str]:
        """Return the directories the current version does not reference, for storage retention rules to expire.

        Call this only when no write is in progress, because uncommitted directories are also returned.
        """
        current_dirs = set(self._listing()["folders"])
        stored_dirs = (
            name
            for write_dir in self.location.names()
            for name in self._folders_of(write_dir)
        )
        return [
            f"{self.location.path}/{name}"
            for name in stored_dirs
            if name not in current_dirs
        ]

    def _folders_of(self, write_dir: str) -> list[str]:
        return [write_dir]

    def _version_file(self, version: int) -> Location:
        return self.location / f"_versions/{version:08}.json"

    def _listing(self, version: int | None = None) -> dict:
        version = version or self.version()
        if not version:
            raise FileNotFoundError(
                f"no table has been written at {self.location.path}"
            )
        return json.loads(self._version_file(version).read_text())

    def _publish(
        self,
        version: int,
        schema: StructType,
        folders: Sequence[str],
        label: str | None,
        layers: dict | None = None,
    ) -> None:
        metadata = self._take_notes(version - 1, schema, folders)
        manifest = {
            "schema": schema.jsonValue(),
            "folders": sorted(folders),
            "label": label,
            "notes": metadata,
        }
        self._version_file(version).create_text(
            json.dumps(manifest | {"layers": layers or {}})
        )

    def _take_notes(
        self, base_version: int, schema: StructType, folders: Iterable[str]
    ) -> dict:
        """Return extra metadata to commit with the version after ``base_version``. Subclasses may override this."""
        return {}

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        root = self.location.path
        schema = schema.toNullable()
        if not folders:
            return create_literal_df(spark, [], schema.toDDL())
        reader = spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{folder}" for folder in folders)).to(schema)


class DatePartitionedTable(Table):
    """A date-partitioned table whose partitions can be read, appended to and overwritten individually.

    Args:
        date_column: The partition column.
        sort_columns: The columns to sort by within each file.
        one_file_per_date: Write one file per date, for daily summaries. Otherwise a large partition is
            split across tasks and files according to its size.
        descriptions: Column comments to store, keyed by column name.
    """

    def __init__(
        self,
        location: Location,
        date_column: str,
        sort_columns: Sequence[str] = (),
        *,
        one_file_per_date: bool = False,
        descriptions: Mapping[str, str] | None = None,
    ):
        super().__init__(location)
        self.date_column = date_column
        self.sort_columns = sort_columns
        self.one_file_per_date = one_file_per_date
        self.descriptions = descriptions or {}

    def read_dates(self, dates: Dates, version: int | None = None) -> DataFrame:
        """Read the partitions for ``dates`` from the current or given version, without listing other partitions."""
        manifest = self._listing(version)
        return self._scan(
            _parse_schema(manifest),
            [name for name in manifest["folders"] if date_of(name) in dates],
        )

    def read_since(self, start: date) -> DataFrame:
        """Read the current partitions dated on or after ``start``."""
        stored_dates = filter(None, map(date_of, self._listing()["folders"]))
        return self.read_dates(
            {
                day
                for day in stored_dates
                if chronological(day) >= chronological(start.isoformat())
            }
        )

    def fragmented_dates(self) -> set[str | None]:
        """Return the partition dates that the next write should compact rather than append to."""
        return {
            day
            for day, count in _count_layers_by_date(self._listing()).items()
            if count >= MAX_FOLDERS_PER_DATE
        }

    def replace(
        self,
        rows: DataFrame,
        *,
        label: str | None = None,
        finish: Callable[[DataFrame], DataFrame] | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the table with ``rows``.

        ``finish`` is a row-level transformation applied after the shuffle by date, so that the large columns
        it adds are not shuffled. Disable ``shuffle`` if the rows are already partitioned by date.
        """
        base_version = self.version()
        sorted_df = self._arrange(rows) if shuffle else self._sort(rows)
        output_df = self._describe(finish(sorted_df) if finish else sorted_df)
        self._publish(base_version + 1, output_df.schema, self._write(output_df), label)

    def replace_dates(
        self, rows: DataFrame, dates: Dates = (), label: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, truncate any others in ``dates``, and keep the rest."""
        self._add(rows, lambda written_dates: {*dates, *written_dates}, label)

    def amend(
        self, rows: DataFrame, dates_to_truncate: Dates = (), label: str | None = None
    ) -> None:
        """Truncate the given partitions and append ``rows``, creating the table if it does not exist."""
        self._add(rows, lambda _: dates_to_truncate, label)

    def revise(
        self,
        rows: DataFrame,
        passthrough_df: DataFrame,
        rebalance_df: DataFrame,
        dates_to_truncate: Dates,
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Rewrite partitions with their retained rows and append ``rows``, with ``finish`` as in :meth:`replace`.

        Retained rows in ``passthrough_df`` come directly from their partition files and are written without a shuffle.
        Those in ``rebalance_df``, which must include all retained rows of fragmented partitions, are shuffled by date.
        """
        base_version = self.version()
        fragmented_dates = self.fragmented_dates()
        manifest = self._listing(base_version)
        schema = _parse_schema(manifest).toNullable()
        finish = finish or (lambda df: df)
        if self.one_file_per_date:
            self.amend(
                union_by_name([passthrough_df, rebalance_df, finish(rows)]),
                dates_to_truncate,
            )
            return
        if fragmented_dates:
            is_fragmented = on_dates(self.date_column, fragmented_dates).eqNullSafe(
                True
            )
            rows, rebalance_df = rows.filter(~is_fragmented), rebalance_df.unionByName(
                finish(rows.filter(is_fragmented)).to(schema)
            )
        dfs = (
            passthrough_df,
            rebalance_df.hint("rebalance", self.date_column),
            finish(rows.hint("rebalance", self.date_column)),
        )
        combined_df = union_by_name(df.to(schema) for df in dfs)
        output_df = self._describe(
            combined_df.sortWithinPartitions(self.date_column, *self.sort_columns)
        )
        written_dirs = self._write(output_df)

        retained_dirs = [
            name
            for name in manifest["folders"]
            if date_of(name) not in dates_to_truncate
        ]
        previous_counts = _count_layers_by_date(manifest)
        copied_dates = set(dates_to_truncate) - fragmented_dates
        layer_counts = {
            name: previous_counts[date_of(name)] + 1
            for name in written_dirs
            if date_of(name) in copied_dates
        }
        self._publish(
            base_version + 1,
            output_df.schema,
            retained_dirs + written_dirs,
            None,
            _get_layer_counts(manifest, retained_dirs) | layer_counts,
        )

    def _add(
        self,
        rows: DataFrame,
        get_dates_to_truncate: Callable[[Dates], Dates],
        label: str | None,
    ) -> None:
        base_version = self.version()
        manifest = (
            self._listing(base_version)
            if base_version
            else {"schema": rows.schema.jsonValue(), "folders": []}
        )
        output_df = self._describe(
            self._arrange(rows.to(_parse_schema(manifest).toNullable()))
        )
        written_dirs = self._write(output_df)
        dates_to_truncate = get_dates_to_truncate(
            [date_of(name) for name in written_dirs]
        )
        retained_dirs = [
            name
            for name in manifest["folders"]
            if date_of(name) not in dates_to_truncate
        ]
        self._publish(
            base_version + 1,
            output_df.schema,
            retained_dirs + written_dirs,
            label,
            _get_layer_counts(manifest, retained_dirs),
        )

    def _describe(self, rows: DataFrame) -> DataFrame:
        column_metadata = {
            name: {"comment": text} for name, text in self.descriptions.items()
        }
        return rows.select(
            *(
                rows[name].alias(name, metadata=column_metadata.get(name))
                for name in rows.columns
            )
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        if self.one_file_per_date:
            partitioned_df = rows.repartition(
                rows.sparkSession.sparkContext.defaultParallelism, self.date_column
            )
        else:
            partitioned_df = rows.hint("rebalance", self.date_column)
        return self._sort(partitioned_df)

    def _sort(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self.date_column, *self.sort_columns)

    def _write(self, sorted_df: DataFrame) -> list[str]:
        write_dir = _generate_folder_name()
        writer = sorted_df.write.options(**DIGEST_OPTIONS).partitionBy(self.date_column)
        writer.parquet((self.location / write_dir).path, compression=COMPRESSION)
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        return [f"{write_dir}/{name}" for name in (self.location / write_dir).names()]


class AppendOnlyLog:
    """An append-only Parquet directory of named entries, each written exactly once."""

    def __init__(self, location: Location):
        self.location = location

    def exists(self) -> bool:
        """Return whether the log has any entries."""
        return bool(self.location.names())

    def has(self, entry_name: str) -> bool:
        """Return whether an entry with this name exists."""
        return (self.location / entry_name).exists()

    def record(self, entry_name: str, rows: DataFrame) -> None:
        """Append ``rows`` as a named entry. Do nothing if the entry already exists."""
        _write_if_absent(self.location / entry_name, rows.hint("rebalance"))

    def read(self, entry_name: str = "") -> DataFrame:
        """Read one entry, or all entries by default."""
        return self.location.spark.read.option("recursiveFileLookup", True).parquet(
            (self.location / entry_name).path
        )


class BatchLog:
    """A log of streaming output with one Parquet directory per micro-batch, each written exactly once."""

    def __init__(self, location: Location, schema: str):
        self.location = location
        self.schema = schema

    def record(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch's rows, unless an earlier attempt already wrote them."""
        _write_if_absent(self.location / f"batch_id={batch_id}", rows)

    def read(self) -> DataFrame:
        """Read the rows of all recorded batches, each with its ``batch_id``."""
        spark = self.location.spark
        schema = f"{self.schema}, batch_id bigint"
        if not self.location.exists():
            return create_literal_df(spark, [], schema)
        return spark.read.schema(schema).parquet(self.location.path)


def date_of(folder: str) -> str | None:
    """Extract the date from a partition directory name, or return ``None`` for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else value


def _get_layer_counts(manifest: dict, folders: Iterable[str]) -> dict[str, int]:
    """Return the number of source directories for each of ``folders`` that inherited files from earlier writes."""
    layer_counts = manifest.get("layers", {})
    return {name: layer_counts[name] for name in folders if name in layer_counts}


def _count_layers_by_date(manifest: dict) -> Counter:
    layer_counts = manifest.get("layers", {})
    return Counter(
        date_of(name)
        for name in manifest["folders"]
        for _ in range(layer_counts.get(name, 1))
    )


def _generate_folder_name() -> str:
    return f"write=w{uuid4().hex}"


def _parse_schema(manifest: dict) -> StructType:
    return StructType.fromJson(manifest["schema"])


def _write_if_absent(folder: Location, rows: DataFrame) -> None:
    if not folder.exists():
        staging = folder.draft()
        rows.write.parquet(staging.path, compression=COMPRESSION)
        folder.publish(staging)
