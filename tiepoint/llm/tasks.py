"""Helpers for running vectorized functions in Spark tasks. Functions output mappings of column name to values."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiepoint.llm.arrays import split_by_weight

Columns = Mapping[str, object]
Batches = Iterable[pa.RecordBatch]

# Per-row overhead added to the text size, which also bounds the row count of a chunk of empty texts.
ROW_BYTES = 128


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    spark_schema, convert = _build_output_converter(schema)
    return df.mapInArrow(lambda batches: map(convert, func(batches)), spark_schema)


def map_chunks(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = 1 << 19,
) -> DataFrame:
    """Apply ``func`` to size-limited chunks of rows. See :func:`iter_chunks`."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, column, max_bytes)), schema
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must bound the group size."""
    spark_schema, convert = _build_output_converter(schema)
    return groups.applyInArrow(
        lambda table: pa.table(convert(func(table))), spark_schema
    )


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the left and right groups of each key. The caller must bound the group size."""
    spark_schema, convert = _build_output_converter(schema)
    return left.cogroup(right).applyInArrow(
        lambda lhs, rhs: pa.table(convert(func(lhs, rhs))), spark_schema
    )


def iter_chunks(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with at most ``max_bytes`` in ``column``, so that arrays fit in the CPU cache.

    A row that exceeds the limit is yielded as its own chunk.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in split_by_weight(sizes.astype("int64") + ROW_BYTES, max_bytes):
            yield batch[row_slice]


def _build_output_converter(
    schema: str,
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def convert(columns: Columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {name: _combine_chunks(col) for name, col in columns.items()}, arrow_schema
        )

    return spark_schema, convert


def _combine_chunks(column: object) -> object:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
