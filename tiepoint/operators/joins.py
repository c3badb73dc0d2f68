"""Skew-tolerant joins, and selective key lookups against large history tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    first,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from tiepoint.operators.frames import create_literal_df, union_by_name
from tiepoint.operators.sieve import MAX_SIEVE_BYTES, BloomFilter

# The size limit for broadcasting keys, and the hash table overhead per key in addition to its text.
MAX_BROADCAST_BYTES = 128 << 20
KEY_OVERHEAD_BYTES = 96

# Approximate maximum rows per date slice, small enough for a task to sort in memory.
DATE_SLICE_ROWS = 500_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    No join strategy is forced: Spark broadcasts ``table`` if it is small enough, and otherwise adaptive
    query execution (AQE) splits the skewed partition across tasks. AQE only splits a join that reads two
    shuffles directly and whose partitioning is not reused downstream. A plain join to a table that was just
    deduplicated or grouped on the same keys meets neither requirement. Null-safe equality partitions on
    different expressions than the bare keys do, and so meets both.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: Whether null keys match each other. By default they match nothing.
        condition: An additional join condition.
    """
    if not match_nulls:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    aliases = {key: f"_probe_{key}" for key in keys}
    key_match = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = rows.join(
        table.withColumnsRenamed(aliases),
        key_match if condition is None else key_match & condition,
        how,
    )
    return joined.drop(*aliases.values())


def lookup_by_date(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    date_column: str,
    id_column: str,
    slice_rows: int = DATE_SLICE_ROWS,
) -> DataFrame:
    """Left-join wide ``rows`` to a ``table`` of any size, shuffling them only once, to partition them by date.

    Each output partition is a slice of one date. Rows are salted by a hash of ``id_column``, which handles both date
    skew and key skew. Only the keys are joined, to replicate each row of ``table`` to the slices that reference it.

    ``table`` must have at most one row per key, and null keys match nothing. ``rows`` is scanned three times.
    """
    with_day = rows.withColumn("_day", unix_date(date_column))
    slice_ranges = []
    total_slices = 0
    # Collects one row per date, so the result stays small regardless of the row count.
    for day, slice_count in (
        with_day.groupBy("_day").agg(ceil(count("*") / slice_rows)).collect()
    ):
        slice_ranges.append((day, total_slices, slice_count))
        total_slices += slice_count
    slice_lookup = broadcast(
        create_literal_df(
            rows.sparkSession, slice_ranges, "_day int, _first int, _width int"
        )
    )
    slice_id = (
        (col("_first") + pmod(xxhash64(id_column), "_width"))
        .cast("int")
        .alias("_slice")
    )
    salted = lookup(with_day, slice_lookup, ["_day"], match_nulls=True).select(
        *rows.columns, slice_id
    )

    slices_by_key = salted.groupBy(key).agg(
        collect_set(struct(date_column, "_slice")).alias("_places")
    )
    value_columns = [name for name in table.columns if name != key]
    replicated = slices_by_key.join(table.hint("merge"), key).select(
        key, *value_columns, inline("_places")
    )
    combined = union_by_name(
        [salted.withColumn("_is_row", lit(True)), replicated]
    ).repartitionById(max(total_slices, 1), "_slice")
    key_window = Window.partitionBy(date_column, "_slice", key)
    enriched = combined.withColumns(
        {name: first(name, ignorenulls=True).over(key_window) for name in value_columns}
    )
    return enriched.filter("_is_row").select(*rows.columns, *value_columns)


def pick(
    history: DataFrame, keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Semi-join a large ``history`` to ``keys``, which must contain only the key columns.

    The size of the keys is estimated first. Within the limit they are broadcast, so history is not shuffled.
    Otherwise a :class:`BloomFilter` is broadcast instead, if it fits the limit, and only the possible matches are
    shuffled for the exact join. Key matching is null-safe.
    """
    if can_broadcast(keys, max_broadcast_bytes):
        return lookup(
            history, broadcast(keys), keys.columns, "left_semi", match_nulls=True
        )
    if (
        max_broadcast_bytes >= MAX_SIEVE_BYTES
        and history.select(*keys.columns).dtypes == keys.dtypes
    ):
        history = BloomFilter.of(keys).suspects(history)
    return lookup(
        history,
        keys.distinct().hint("merge"),
        keys.columns,
        "left_semi",
        match_nulls=True,
    )


def can_broadcast(keys: DataFrame, max_bytes: int) -> bool:
    """Return whether a hash table of ``keys`` is estimated to fit in ``max_bytes``. Triggers a Spark job."""
    row_bytes = (
        2 * octet_length(concat_ws("", *keys.columns)).cast("bigint")
        + KEY_OVERHEAD_BYTES
    )
    return (keys.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
