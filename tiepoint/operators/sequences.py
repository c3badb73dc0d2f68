"""Window calculations over groups that may be too large for one task.

Spark processes each window partition in a single task. These operators split each group into *slices*, contiguous
ranges of its sort order such as hourly buckets. Slices are processed in parallel, and only one or two rows
per slice are combined to propagate results across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tiepoint.functions.clock import SECONDS_PER_HOUR, period_number
from tiepoint.sources.scratch import checkpoint


def with_previous(
    rows: DataFrame, key: str, ts_column: str, value: Column, output_column: str
) -> DataFrame:
    """Add the lag of ``value`` within each key as ``output_column``. Timestamps must be unique per key."""
    return _with_adjacent_value(
        rows, key, ts_column, asc(ts_column), value, output_column
    )


def with_next(
    rows: DataFrame, key: str, ts_column: str, value: Column, output_column: str
) -> DataFrame:
    """Add the lead of ``value`` within each key as ``output_column``. Timestamps must be unique per key."""
    return _with_adjacent_value(
        rows, key, ts_column, desc(ts_column), value, output_column
    )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    order: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``slice_expr`` and then by ``order``."""
    return with_running_totals(rows, keys, slice_expr, order, **{output_column: lit(1)})


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    slice_expr: Column | None,
    order: Sequence[str],
    **amounts: Column
) -> DataFrame:
    """Add inclusive running totals of the named ``amounts`` per group, ordered by ``slice_expr`` and ``order``.

    If no expression splits the sort order evenly, pass ``None`` to slice by sampled range partitioning instead.
    """
    if slice_expr is None:
        partitioned = checkpoint(
            rows.repartitionByRange(*keys, *order).withColumn(
                "_range", spark_partition_id()
            )
        )
        return with_running_totals(
            partitioned, keys, col("_range"), order, **amounts
        ).drop("_range")

    sliced = rows.withColumn(
        "_slice", struct(struct(*keys).alias("group"), slice_expr.alias("place"))
    )
    slice_totals = sliced.groupBy("_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy("_slice.group").orderBy("_slice.place")
    offsets = struct(
        *((F.sum(name).over(group_window) - col(name)).alias(name) for name in amounts)
    )
    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col("_carried")[name] + F.sum(amount).over(slice_window)
        for name, amount in amounts.items()
    }
    with_offsets = sliced.join(
        slice_totals.select("_slice", offsets.alias("_carried")), "_slice"
    )
    return with_offsets.withColumns(running_totals).drop("_slice", "_carried")


def _with_adjacent_value(
    rows: DataFrame,
    key: str,
    ts_column: str,
    order: Column,
    value: Column,
    output_column: str,
) -> DataFrame:
    hour_window = Window.partitionBy(key, "_hour").orderBy(order)
    with_hourly_lag = rows.withColumn(
        "_hour", period_number(ts_column, SECONDS_PER_HOUR)
    ).withColumns(
        {
            output_column: lag(value).over(hour_window),
            "_opens_hour": isnull(lag(ts_column).over(hour_window)),
            "_closes_hour": isnull(lead(ts_column).over(hour_window)),
        }
    )
    # Each hour's first and last rows share one window partition per key; resolved interior rows stay split by hour.
    interior_hour = when(~(col("_opens_hour") | col("_closes_hour")), col("_hour"))
    boundary_lag = lag(value).over(
        Window.partitionBy(key, interior_hour).orderBy(order)
    )
    adjacent_value = when(col("_opens_hour"), boundary_lag).otherwise(
        col(output_column)
    )
    return with_hourly_lag.withColumn(output_column, adjacent_value).drop(
        "_hour", "_opens_hour", "_closes_hour"
    )
