"""Cumulative offsets within arbitrarily large groups, and interval binning for range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, shiftright

from tiepoint.llm.corpus import get_shuffle_partitions
from tiepoint.operators.sequences import with_running_totals


def with_shuffled_offset(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    output_col: str,
    amount: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the group's preceding rows (by default, their count).

    ``order_cols`` must start with a random 64-bit column, whose leading bits split each group into evenly sized
    buckets. Buckets are sorted in parallel and only their totals are combined, so the result does not depend on the
    number of buckets.
    """
    amount = lit(1) if amount is None else amount
    leading_bits = shiftright(
        order_cols[0], 63 - get_shuffle_partitions(df).bit_length()
    )
    running_totals = with_running_totals(
        df, [group_col], leading_bits, order_cols, **{output_col: amount}
    )
    return running_totals.withColumn(output_col, col(output_col) - amount)


def get_bin_index(position_expr: str, width: int) -> Column:
    """Return the index of the bin of size ``width`` that contains the position."""
    return expr(f"({position_expr}) div {width}")


def explode_intervals_to_bins(intervals: DataFrame, width: int) -> DataFrame:
    """Explode each ``[start, stop)`` interval into one row per overlapping bin, with the bin index in ``cell``.

    This turns a point-in-interval range join into an equi-join. Empty intervals are dropped.
    """
    bin_indices = sequence(
        get_bin_index("start", width), get_bin_index("stop - 1", width)
    )
    return intervals.filter("start < stop").withColumn("cell", explode(bin_indices))
