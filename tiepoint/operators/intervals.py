"""Point-in-time joins that avoid comparing each timestamp with every validity range of its key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    length,
    max_by,
    sequence,
    struct,
    when,
)

from tiepoint.functions.clock import period_number, seconds_between
from tiepoint.operators.joins import lookup

# Each grid's bins are 2 ** GRID_STEP_BITS times as wide as those of the next finer grid.
GRID_STEP_BITS = 4


def lookup_valid_at(
    df: DataFrame, ranges: DataFrame, join_key: str, timestamp_col: str, output_col: str
) -> DataFrame:
    """Add the range valid at each row's timestamp as the struct ``output_col``, or null if there is none.

    ``ranges`` must have the ``join_key`` column, ``valid_from`` and an exclusive ``valid_to``. Each key's ranges
    must be contiguous and non-overlapping, and the last one must be open-ended.

    Most rows fall in their key's open range or before its first range, and are resolved from a per-key summary.
    The rest use a binned range join. Each closed range is assigned to the finest time grid whose bins are longer
    than the range, so it spans at most two bins and each bin holds a bounded number of ranges. A row probes one
    bin per grid used by its key, regardless of how many ranges the key has.
    """
    duration_us = (seconds_between("valid_from", "valid_to") * 1_000_000).cast("bigint")
    bin_bits = ceil(length(F.bin(duration_us)) / GRID_STEP_BITS) * GRID_STEP_BITS
    ranges_with_grid = ranges.select(
        join_key, struct(*ranges.columns).alias(output_col), bin_bits.alias("_grid")
    )
    start = col(f"{output_col}.valid_from")
    end = col(f"{output_col}.valid_to")

    key_summary = ranges_with_grid.groupBy(join_key).agg(
        F.min(start).alias("_known_from"),
        max_by(output_col, start).alias("_open"),
        collect_set("_grid").alias("_grids"),
    )
    bin_seconds = F.pow(2, "_grid") / 1_000_000
    covered_bins = sequence(
        period_number(start, bin_seconds), period_number(end, bin_seconds)
    )
    binned_ranges = ranges_with_grid.filter(end.isNotNull()).withColumn(
        "_cell", explode(covered_bins)
    )

    timestamp = col(timestamp_col)
    in_open_range = timestamp >= col("_open.valid_from")
    in_closed_range = (timestamp >= col("_known_from")) & ~in_open_range
    probes = (
        lookup(df, key_summary, [join_key])
        .withColumn("_grid", explode_outer(when(in_closed_range, col("_grids"))))
        .withColumn("_cell", period_number(timestamp, bin_seconds))
    )
    return (
        lookup(
            probes,
            binned_ranges,
            [join_key, "_grid", "_cell"],
            condition=(timestamp >= start) & (timestamp < end),
        )
        .filter(isnull("_grid") | isnotnull(output_col))
        .select(
            *df.columns,
            when(in_open_range, col("_open"))
            .otherwise(col(output_col))
            .alias(output_col),
        )
    )
