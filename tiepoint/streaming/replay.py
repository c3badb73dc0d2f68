"""Replay stored raw history through a streaming job to bootstrap it or validate it against the batch close."""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx

from tiepoint.concurrency import run_concurrently
from tiepoint.functions.clock import EPOCH, moment
from tiepoint.sources.files import Location
from tiepoint.streaming.job import read_change_stream, unless_set

ROWS_PER_STATE_PARTITION = 2_000_000


def replay(
    feeds: Mapping[str, DataFrame], landing_dir: Location, num_chunks: int = 3
) -> Iterator[dict[str, DataFrame]]:
    """Write all rows of each feed to ``landing_dir`` unchanged, in similarly sized chunks ordered by landing time.

    Yields the change streams after each chunk so the caller can restart the job on them. The total row count is known
    up front, so it is used to choose the number of state partitions unless the session already sets shuffle partitions.
    """
    spark = landing_dir.spark
    feed_chunks = run_concurrently(
        spark,
        *(partial(_split_by_landing_time, df, num_chunks) for df in feeds.values()),
    )
    row_counts = run_concurrently(spark, *(df.count for df in feeds.values()))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(row_counts) // ROWS_PER_STATE_PARTITION,
    )

    def write_chunk(feed: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet((landing_dir / feed).path)

    for chunks in zip(*feed_chunks, strict=True):
        run_concurrently(
            spark,
            *(
                partial(write_chunk, feed, df)
                for feed, df in zip(feeds, chunks, strict=True)
            ),
        )
        with unless_set(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            yield {
                feed: read_change_stream(spark, landing_dir.path, feed)
                for feed in feeds
            }


def _split_by_landing_time(rows: DataFrame, parts: int) -> list[DataFrame]:
    """Split ``rows`` into ``parts`` chunks at approximate quantiles of ``landed_at``.

    The first and last ranges are open-ended, so every landing time is covered wherever the split points fall.
    """
    landed_at = col("landed_at")
    quantiles = [i / parts for i in range(1, parts)]
    (split_points,) = (
        rows.agg(percentile_approx(landed_at, quantiles, 100)).first()
        if quantiles
        else ([],)
    )
    boundaries = [None, *map(moment, split_points or [EPOCH] * len(quantiles)), None]

    def filter_time_range(start: Column | None, end: Column | None) -> DataFrame:
        filtered_df = rows if start is None else rows.filter(landed_at >= start)
        return filtered_df if end is None else filtered_df.filter(landed_at < end)

    return [filter_time_range(*time_range) for time_range in pairwise(boundaries)]
