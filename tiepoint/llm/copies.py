"""Skew-safe handling of duplicate rows: collapse them to one row with a count, then expand them in parallel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from tiepoint.llm.corpus import (
    DOC_KEY_COLUMNS,
    build_doc_key,
    get_shuffle_partitions,
    pack_row,
)

# Maximum number of copies of a row generated from a single chunk.
MAX_COPIES_PER_CHUNK = 1024


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their count in ``copies``. Partial aggregation runs before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates(collapsed_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    Rows with more than :data:`MAX_COPIES_PER_CHUNK` copies are split into chunks, which are repartitioned by
    ``key_columns`` and chunk offset. Other rows are not shuffled.
    """
    copies = col("copies")
    chunk_start = col("_first")
    unskewed_df = collapsed_df.filter(
        copies.between(1, MAX_COPIES_PER_CHUNK)
    ).withColumn("_first", lit(0).cast("bigint"))
    chunk_offsets = explode(sequence(lit(0), copies - 1, lit(MAX_COPIES_PER_CHUNK)))
    skewed_df = collapsed_df.filter(copies > MAX_COPIES_PER_CHUNK).withColumn(
        "_first", chunk_offsets
    )
    chunks_df = unskewed_df.unionByName(
        skewed_df.repartition(
            get_shuffle_partitions(collapsed_df), *key_columns, chunk_start
        )
    )
    copy_index = explode(
        sequence(chunk_start, least(chunk_start + MAX_COPIES_PER_CHUNK, copies) - 1)
    )
    return chunks_df.withColumn("copy", copy_index).drop("_first", "copies")


def join_document_rows(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Join each document's full ``row`` to ``keyed_df`` on the key from :func:`~tiepoint.llm.corpus.build_doc_key`.

    Documents are deduplicated by key deterministically. Deduplication runs within each partition first, so a
    heavily duplicated document is shuffled only once per partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
            xxhash64(col("row").cast("string"))
        )
    )
    ranked_df = docs.select(*build_doc_key(), pack_row(docs).alias("row")).withColumn(
        "place", row_number
    )
    return (
        ranked_df.filter("place = 1")
        .drop("place")
        .join(keyed_df, list(DOC_KEY_COLUMNS))
    )
