"""Shared helpers for corpus operators: table schemas, tokenization and document keys."""

import json
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tiepoint.operators.joins import lookup
from tiepoint.sources.scratch import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The columns produced by :func:`build_doc_key`.
DOC_KEY_COLUMNS = ("doc", "variant")


def read_corpus(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``<corpus_dir>/<table_name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def build_doc_key() -> list[Column]:
    """Build a non-null composite key that distinguishes different texts sharing a ``doc_id``.

    The key sorts in ``doc_id`` order, with null ids last.
    """
    fallback_id = (2**63 - 1) - shiftrightunsigned(xxhash64("text"), 8)
    return [
        coalesce(col("doc_id").cast("bigint"), fallback_id).alias("doc"),
        F.hash("text").alias("variant"),
    ]


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct so their names cannot collide with intermediate columns."""
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in df.columns))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame whose records are embedded in the query plan as a literal."""
    parsed = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_by_hash(
    df: DataFrame, key_column: str, limit: int, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest ``key_column`` hash, per group if ``group_columns`` is given.

    A hash threshold prefilters the input, so about twice the limit reaches the shuffle regardless of input size.
    """
    # Hash the whole row when the key is null, so null-key rows are not all included or excluded together.
    uniform_hash = (
        when(isnull(key_column), xxhash64(*df.columns)).otherwise(xxhash64(key_column))
        / 2.0**64
        + 0.5
    )
    if group_columns:
        counted_df = lookup(
            df,
            materialize(df.groupBy(*group_columns).agg(count("*").alias("_rows"))),
            group_columns,
        )
    else:
        counted_df = df.withColumn("_rows", lit(df.count()))
    candidates_df = counted_df.withColumn("_draw", uniform_hash).filter(
        col("_draw") * col("_rows") <= 2 * limit + 20
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy("_draw", *df.columns)
    )
    return (
        candidates_df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .select(*df.columns)
    )
