"""Strict parsing of delivered CSV extracts, so that every line is loaded, skipped or rejected.

Spark's CSV reader repairs stray quotes and accepts many number and date formats. That is too lenient for
a ledger, so lines are validated against the exact delivery format here, with built-in expressions only.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StructField,
    TimestampNTZType,
)

from tiepoint.operators.frames import union_by_name
from tiepoint.operators.joins import lookup
from tiepoint.sources.schemas import FEED_SCHEMAS
from tiepoint.sources.scratch import ScratchDirectory

SKIPPED, BAD_SHAPE, BAD_VALUE, LOADED = OUTCOMES = (
    "SKIPPED",
    "BAD_SHAPE",
    "BAD_VALUE",
    "LOADED",
)

# The delivery format: the CSV field syntax, and the only accepted pattern for each non-string type.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
    IntegerType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(?:\.[0-9]+)?",
}


def read_extract_files(
    spark: SparkSession, directory: str, scratch: ScratchDirectory
) -> DataFrame:
    """Read ``<directory>/<feed>*.csv`` as one row per line, numbered from 1 within each file.

    Large files are read in parallel splits. Line IDs are consecutive within a split, so line numbers are
    derived from the line counts of the preceding splits, without sorting a file or reading it in a single task.
    """
    lines_df = scratch.hold(
        spark.read.text(f"{directory}/*.csv*").select(
            monotonically_increasing_id().alias("line_id"),
            "_metadata.file_name",
            "_metadata.file_block_start",
            col("value").alias("line_text"),
        )
    )
    split_keys = ["file_name", "file_block_start"]
    last_line_no = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("line_count"), F.max("line_id").alias("last_line_id"))
        .select(*split_keys, (last_line_no - col("last_line_id")).alias("shift"))
    )
    return lookup(lines_df, scratch.hold(offsets_df), split_keys, "inner").select(
        "line_id",
        regexp_extract("file_name", f"^({'|'.join(FEED_SCHEMAS)}|[^.]*)", 1).alias(
            "feed"
        ),
        "file_name",
        (col("line_id") + col("shift")).cast("int").alias("line_no"),
        "line_text",
    )


def parse_feed(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's lines into typed columns and an ``outcome``, one of :data:`OUTCOMES`.

    ``line_text`` is retained only for lines that were not loaded.
    """
    schema = FEED_SCHEMAS[feed]
    split_df = lines_df.filter(col("feed") == feed).withColumn(
        "fields", _split_fields(col("line_text"))
    )
    raw_columns = {field.name: f"{field.name}_text" for field in schema}
    unquoted_df = split_df.withColumns(
        {
            raw: _unquote(get("fields", position))
            for position, raw in enumerate(raw_columns.values())
        }
    )
    typed_df = unquoted_df.withColumns(
        {
            field.name: _cast_field(col(raw_columns[field.name]), field)
            for field in schema
        }
    )
    cast_failed = expr(
        " OR ".join(
            f"{name} IS NULL AND {raw} IS NOT NULL" for name, raw in raw_columns.items()
        )
    )
    outcome = (
        when(_is_skipped(), SKIPPED)
        .when(~array_size("fields").eqNullSafe(len(schema)), BAD_SHAPE)
        .when(cast_failed, BAD_VALUE)
        .otherwise(LOADED)
    )
    parsed_df = typed_df.select(
        *lines_df.columns, *schema.names, outcome.alias("outcome")
    )
    return parsed_df.withColumn(
        "line_text", when(col("outcome") != LOADED, col("line_text"))
    )


def get_loaded_records(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return the lines accepted by :func:`parse_feed` as a typed raw table."""
    return parsed_df.filter(col("outcome") == LOADED).select(
        "line_id", *FEED_SCHEMAS[feed].names
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_feed`, with the details the sender needs to find and fix them."""
    rejected_df = parsed_df.filter(col("outcome").isin(BAD_SHAPE, BAD_VALUE))
    return rejected_df.select(
        "line_id", "file_name", "line_no", col("outcome").alias("reason"), "line_text"
    )


def audit_load(lines_df: DataFrame) -> DataFrame:
    """Count each delivered file's lines by outcome. The four counts sum to the file's line count."""
    unknown_feeds_df = lines_df.filter(~col("feed").isin(*FEED_SCHEMAS)).withColumn(
        "outcome", when(_is_skipped(), SKIPPED).otherwise(BAD_SHAPE)
    )
    return (
        union_by_name(
            [unknown_feeds_df, *(parse_feed(lines_df, feed) for feed in FEED_SCHEMAS)]
        )
        .groupBy("feed", "file_name")
        .agg(
            count("*").alias("line_count"),
            *(
                count_if(col("outcome") == outcome).alias(f"{outcome.lower()}_lines")
                for outcome in OUTCOMES
            ),
        )
    )


def _is_skipped() -> Column:
    return expr("line_no = 1 OR line_text IS NULL OR line_text = ''")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))


def _cast_field(text: Column, field: StructField) -> Column:
    pattern = _TYPE_PATTERNS.get(type(field.dataType))
    return (
        when(text.rlike(rf"\A{pattern}\z"), text.try_cast(field.dataType))
        if pattern
        else text
    )
