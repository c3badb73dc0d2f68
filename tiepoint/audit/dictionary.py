"""Data dictionary for stored tables: column descriptions, data quality checks and null counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct
from pyspark.sql.types import StructField

from tiepoint.controls.checks import Check
from tiepoint.controls.declared import declared_checks
from tiepoint.operators.frames import union_with_label


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column, using schema comments and a single scan of each table. Tables may be empty."""
    checks = declared_checks()
    return union_with_label(
        {name: _describe(df, checks[name]) for name, df in tables.items()},
        "relation_name",
    )


def _describe(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    def describe_column(field: StructField) -> Column:
        check_names = sorted(
            check.name for check in checks if check.column == field.name
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.metadata.get("comment")).cast("string").alias("description"),
            lit(",".join(check_names) or None).cast("string").alias("check_names"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
        )

    return df.agg(array(*map(describe_column, df.schema)).alias("entries")).select(
        inline("entries")
    )
