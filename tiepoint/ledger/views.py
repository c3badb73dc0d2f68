"""Expose the staging and intermediate relations to analysts as SQL views with stable names."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tiepoint.ledger.books import Books


class View(NamedTuple):
    """A published view's name, layer and the timestamp column used to measure freshness."""

    name: str
    layer: str
    stamp: str


VIEWS = (
    View("staged_events", "staging", "source_updated_at"),
    View("staged_journal", "staging", "created_at"),
    View("staged_merchants", "staging", "updated_at"),
    View("signed_events", "intermediate", "source_updated_at"),
    View("payable_entries", "intermediate", "created_at"),
    View("entity_history_current", "intermediate", "updated_at"),
)


def publish_views(books: Books) -> None:
    """Register the temporary views in the session without materializing any data."""
    for view in VIEWS:
        getattr(books, view.name).createOrReplaceTempView(view.name)


def describe_views(spark: SparkSession) -> DataFrame:
    """Return the row count and latest timestamp of each published view."""
    summary_queries = (
        f"""SELECT '{name}' AS view_name, '{layer}' AS layer, count(*) AS row_count, max({timestamp_col}) AS newest_at
            FROM {name}"""
        for name, layer, timestamp_col in VIEWS
    )
    return spark.sql(" UNION ALL ".join(summary_queries))
