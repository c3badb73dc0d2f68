"""Readers for the raw change logs of the payment system, the general ledger and the merchant register."""

from collections.abc import Callable
from datetime import datetime
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiepoint.functions.clock import moment
from tiepoint.sources.schemas import (
    EVENTS,
    FEED_SCHEMAS,
    JOURNAL,
    MERCHANTS,
    TABLE_SCHEMAS,
)


def read_table(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    """Read ``<directory>/<table_name>.parquet``, a file or a directory, with the table's declared schema.

    Any partition columns follow the declared columns.
    """
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{directory}/{table_name}.parquet"
    )


def read_csv_feed(
    spark: SparkSession, directory: str, feed: str, multiline: bool = False
) -> DataFrame:
    """Read ``<directory>/<feed>.csv``, failing on a header or record that does not match the schema.

    Use this for trusted files. :mod:`tiepoint.sources.extracts` quarantines malformed lines instead.
    ``multiline`` allows line breaks within quotes, but forces each file to be read by a single task.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multiline,
        mode="FAILFAST",
    )
    return reader.csv(f"{directory}/{feed}.csv", FEED_SCHEMAS[feed])


class Sources:
    """The three change logs, each with every delivered version of its records.

    Logs are loaded lazily, so a job needs access only to those it reads.
    """

    def __init__(self, load_feed: Callable[[str], DataFrame]):
        self.feed = cache(load_feed)

    @classmethod
    def of(
        cls,
        settlement_events: DataFrame,
        journal_entries: DataFrame,
        merchants: DataFrame,
    ) -> Self:
        """Create sources from DataFrames with the columns of :data:`tiepoint.sources.schemas.FEED_SCHEMAS`."""
        dfs_by_feed = {
            EVENTS: settlement_events,
            JOURNAL: journal_entries,
            MERCHANTS: merchants,
        }
        return cls(lambda feed: dfs_by_feed[feed])

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> Self:
        """Read the landed Parquet tables in ``directory``."""
        return cls(lambda feed: read_table(spark, directory, feed))

    @classmethod
    def read_csv(
        cls, spark: SparkSession, directory: str, multiline: bool = False
    ) -> Self:
        """Read the CSV files in ``directory``. They lack ``landed_at``, so they cannot be filtered by landing time."""
        return cls(lambda feed: read_csv_feed(spark, directory, feed, multiline))

    @property
    def settlement_events(self) -> DataFrame:
        """The payment system's change log."""
        return self.feed(EVENTS)

    @property
    def journal_entries(self) -> DataFrame:
        """The general ledger's change log."""
        return self.feed(JOURNAL)

    @property
    def merchants(self) -> DataFrame:
        """The merchant register's change log."""
        return self.feed(MERCHANTS)

    def by_name(self) -> dict[str, DataFrame]:
        """Return all change logs, keyed by feed name."""
        return {feed: self.feed(feed) for feed in FEED_SCHEMAS}

    def landed_before(self, cutoff: datetime) -> "Sources":
        """Filter to rows that landed before ``cutoff``, as seen by a run that started at that time."""
        return Sources(
            lambda feed: self.feed(feed).filter(col("landed_at") < moment(cutoff))
        )

    def landed_since(self, cutoff: datetime) -> "Sources":
        """Filter to rows that landed at or after ``cutoff``."""
        return Sources(
            lambda feed: self.feed(feed).filter(col("landed_at") >= moment(cutoff))
        )

    def last_landing(self, feed: str, watermark: str | None = None) -> str | None:
        """Return the feed's latest ``landed_at``, if available. Rows up to ``watermark`` are not read again."""
        df = self.feed(feed)
        if "landed_at" not in df.columns:
            return None
        new_df = (
            df.filter(col("landed_at") > lit(watermark).cast("timestamp_ntz"))
            if watermark
            else df
        )
        return new_df.agg(F.max("landed_at").cast("string")).first()[0] or watermark

    def plus(self, other: "Sources") -> "Sources":
        """Union each change log with the later changes in ``other``."""
        return Sources(lambda feed: self.feed(feed).unionByName(other.feed(feed)))
