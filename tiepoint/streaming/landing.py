"""Streaming ingestion that keeps the raw history up to date between batch runs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from tiepoint.functions.clock import day_of
from tiepoint.sources.files import Location
from tiepoint.sources.schemas import EVENTS, TABLE_SCHEMAS
from tiepoint.streaming.job import StreamJob


class RawHistory(StreamJob):
    """Appends one feed's change stream exactly once and unmodified, partitioned by landing date.

    The jobs for all three feeds can share a ``root``, which then serves as the source directory for the close.
    The file sink's metadata log tracks committed files, so a retried batch does not produce duplicates.
    """

    def __init__(self, root: Location, interval: str | None = None, feed: str = EVENTS):
        super().__init__(root / f"landing/{feed}", interval)
        self.feed = feed
        self.history = root / f"{feed}.parquet"

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Start or resume the job."""
        output_df = changes.withColumn("landed_date", day_of("landed_at"))
        writer = output_df.writeStream.format("parquet").partitionBy("landed_date")
        return self._start(writer.option("path", self.history.path))

    def read(self) -> DataFrame:
        """Read the raw history ingested so far."""
        schema = StructType(
            [*TABLE_SCHEMAS[self.feed], StructField("landed_date", DateType())]
        )
        return self.spark.read.schema(schema).parquet(self.history.path)
