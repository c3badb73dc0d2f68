"""Shared source readers, checkpointing and startup logic for streaming jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiepoint.sources.files import Location
from tiepoint.sources.schemas import TABLE_SCHEMAS
from tiepoint.sources.scratch import materialize

# State never expires, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so jobs that share a session must start one at a time.
_QUERY_START_LOCK = Lock()


def read_change_stream(
    spark: SparkSession, input_dir: str, feed: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the Parquet files that a connector writes to ``<input_dir>/<feed>``, with the declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[feed]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(f"{input_dir}/{feed}")


def materialize_merchant_entities(staged_merchants: DataFrame) -> DataFrame:
    """Materialize the merchant-to-legal-entity lookup to avoid recomputing it in every batch."""
    return materialize(staged_merchants.select("merchant_id", "legal_entity"))


class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoint under ``root`` and resume from them.

    The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` on the first run, so set it for
    the size that the state will eventually reach.

    Args:
        interval: The trigger interval, such as ``"5 minutes"``. If omitted, the job processes all
            available data and stops.
    """

    def __init__(self, root: Location, interval: str | None = None):
        self.root = root
        self.spark = root.spark
        self.interval = interval

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _QUERY_START_LOCK, unless_set(self.spark, _STATE_STORE_CONFIG):
            return (
                writer.option("checkpointLocation", (self.root / "checkpoint").path)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
