"""Checkpoint corpus-sized intermediate tables and release their disk space as early as possible."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tiepoint.sources.scratch import ScratchDirectory

STAGE_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process small chunks anyway, and an Arrow batch of long texts is buffered several times in transit.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class StageCheckpointer(ScratchDirectory):
    """A working folder in ``spark.checkpoint.dir`` for the steps of one operator, which may add its ``settings``."""

    def __init__(self, spark: SparkSession, settings: Mapping[str, str] | None = None):
        super().__init__(spark)
        self.settings = STAGE_SETTINGS | dict(settings or {})

    def hold(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` with :data:`STAGE_SETTINGS` and operator overrides, then restore the session config."""
        previous_settings = {
            key: self.spark.conf.get(key, None) for key in self.settings
        }
        self._configure(self.settings)
        try:
            return super().hold(df)
        finally:
            self._configure(previous_settings)

    def _configure(self, settings: Mapping[str, str | None]) -> None:
        for key, value in settings.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)


def settled(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and retain it until the application ends, for results that are read later."""
    return StageCheckpointer(df.sparkSession).hold(df)
