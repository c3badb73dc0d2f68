"""Materialize intermediate results on shared storage, so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiepoint.session import is_local
from tiepoint.sources.files import Location, TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(Location(spark, tempfile.gettempdir())).path)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


class ScratchDirectory(TemporaryFolder):
    """A temporary working directory under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession):
        super().__init__(Location(spark, get_checkpoint_dir(spark)))

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet for reuse by multiple readers.

        Unlike a checkpoint, the Parquet copy supports column pruning and gives the planner accurate size
        statistics. A small set of changes is then broadcast without the large side being shuffled first.
        """
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` until the application exits, so that joins are planned with its actual size."""
    return ScratchDirectory(df.sparkSession).hold(df)
