"""Paths on the cluster's configured file system: HDFS, an object store or a local disk."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        staging = self.draft()
        stream = self._system.create(staging._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging)

    def draft(self) -> "Location":
        """Return a unique hidden sibling path for staging output before :meth:`publish`."""
        return Location(
            self.spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )

    def publish(self, staging: "Location") -> None:
        """Rename ``staging`` to this path. Fail rather than overwrite if the path already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        if not self._system.rename(staging._path, self._path):
            raise OSError(f"could not publish {staging.path} as {self.path}")


class TemporaryFolder(Location):
    """A uniquely named directory that this class creates, and therefore the only kind that is ever deleted.

    It is deleted when its ``with`` block ends, or otherwise when the application exits.
    """

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/tiepoint-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
