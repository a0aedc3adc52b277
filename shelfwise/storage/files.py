"""Basic file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def uri(self) -> str:
        """Return the fully qualified URI (with scheme and authority) for non-Spark readers."""
        return self._system.makeQualified(self._handle).toUri().toASCIIString()

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM, because one Py4J call per entry is slow for large directories.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._handle)
        )
        listing = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def touch(self) -> None:
        """Atomically create an empty file, creating parent directories as needed."""
        self._system.create(self._handle, False).close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")
