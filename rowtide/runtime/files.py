"""Folder operations on any Hadoop-compatible file system: HDFS, an object store or local disk."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """The total size and file count at or below a path."""

    bytes: int
    files: int


class HadoopFolder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def make(self, child: str = "") -> None:
        """Create the folder, or a child of it, with any missing parents."""
        self._system.mkdirs(self._at(child))

    def make_temporary(self, child: str) -> str:
        """Create a new child folder that is deleted when the application exits."""
        self.make(child)
        self._system.deleteOnExit(self._at(child))
        return f"{self.path}/{child}"

    def remove(self, child: str) -> None:
        """Recursively delete a child folder that the caller created."""
        self._system.delete(self._at(child), True)
        # A streaming job would otherwise accumulate delete-on-exit entries for every batch.
        self._system.cancelDeleteOnExit(self._at(child))

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the default file system."""
        return self._system.makeQualified(self._at("")).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, which is also valid for readers outside Hadoop."""
        return self._system.makeQualified(self._at("")).toUri().toString().rstrip("/")

    def put(self, child: str, content: bytes) -> str:
        """Write a small new file and return its path."""
        stream = self._system.create(self._at(child), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.path}/{child}"

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._at(""))

    def usage(self, child: str = "") -> StorageUsage:
        """Return the total size and file count of the folder or a child of it."""
        summary = self._system.getContentSummary(self._at(child))
        return StorageUsage(summary.getLength(), summary.getFileCount())

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to the folder."""
        statuses = self._system.globStatus(self._at(pattern))
        if not statuses:
            return []
        # Join the paths in the JVM to avoid several Py4J calls per match; there may be thousands.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        root = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{listing[1:-1]}".split(f",{root}/")[1:])

    def _at(self, child: str):
        return self._hadoop_path(f"{self.path}/{child}")
