"""Directory operations that DataFrame readers and writers lack, for any Hadoop file system."""

import time
from functools import partial

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._path_of = self._java("org.apache.hadoop.fs.Path")
        self._handle = self._path_of(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._handle):
            return []
        # Join the paths in the JVM: one Py4J call per entry is slow for tables with many commits.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._handle)
        )
        listing = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        lines = listing.mkString("\n").split("\n")
        return sorted(line.rpartition("/")[2] for line in lines if line)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry in a single file system operation."""
        src, dst = (self._path_of(self.child(name)) for name in (old_name, new_name))
        if self._files.exists(dst) or not self._files.rename(src, dst):
            raise OSError(f"Could not rename {old_name} to {new_name} in {self.path}")

    def create(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._path_of(self.child(name)))

    def date_by_name(self) -> None:
        """Set increasing modification times on part files so file streams read them in order.

        Not supported on object stores.
        """
        part_files = [name for name in self.names() if name.startswith("part-")]
        # Sort numerically: Spark pads to only five digits, so as a string 100000 precedes 10001.
        part_files.sort(key=lambda name: int(name.split("-")[1]))
        for mtime_ms, name in enumerate(
            part_files, time.time_ns() // 10**6 - len(part_files)
        ):
            file_path = self._path_of(self.child(name))
            self._files.setTimes(file_path, mtime_ms, -1)
            if self._files.getFileStatus(file_path).getModificationTime() != mtime_ms:
                raise OSError(f"Could not set the time of {name} in {self.path}")

    def create_temporary(self) -> None:
        """Create the directory and delete it on application exit. It must not already exist."""
        if self._files.exists(self._handle):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._handle)
        self._files.deleteOnExit(self._handle)
