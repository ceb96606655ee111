"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        return self._system.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._hadoop_path(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        with closing(
            self._system.create(self._hadoop_path(self._root, name), False)
        ) as stream:
            stream.write(text.encode())

    def touch(self, name: str) -> None:
        """Create an empty file, which is an atomic operation on every file system."""
        self.write_text(name, "")


class ScratchFolder(Folder):
    """A temporary folder with a random name. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/hopfare-{uuid.uuid4().hex}")
        self._system.mkdirs(self._root)
        self._system.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder immediately instead of at application exit."""
        self._system.cancelDeleteOnExit(self._root)
        self._system.delete(self._root, True)
