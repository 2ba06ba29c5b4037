"""File system operations that DataFrame readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Spark-supported file system, accessed through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_type(self._root, name)

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._root).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def create_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its path."""
        child_path = self._child(name)
        if self._files.exists(child_path):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(child_path)
        self._files.deleteOnExit(child_path)
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a subdirectory, yield its path and delete it when the context exits."""
        path = self.create_temporary(name)
        try:
            yield path
        finally:
            self._files.delete(self._child(name), True)
            self._files.cancelDeleteOnExit(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"_draft{name}"
        stream = self._files.create(self._child(temp_name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        child_path = self._child(name)
        if not self._files.exists(child_path):
            return None
        stream = self._files.open(child_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
