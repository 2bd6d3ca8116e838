"""File and folder operations on any file system in the cluster's Hadoop configuration."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at `location`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._hadoop.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths matching the pattern, sorted."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def glob_backwards(self, pattern: str) -> Iterator[str]:
        """Iterate over matching paths in reverse order, fetching them lazily from the JVM."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return (
            statuses[i].getPath().toString() for i in reversed(range(len(statuses)))
        )

    def make_folder(self, path: str) -> None:
        """Create the folder and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._hadoop.deleteOnExit(self._path(path))

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a folder created by `make_temporary_folder` in this run; ignore other paths."""
        if self._hadoop.cancelDeleteOnExit(self._path(path)):
            self._hadoop.delete(self._path(path), True)

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path(f"{path}.draft")
        with closing(self._hadoop.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()
