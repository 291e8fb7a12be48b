"""Minimal file operations on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop file system. `str()` returns the path to pass to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        fs, path = (self / pattern)._resolve()
        return sorted(
            status.getPath().getName() for status in fs.globStatus(path) or ()
        )

    def make_folder(self) -> Location:
        """Create this directory and any missing parents."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Raises `FileExistsError` if the target exists."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise FileExistsError(str(target))
        if not fs.rename(path, target_path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read the whole file as UTF-8. Intended for small files."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with `text`. The file must not already exist."""
        temp_file = Location(self.spark, f"{self._path}.{uuid4().hex}.draft")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self)

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self._path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class TemporaryFolder(Location):
    """A new, uniquely named subdirectory of `parent`, deleted on application exit at the latest."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid4().hex}")
        fs, path = self.make_folder()._resolve()
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
