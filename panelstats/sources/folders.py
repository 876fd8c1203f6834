"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class Location:
    """A path with the file system operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def create_folder(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        fs, path = self.hadoop()
        if target.exists() or not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        fs, path = temp_file.hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


PathLike = str | os.PathLike | Location
