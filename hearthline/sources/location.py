"""Paths on any file system that Spark can access: local disk, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import SparkSession

from hearthline.session import is_local

PATH_CLASS = "org.apache.hadoop.fs.Path"
CONCAT_CAPABILITY = "fs.capability.paths.concat"


class Location:
    """A file or folder accessed through the Hadoop FileSystem API. No operation overwrites an existing path."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, PATH_CLASS)(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )

    def names_from_last(self, glob: str) -> Iterator[str]:
        """Iterate over the names matching ``glob`` in descending order, fetching each lazily from the JVM."""
        entries = self.file_system.globStatus((self / glob).hadoop_path) or []
        return (
            entries[index].getPath().getName()
            for index in reversed(range(len(entries)))
        )

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self.file_system.getContentSummary(self.hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> Location:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def write_text(self, text: str) -> None:
        """Create a small file, such as a marker."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the contents of a small file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. Raise ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def can_concat(self) -> bool:
        """Return whether ``concat`` is supported, as it is on HDFS and on local disk in local mode."""
        return self._joiner.hasPathCapability(self.hadoop_path, CONCAT_CAPABILITY)

    def concat(self, parts: Sequence[Location]) -> Location:
        """Create this file by concatenating files in the same folder. HDFS relinks blocks without copying data."""
        paths = self.spark.sparkContext._gateway.new_array(
            getattr(self.spark._jvm, PATH_CLASS), len(parts)
        )
        for index, part in enumerate(parts):
            paths[index] = part.hadoop_path
        self._joiner.create(self.hadoop_path, False).close()
        self._joiner.concat(self.hadoop_path, paths)
        return self

    @cached_property
    def _joiner(self):
        """The file system used for concatenation.

        Local disk needs the raw file system, which bypasses Hadoop's checksums and copies the data.
        It is used only in local mode, to keep that copy off a cluster's driver.
        """
        is_local_disk = (
            is_local(self.spark) and self.file_system.getUri().getScheme() == "file"
        )
        return (
            self.file_system.getRawFileSystem() if is_local_disk else self.file_system
        )
