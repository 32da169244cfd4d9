"""File operations and atomic, non-overwriting publishing on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

Writer = Callable[[str], None]


class FileSystem:
    """Wraps the Hadoop file system of ``location`` for operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_unless_taken(self, source: str, target: str) -> bool:
        """Rename ``source`` to ``target`` unless ``target`` exists. Return whether it was renamed."""
        if self.exists(target):
            return False
        self.make_folder(posixpath.dirname(target))
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
        return True

    def remove(self, path: str) -> None:
        """Delete a folder recursively. Callers must pass only paths that they created in the current run."""
        self._hadoop.delete(self._path(path), True)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent`` and delete anything left there on exit."""
        path = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self.remove(path)


def publish_if_absent(spark: SparkSession, target: str, write: Writer) -> bool:
    """Publish ``target`` atomically unless it already exists. Return whether it was published."""
    file_system = FileSystem(spark, target)
    target = file_system.qualified(target)
    if file_system.exists(target):
        return False
    with file_system.staging(posixpath.dirname(target)) as staging_path:
        write(staging_path)
        return file_system.move_unless_taken(staging_path, target)


def week_folder(week: int) -> str:
    return f"week_no={week}"


def publish_weeks(
    spark: SparkSession,
    target: str,
    write: Writer,
    week_folder_fn: Callable[[int], str] = week_folder,
) -> None:
    """Stage a write partitioned by week and publish each partition. Existing weeks are not overwritten."""
    file_system = FileSystem(spark, target)
    with file_system.staging(target) as staging_path:
        write(staging_path)
        for week_dir in file_system.names_in(staging_path):
            week = int(week_dir.partition("=")[2])
            file_system.move_unless_taken(
                f"{staging_path}/{week_dir}", f"{target}/{week_folder_fn(week)}"
            )
