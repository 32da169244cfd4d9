"""Versioned job state: a set of Spark-written tables that are committed atomically.

Every write goes to a new folder. A small commit file then lists the current folders and holds the job's
metadata (``notes``), such as the weeks processed. No commit references a failed write, so readers keep
seeing the previous version. Data is never overwritten in place. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.sources.tables import CSV_WRITE_OPTIONS, empty_table
from skytally.storage.folders import FileSystem, publish_if_absent

# The value of a table's partition column, or a tuple of values if it has several.
Partition = int | tuple[int, ...]


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store. Partition columns must be integers.

    ``rebalance`` writes one file per small partition and splits large partitions across tasks. It requires a
    shuffle, so disable it for tables with one row per photon.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    rebalance: bool = True


class Store:
    """The latest committed version of the tables under ``root``. A missing folder is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)
        self._committing = False
        # Maps the output path of each write by this instance to its partition paths.
        self._made: dict[str, set[str]] = {}
        self.version = 0
        self.reload()

    def reload(self) -> None:
        """Load the latest version. Versions are contiguous, so an exponential search avoids listing them."""
        step = 1
        while step:
            if self._files.exists(self._commit_file(self.version + step)):
                self.version, step = self.version + step, 2 * step
            else:
                step //= 2
        manifest = (
            json.loads(self._files.read_text(self._commit_file(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._previous = self._folders

    def partitions(self, table: Table) -> set[Partition]:
        """Return the non-empty partitions of a table."""
        return {
            _parse_partition(folder) for folder in self._folders.get(table.name, [])
        }

    def paths(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """Return the current data paths of a table, optionally limited to ``partitions``."""
        return [
            f"{self.root}/{table.name}/{folder}"
            for folder in self._folders_of(table, partitions)
        ]

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to ``partitions``. Other partitions are pruned before file listing."""
        return self._load(table, self._folders_of(table, partitions))

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[None]:
        """Atomically commit the writes made in the block, and the ``notes`` metadata, as a new version."""
        previous_folders = self._folders
        self._folders, self._committing = dict(previous_folders), True
        try:
            yield
            self._publish({**self.notes, **notes})
            self._previous = previous_folders
        except BaseException:
            self._folders = previous_folders
            raise
        finally:
            self._committing = False

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them, read back from storage."""
        new_folders = self._write(table, df)
        self._folders[table.name] = self._folders_of(table) + new_folders
        return self._load(table, new_folders)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Replace the contents of a table, or only the given ``partitions``, with ``df``."""
        retained_folders = set(self._folders_of(table)) - set(
            self._folders_of(table, partitions)
        )
        self._folders[table.name] = sorted(retained_folders) + self._write(table, df)

    def compact(self, table: Table, max_folders: int) -> None:
        """Compact the partitions that appends have fragmented across more than ``max_folders`` folders."""
        folder_counts = Counter(
            _parse_partition(folder) for folder in self._folders_of(table)
        )
        if fragmented := {
            partition for partition, n in folder_counts.items() if n > max_folders
        }:
            self.replace(table, self.read(table, fragmented), fragmented)

    def expire(self, keep_previous: bool = True) -> None:
        """Delete the folders written by this instance that the current version no longer references.

        With ``keep_previous``, the previous version is also retained for in-flight readers. Data written by other
        runs is never deleted; use ``superseded`` to list it.
        """
        live_paths = self._paths_in(self._folders) | self._paths_in(
            self._previous if keep_previous else {}
        )
        for write_path, partition_paths in list(self._made.items()):
            for path in (
                partition_paths - live_paths
                if partition_paths & live_paths
                else [write_path]
            ):
                self._files.remove(path)
            partition_paths &= live_paths
            if not partition_paths:
                del self._made[write_path]

    def superseded(self) -> list[str]:
        """List the output paths of earlier or failed writes that hold no data referenced by the current version."""
        orphaned_paths = []
        for name, folders in self._folders.items():
            live_dirs = {folder.partition("/")[0] for folder in folders}
            base = f"{self.root}/{name}"
            orphaned_paths += [
                f"{base}/{subdir}"
                for subdir in self._files.names_in(base)
                if subdir not in live_dirs
            ]
        return orphaned_paths

    def _paths_in(self, snapshot: dict[str, list[str]]) -> set[str]:
        return {
            f"{self.root}/{name}/{folder}"
            for name, folders in snapshot.items()
            for folder in folders
        }

    def _folders_of(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        folders = self._folders.get(table.name, [])
        return [
            folder
            for folder in folders
            if partitions is None or _parse_partition(folder) in partitions
        ]

    def _load(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table.schema)
        base = f"{self.root}/{table.name}"
        paths = [f"{base}/{folder}" for folder in folders]
        df = self.spark.read.load(
            paths, table.format, table.schema, basePath=base, mode="FAILFAST"
        )
        return df.selectExpr(_column_names(table))

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        if not self._committing:
            raise RuntimeError(
                "a store can only be written inside `with store.commit():`"
            )
        base = f"{self.root}/{table.name}"
        folders = [f"version={self.version + 1:08d}-{uuid.uuid4().hex[:8]}"]
        df = df.selectExpr(_column_names(table))
        if table.partition_by and table.rebalance:
            df = df.hint("rebalance", *table.partition_by)
        options = CSV_WRITE_OPTIONS if table.format == "csv" else {}
        write_path = f"{base}/{folders[0]}"
        df.write.partitionBy(*table.partition_by).save(
            write_path, table.format, **options
        )
        for _ in table.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._files.names_in(f"{base}/{folder}")
            ]
        self._made[write_path] = {f"{base}/{folder}" for folder in folders}
        return folders

    def _publish(self, notes: dict[str, Any]) -> None:
        manifest_json = json.dumps({"notes": notes, "folders": self._folders}, indent=1)
        commit_path = self._commit_file(self.version + 1)
        if not publish_if_absent(
            self.spark,
            commit_path,
            lambda path: self._files.write_text(path, manifest_json),
        ):
            raise RuntimeError(f"another writer has changed the store at {self.root}")
        self.version, self.notes = self.version + 1, notes

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"


def _column_names(table: Table) -> list[str]:
    return StructType.fromDDL(table.schema).names


def _parse_partition(folder: str) -> Partition:
    values = tuple(int(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return values[0] if len(values) == 1 else values
