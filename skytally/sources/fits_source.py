"""The ``fits_events`` data source, which splits large event files so they can be read in parallel.

    spark.dataSource.register(FitsEventsSource)
    spark.read.format("fits_events").option("onError", "skip").load(folder)

Binary table rows are fixed-width, so each task can seek directly to its split. Planning needs only file sizes.
Options: ``onError`` is ``skip`` (the default) or ``fail``; ``splitBytes`` is the target number of bytes per task;
``markFiles`` adds a marker row with only ``path`` and ``n_bytes`` for every readable file, even one with no events.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from skytally.sources.event_files import null_event_columns
from skytally.sources.fits import NO_EVENTS, InvalidEventFileError, find_event_table
from skytally.sources.tables import MEASURES_SCHEMA
from skytally.sources.task_files import list_files, open_file_system
from skytally.storage.folders import FileSystem

DEFAULT_SPLIT_BYTES = 128 * 2**20

# Estimated cost of opening a file, in bytes read. Prevents packing thousands of tiny files into one task.
OPEN_COST_BYTES = 2**20


@dataclass
class FitsInputPartition(InputPartition):
    """The (path, first byte, end byte) ranges that one task reads."""

    ranges: list[tuple[str, int, int]] = field(default_factory=list)
    cost: int = 0


class FitsEventsReader(DataSourceReader):
    """Assigns file byte ranges to input partitions and decodes the rows that start in each range."""

    def __init__(self, columns: list[str], options: Mapping[str, str]) -> None:
        self.columns = columns
        self.location = options["path"]
        self.split_bytes = int(options.get("splitBytes", DEFAULT_SPLIT_BYTES))
        self.on_error = options.get("onError", "skip")
        self.mark_files = _should_mark_files(options)
        if self.on_error not in ("skip", "fail"):
            raise ValueError(f"onError must be 'skip' or 'fail', not {self.on_error!r}")
        if self.split_bytes <= 0:
            raise ValueError(f"splitBytes must be positive, not {self.split_bytes}")

    def partitions(self) -> list[FitsInputPartition]:
        input_partitions = [FitsInputPartition()]
        for info in list_files(self.location):
            for first_byte in range(0, max(info.size, 1), self.split_bytes):
                end_byte = min(first_byte + self.split_bytes, info.size)
                if input_partitions[-1].cost >= self.split_bytes:
                    input_partitions.append(FitsInputPartition())
                input_partitions[-1].ranges.append((info.path, first_byte, end_byte))
                input_partitions[-1].cost += end_byte - first_byte + OPEN_COST_BYTES
        return input_partitions

    def read(self, partition: FitsInputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = open_file_system(self.location)
        for path, first_byte, end_byte in partition.ranges:
            with file_system.open_input_file(path) as file:
                try:
                    table = find_event_table(file)
                except InvalidEventFileError as error:
                    if self.on_error == "fail" and error.status != NO_EVENTS:
                        raise ValueError(f"{path}: {error.status}") from error
                    logging.getLogger(__name__).warning(
                        "skipping %s: %s", path, error.status
                    )
                    continue
                if self.mark_files and first_byte == 0:
                    yield self._rows(path, file.size(), null_event_columns())
                for events in table.batches(
                    file, table.rows_starting_in(first_byte, end_byte)
                ):
                    yield self._rows(path, None, events)

    def _rows(self, path: str, n_bytes: int | None, events: dict) -> pa.RecordBatch:
        metadata = {"path": pa.scalar(path), "n_bytes": pa.scalar(n_bytes, pa.int64())}
        metadata_columns = {
            name: pa.repeat(value, len(events["row_no"]))
            for name, value in metadata.items()
        }
        return pa.record_batch({**metadata_columns, **events}).select(self.columns)


class FitsEventsSource(DataSource):
    """Data source with one row per event. A user-specified schema selects a subset of the columns."""

    @classmethod
    def name(cls) -> str:
        return "fits_events"

    def schema(self) -> str:
        return (
            f"path string, row_no bigint, {MEASURES_SCHEMA}"
            + ", n_bytes bigint" * _should_mark_files(self.options)
        )

    def reader(self, schema: StructType) -> FitsEventsReader:
        return FitsEventsReader(schema.names, self.options)


def read_fits_events(
    spark: SparkSession,
    path: str,
    on_error: str = "skip",
    split_bytes: int = DEFAULT_SPLIT_BYTES,
    mark_files: bool = False,
) -> DataFrame:
    """Read events from a FITS file or recursively from a folder, with each event's file path and row number."""
    spark.dataSource.register(FitsEventsSource)
    reader = spark.read.format(FitsEventsSource.name()).options(
        onError=on_error, splitBytes=split_bytes
    )
    return reader.load(FileSystem(spark, path).qualified(path), markFiles=mark_files)


def _should_mark_files(options: Mapping[str, str]) -> bool:
    return options.get("markFiles", "false").lower() == "true"
