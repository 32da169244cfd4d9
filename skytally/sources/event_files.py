"""Load deliveries of binary event files from a table or folder and decode them into rows."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from fnmatch import fnmatchcase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skytally.sources.fits import (
    OK,
    ROWS_PER_BATCH,
    InvalidEventFileError,
    find_event_table,
)
from skytally.sources.tables import (
    MEASURE_COLUMNS,
    MEASURES_SCHEMA,
    empty_table,
    read_table,
)
from skytally.sources.task_files import list_files, open_file_system, write_files
from skytally.storage.folders import FileSystem

LOG_COLUMNS = ("delivery_id", "week_no", "file_name", "received_at")
LOG_SCHEMA = "delivery_id bigint, week_no int, file_name string, received_at timestamp"
DECODED_SCHEMA = (
    f"delivery_id bigint, week_no int, status string, row_no bigint, {MEASURES_SCHEMA}"
)
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_PATTERN = "*.fits"
WEEK_IN_FILE_NAME = r"_w(-?[0-9]{1,10})[_.]"

# Status of a file whose name contains no valid week number.
MISNAMED = "misnamed"

# Larger files are read in splits of this size, one task per split.
DEFAULT_PIECE_BYTES = 128 * 2**20

# Spark bin-packs small files into tasks by size, so each task would write a tiny file to each of its week partitions.
SMALL_FILE_BYTES = 4 * 2**20


class Deliveries(NamedTuple):
    """Delivered event files. Metadata is separate so jobs can select deliveries without shuffling file contents."""

    log: DataFrame
    """``delivery_id``, ``week_no``, ``file_name``, ``received_at``"""

    contents: DataFrame
    """``delivery_id``, ``week_no``, and either ``file_bytes`` or the path and byte range of a large file's ``piece``.
    Deliveries with no content may be absent."""

    is_scattered: bool = False
    """Whether tasks read small files from many weeks, so events should be repartitioned before writing."""

    @classmethod
    def from_table(cls, event_files: DataFrame) -> Deliveries:
        """Build deliveries from an archive table that stores file contents inline."""
        return cls(
            event_files.select(*LOG_COLUMNS),
            event_files.select("delivery_id", "week_no", "file_bytes"),
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        pattern: str = FILE_PATTERN,
        piece_bytes: int = DEFAULT_PIECE_BYTES,
    ) -> Deliveries:
        """Downloaded files. A name like ``photons_w865_v1.fits`` gives the week, and the file's time the rest.

        Empty files are logged too, and so are those whose names give no week, with a null one.
        """
        files = _load_downloads(spark.read, folder, pattern)
        log = files.select(*LOG_COLUMNS).unionByName(
            _list_empty_files(spark, folder, pattern)
        )
        return cls(log, *_split_file_contents(files, piece_bytes))

    def write_to(self, folder: str) -> None:
        """Write archived deliveries to ``w<week_no>/<delivery_id>_w<week_no>.fits``. Null content gives an empty file."""
        name = F.format_string("w%2$d/%1$d_w%2$d.fits", "delivery_id", "week_no").alias(
            "name"
        )
        write_files(
            self.contents.select(
                name, F.coalesce("file_bytes", F.lit(b"")).alias("content")
            ),
            folder,
        )

    def restored_to(self, folder: str) -> Deliveries:
        """Write the files with ``write_to`` and return the same deliveries backed by those files."""
        self.write_to(folder)
        archived_id = F.substring_index("file_name", "_", 1).cast("long")
        files = _load_downloads(
            self.contents.sparkSession.read, folder, FILE_PATTERN
        ).withColumn("delivery_id", archived_id)
        return Deliveries(self.log, *_split_file_contents(files, DEFAULT_PIECE_BYTES))

    def contents_of(self, weeks: Collection[int]) -> DataFrame:
        """Return the contents for the given weeks. Files or row groups of other weeks are pruned."""
        return self.contents.filter(F.col("week_no").isin(list(weeks)))


def read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries.from_table(read_table(spark, data_dir, "event_files"))


def stream_downloads(
    reader: DataStreamReader, folder: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Stream files from a landing folder with the ``event_files`` schema. Files are not split."""
    return _load_downloads(reader, folder, pattern).select(
        *LOG_COLUMNS, F.col("content").alias("file_bytes")
    )


def extract_week(file_name: Column) -> Column:
    """Extract the mission week from a file name, or null if it has none."""
    return F.regexp_extract(file_name, WEEK_IN_FILE_NAME, 1).try_cast("int")


def null_event_columns() -> dict[str, pa.Array]:
    """Return all-null event columns for a file's marker row."""
    return {
        "row_no": pa.nulls(1, pa.int64()),
        **dict.fromkeys(MEASURE_COLUMNS, pa.nulls(1, pa.float64())),
    }


def decode(contents: DataFrame) -> DataFrame:
    """Decode event files without a shuffle. Invalid files do not fail the job.

    Each file yields one marker row with its ``status`` and a null ``row_no``, plus one row per event with a null status.
    """
    return contents.mapInArrow(_decode_files, DECODED_SCHEMA)


def _load_downloads(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    files = reader.load(
        folder,
        "binaryFile",
        BINARY_FILE_SCHEMA,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    return files.withColumns(
        {
            "delivery_id": F.xxhash64("path", "modificationTime"),
            # Spark applies filters on file metadata during listing, before opening any files.
            "week_no": extract_week(F.col("_metadata.file_name")),
            "file_name": F.substring_index("path", "/", -1),
            "received_at": F.col("modificationTime"),
        }
    )


def _list_empty_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return log rows for zero-byte files, which Spark's reader skips."""
    file_infos = list_files(FileSystem(spark, folder).qualified(folder))
    empty_files = [
        info
        for info in file_infos
        if not info.size and fnmatchcase(info.base_name, pattern)
    ]
    if not empty_files:
        return empty_table(spark, LOG_SCHEMA)
    rows = [
        {"path": info.path, "file_name": info.base_name, "received_at": info.mtime}
        for info in empty_files
    ]
    derived_columns = {
        "delivery_id": F.xxhash64("path", "received_at"),
        "week_no": extract_week(F.col("file_name")),
    }
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .withColumns(derived_columns)
        .select(*LOG_COLUMNS)
    )


def _split_file_contents(files: DataFrame, piece_bytes: int) -> tuple[DataFrame, bool]:
    """Return ``(contents, is_scattered)``. Large files are split into byte ranges; the rest are not shuffled."""
    size = F.col("_metadata.file_size")
    contents = files.filter(size <= piece_bytes).select(
        "delivery_id", "week_no", F.col("content").alias("file_bytes")
    )
    n_splits = F.sum(
        F.when(F.col("length") > piece_bytes, F.ceil(F.col("length") / piece_bytes))
    )
    n_splits, mean_size = files.agg(n_splits, F.zeroifnull(F.avg("length"))).first()
    if n_splits:
        offsets = F.explode(
            F.sequence(
                F.lit(0).cast("long"),
                F.col("length") - 1,
                F.lit(piece_bytes).cast("long"),
            )
        )
        split = F.struct(
            "path", "first_byte", (F.col("first_byte") + piece_bytes).alias("end_byte")
        ).alias("piece")
        large_files = files.filter(size > piece_bytes).withColumn("first_byte", offsets)
        splits = large_files.select("delivery_id", "week_no", split).repartitionByRange(
            n_splits, "piece"
        )
        contents = contents.unionByName(splits, allowMissingColumns=True)
    return contents, mean_size < SMALL_FILE_BYTES


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode files, buffering small outputs into full batches to reduce Spark's per-batch overhead."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        for i in range(len(batch)):
            for decoded_batch in _decode_content(
                {name: batch[name][i] for name in batch.column_names}
            ):
                buffer.append(decoded_batch)
                n_buffered_rows += len(decoded_batch)
                if n_buffered_rows >= ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, n_buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_content(content: dict[str, pa.Scalar]) -> Iterator[pa.RecordBatch]:
    def build_batch(status: str | None, events: dict) -> pa.RecordBatch:
        metadata = (
            content["delivery_id"],
            content["week_no"],
            pa.scalar(status, pa.string()),
        )
        metadata_columns = [
            pa.repeat(value, len(events["row_no"])) for value in metadata
        ]
        return pa.record_batch(
            {
                **dict(zip(("delivery_id", "week_no", "status"), metadata_columns)),
                **events,
            }
        )

    file, first_byte, end_byte = _open_content(content)
    with file:
        try:
            table, status = (
                (find_event_table(file), OK)
                if content["week_no"].is_valid
                else (None, MISNAMED)
            )
        except InvalidEventFileError as error:
            table, status = None, error.status
        if first_byte == 0:
            yield build_batch(status, null_event_columns())
        if table is not None:
            for events in table.batches(
                file, table.rows_starting_in(first_byte, end_byte)
            ):
                yield build_batch(None, events)


def _open_content(content: dict[str, pa.Scalar]) -> tuple[pa.NativeFile, int, int]:
    """Open the file for a contents row and return it with the byte range that the row covers."""
    if "piece" in content and (split := content["piece"].as_py()):
        file_system, path = open_file_system(split["path"])
        return file_system.open_input_file(path), split["first_byte"], split["end_byte"]
    data = (
        content["file_bytes"].as_buffer()
        if content["file_bytes"].is_valid
        else pa.py_buffer(b"")
    )
    return pa.BufferReader(data), 0, data.size
