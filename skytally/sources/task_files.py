"""File access from Python tasks, for operations that Spark's readers and writers do not support."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from skytally.storage.folders import FileSystem


def open_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and a path within it."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", location))


def list_files(location: str) -> list[fs.FileInfo]:
    """List a single file, or all non-hidden files under a folder. Unlike Spark's readers, this includes empty files."""
    file_system, path = open_file_system(location)
    if (root_info := file_system.get_file_info(path)).is_file:
        return [root_info]
    entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    return [
        info
        for info in entries
        if info.is_file and not re.search("/[._]", info.path[len(path.rstrip("/")) :])
    ]


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to the file ``name`` under ``folder``. Existing files are not overwritten."""
    file_system = FileSystem(files.sparkSession, folder)
    file_system.make_folder(folder)
    location = file_system.qualified(folder)
    file_names = files.select("name", "content").mapInArrow(
        lambda batches: _write_file_batches(batches, location), "name string"
    )
    file_names.write.format("noop").mode("append").save()


def _write_file_batches(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = open_file_system(location)
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"]):
            if not file_system.get_file_info(f"{folder}/{name}").is_file:
                # Write to a temporary file so that a failed task cannot leave a truncated file at the final path.
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.create_dir(posixpath.dirname(f"{folder}/{name}"))
                file_system.move(temp_path, f"{folder}/{name}")
        yield batch.select(["name"])
