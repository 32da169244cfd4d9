"""Store token ids as length-delimited binary records, with an offset index for random access.

A dataset is a directory with the following layout. All numbers are little-endian.

* ``<name>.records`` contains one record per document: the payload length (8 bytes), the masked checksum of that
  length (4), the payload, and its masked checksum (4). A payload is the ``doc_id`` (8), its non-null flag (1),
  the bytes per token id (1), and the token ids. Checksums are CRC-32, masked so that they remain effective on data
  with embedded checksums.
* ``<name>.index`` contains each record's offset, length and token count (8 bytes each).
* ``manifest`` is a Parquet table listing the files. It is written last, so a dataset without it is incomplete.
"""

from __future__ import annotations

import itertools
import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    cut,
    map_batches,
    find_run_starts,
)
from skytally.llm.frames import get_shuffle_partitions
from skytally.llm.tokenizing import TextEncoder
from skytally.sources.task_files import open_file_system
from skytally.storage.folders import FileSystem

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
PAYLOAD_HEADER_FORMAT = "<q?B"
INDEX_ENTRY_DTYPE = np.dtype(
    [("offset", "<i8"), ("length", "<i8"), ("n_tokens", "<i8")]
)
MASK_DELTA = 0xA282EAD8
TARGET_FILE_BYTES = 256 << 20

# A serialized record and its token count.
Record = tuple[bytes, int]


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation, or an index does not match the manifest."""


def write_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the records to a new directory in ``doc_id`` order.

    A null or empty text yields only the EOS token. Every row produces a record: null ids sort first, and duplicate
    ids are ordered by text hash. Files roll over once they reach ``file_bytes`` and are renamed to their final
    names only when complete. Task retries are idempotent: they write the same bytes under the same names.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, output_dir)
    if fs.names_in(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    fs.make_folder(output_dir)
    location = fs.qualified(output_dir)
    tokenizer_json_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _encode_records(batches, tokenizer_json_bc.value, eos_id)
        for file_no, first_record in enumerate(records):
            name = f"part-{TaskContext.get().partitionId():07d}-{file_no:06d}"
            index = _write_file(
                location, name, itertools.chain([first_record], records), file_bytes
            )
            yield pa.record_batch(
                {
                    "name": [name],
                    "n_records": [len(index)],
                    "n_tokens": [index["n_tokens"].sum()],
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    manifest = map_batches(
        sorted_texts, write_partition, "name string, n_records bigint, n_tokens bigint"
    )
    preceding_files = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {
        f"first_{unit}": F.zeroifnull(F.sum(f"n_{unit}s").over(preceding_files))
        for unit in ("record", "token")
    }
    manifest.withColumns(offset_cols).write.parquet(f"{output_dir}/manifest")


def read_index(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return each ``record_no`` with its file ``name``, byte ``offset`` and ``length``, and token offset ``start``."""
    location = FileSystem(spark, dataset_dir).qualified(dataset_dir)

    def read_index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_file_system(location)
        for file_info in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with fs.open_input_stream(
                f"{base_path}/{file_info['name']}.index"
            ) as stream:
                index = np.frombuffer(stream.read(), INDEX_ENTRY_DTYPE)
            if (len(index), index["n_tokens"].sum()) != (
                file_info["n_records"],
                file_info["n_tokens"],
            ):
                raise CorruptRecordError(
                    f"the index of {file_info['name']} does not match the manifest"
                )
            columns = {
                "record_no": file_info["first_record"] + np.arange(len(index)),
                "start": file_info["first_token"]
                + lengths_to_offsets(index["n_tokens"])[:-1],
                "name": pa.repeat(file_info["name"], len(index)),
            }
            yield pa.record_batch(
                {**columns, "offset": index["offset"], "length": index["length"]}
            )

    manifest = spark.read.parquet(f"{dataset_dir}/manifest")
    schema = "record_no bigint, start bigint, name string, offset bigint, length bigint"
    return manifest.repartition(get_shuffle_partitions(manifest), "name").mapInArrow(
        read_index_files, schema
    )


def read_records(
    spark: SparkSession,
    dataset_dir: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's ``record_no``, ``start``, ``doc_id`` and ``ids``, in write order or shuffled by seed.

    Only the index is sorted; each task then fetches its records by offset and raises ``CorruptRecordError`` if one
    is corrupt. With ``packed``, ``ids`` is a binary column of unsigned 32-bit integers instead of an array.
    """
    location = FileSystem(spark, dataset_dir).qualified(dataset_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_starts = find_run_starts(
                lengths_to_offsets(batch["length"].to_numpy())[:-1] // BATCH_BYTES
            )
            for start, end in itertools.pairwise([*chunk_starts, len(batch)]):
                entries = batch[start:end]
                doc_ids, token_ids = zip(*map(unframe, _read_frames(location, entries)))
                offsets = lengths_to_offsets([len(ids) for ids in token_ids]).astype(
                    np.int32
                )
                flat_ids = np.concatenate(token_ids, dtype="<u4")
                ids_col = (
                    cut(flat_ids, 4 * offsets)
                    if packed
                    else pa.ListArray.from_arrays(offsets, flat_ids.view("<i4"))
                )
                positions = entries.select(["record_no", "start"])
                yield positions.append_column(
                    "doc_id", pa.array(doc_ids, pa.int64())
                ).append_column("ids", ids_col)

    sort_key = (
        F.col("record_no")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "record_no")
    )
    index = (
        read_index(spark, dataset_dir)
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key)
    )
    ids_type = "binary" if packed else "array<int>"
    return index.mapInArrow(
        read_partition, f"record_no bigint, start bigint, doc_id bigint, ids {ids_type}"
    )


def masked_checksum(data: bytes | memoryview) -> bytes:
    """Return the CRC-32 of ``data``, masked by rotating it right 15 bits and adding ``MASK_DELTA``."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) % 2**32).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document to a record. ``token_ids`` may be unsigned integers of any width."""
    payload = (
        struct.pack(
            PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, token_ids.itemsize
        )
        + token_ids.tobytes()
    )
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unframe(record: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """Validate and deserialize a record produced by ``serialize_record``."""
    header_size = LENGTH_BYTES + CHECKSUM_BYTES
    payload = record[header_size:-CHECKSUM_BYTES]
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    if record[:header_size] != length + masked_checksum(length) or record[
        -CHECKSUM_BYTES:
    ] != masked_checksum(payload):
        raise CorruptRecordError("a record does not match its length or its checksums")
    doc_id, has_doc_id, bytes_per_token = struct.unpack_from(
        PAYLOAD_HEADER_FORMAT, payload
    )
    return doc_id if has_doc_id else None, np.frombuffer(
        payload[struct.calcsize(PAYLOAD_HEADER_FORMAT) :], f"<u{bytes_per_token}"
    )


def _encode_records(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[Record]:
    # Each task has one core, but by default the tokenizers library starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or TextEncoder(tokenizer_json)
        token_lists = encoder(batch["text"])
        offsets = token_lists.offsets.to_numpy()
        token_ids = np.insert(token_lists.values.to_numpy(), offsets[1:], eos_id)
        token_ids = token_ids.astype(
            "<u2" if max(encoder.max_id, eos_id) < 2**16 else "<u4"
        )
        spans = itertools.pairwise((offsets + np.arange(len(offsets))).tolist())
        for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), spans):
            yield serialize_record(doc_id, token_ids[start:end]), end - start


def _write_file(
    location: str, name: str, records: Iterable[Record], file_bytes: int
) -> np.ndarray:
    """Write records until the file reaches ``file_bytes``, then write and return its index."""
    entries, offset = [], 0
    with _open_atomic_write(location, f"{name}.records") as stream:
        for record, n_tokens in records:
            stream.write(record)
            entries.append((offset, len(record), n_tokens))
            offset += len(record)
            if offset >= file_bytes:
                break
    index = np.array(entries, INDEX_ENTRY_DTYPE)
    with _open_atomic_write(location, f"{name}.index") as stream:
        stream.write(index.tobytes())
    return index


@contextmanager
def _open_atomic_write(location: str, name: str) -> Iterator[pa.NativeFile]:
    fs, base_path = open_file_system(location)
    temp_path = f"{base_path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=BATCH_BYTES) as stream:
        yield stream
    fs.move(temp_path, f"{base_path}/{name}")


def _read_frames(location: str, entries: pa.RecordBatch) -> list[memoryview]:
    """Read the serialized records for the index entries, opening each file once and coalescing adjacent reads."""
    fs, base_path = open_file_system(location)
    file_names = entries["name"].dictionary_encode()
    offsets = entries["offset"].to_numpy()
    ends = offsets + entries["length"].to_numpy()
    records_by_row = {}
    for file_idx, name in enumerate(file_names.dictionary.to_pylist()):
        rows = np.flatnonzero(file_names.indices.to_numpy() == file_idx)
        rows = rows[np.argsort(offsets[rows])]
        with fs.open_input_file(f"{base_path}/{name}.records") as file:
            for run in np.split(
                rows, np.flatnonzero(offsets[rows[1:]] != ends[rows[:-1]]) + 1
            ):
                run_start = offsets[run[0]]
                data = memoryview(file.read_at(ends[run[-1]] - run_start, run_start))
                records_by_row.update(
                    (row, data[offsets[row] - run_start : ends[row] - run_start])
                    for row in run.tolist()
                )
    return [records_by_row[row] for row in range(len(entries))]
