"""Pack many narrow rows into one Spark row, so they are stored and shuffled as bytes rather than value by value."""

from __future__ import annotations

import gc
from collections import deque
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    TaskFunction,
    lengths_to_offsets,
    cut,
    map_batches,
    find_run_starts,
)

PACK_SIZE = "n_packed_rows"
PARCEL_SCHEMA = "task int, lines binary"
ROWS_PER_SCAN = 250_000
READ_AHEAD_BYTES = 48 << 20


def pack_batches(df: DataFrame, func: TaskFunction, schema: pa.Schema) -> DataFrame:
    """Serialize each batch produced by ``func`` into one row, with a binary column for each field of ``schema``.

    Lists must contain fewer than 65,536 values, all 32-bit, and no nulls.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in func(batches):
            columns = {
                field.name: [_serialize_column(batch[field.name].cast(field.type))]
                for field in schema
            }
            yield pa.record_batch({PACK_SIZE: [len(batch)], **columns})

    return map_batches(
        df,
        pack_partition,
        ", ".join(
            [f"{PACK_SIZE} bigint", *(f"{name} binary" for name in schema.names)]
        ),
    )


def coalesce_packs(packs: DataFrame) -> DataFrame:
    """Coalesce materialized packs to about ``ROWS_PER_SCAN`` packed rows per partition.

    The partition count is rounded up to a multiple of the core count to balance the load. Spark splits files by the
    size of all columns, so a task that reads only a few would otherwise cost more to launch than to run.
    """
    n_rows = packs.agg(F.sum(PACK_SIZE)).first()[0] or 0
    n_cores = packs.sparkSession.sparkContext.defaultParallelism
    return packs.coalesce((n_rows // (ROWS_PER_SCAN * n_cores) + 1) * n_cores)


def map_packs(
    packs: DataFrame, columns: pa.Schema, func: TaskFunction, schema: str
) -> DataFrame:
    """Unpack the given ``columns`` from the output of ``pack_batches`` and apply ``func`` as in ``map_batches``."""

    def unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = batch[PACK_SIZE].to_pylist()
        chunks = (
            [
                _deserialize_column(*pack, field)
                for pack in zip(batch[field.name], sizes)
            ]
            for field in columns
        )
        return pa.record_batch(list(map(pa.concat_arrays, chunks)), columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_gc_once()
        return func(map(unpack_batch, prefetch_batches(batches)))

    return map_batches(
        packs.select(PACK_SIZE, *columns.names), process_partition, schema
    )


def prefetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer batches, yielding them only when the input is exhausted or the buffer exceeds ``READ_AHEAD_BYTES``.

    A task's input and output share one connection. Emitting large results per batch would saturate it both ways.
    """
    buffer, n_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        while n_bytes > READ_AHEAD_BYTES:
            n_bytes -= buffer[0].nbytes
            yield buffer.popleft()
    while buffer:
        yield buffer.popleft()


def n_values(lists: str) -> Column:
    """Return the total number of values across all lists in a packed list column."""
    return F.shiftright(F.length(lists) - 2 * F.col(PACK_SIZE), 2)


def build_shuffle_blocks(
    lines: pa.RecordBatch, row_indices: np.ndarray, keys: np.ndarray, n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Partition ``lines`` by key into one serialized block per target ``task``, appending the ``key`` to each line."""
    partition_ids = (keys % n_partitions).astype(np.min_scalar_type(n_partitions))
    order = np.argsort(partition_ids, kind="stable")
    keyed_lines = lines.take(row_indices[order]).append_column(
        "key", pa.array(keys[order])
    )
    partition_ids = partition_ids[order]
    if len(starts := find_run_starts(partition_ids)):
        blocks = [
            keyed_lines[start:end].serialize()
            for start, end in pairwise([*starts, len(keyed_lines)])
        ]
        payloads = cut(
            np.frombuffer(b"".join(blocks), np.uint8),
            lengths_to_offsets(list(map(len, blocks))),
        )
        yield pa.record_batch(
            {"task": partition_ids[starts].astype(np.int32), "lines": payloads}
        )


def map_shuffle_blocks(
    blocks: DataFrame,
    n_partitions: int,
    columns: pa.Schema,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Shuffle ``build_shuffle_blocks`` output and map each partition's lines to one batch of ``schema`` with ``func``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_gc_once()
        chunks = (
            pa.ipc.read_record_batch(block.as_buffer(), columns)
            for batch in batches
            for block in batch["lines"]
        )
        if (first := next(chunks, None)) is not None:
            yield func(pa.concat_batches([first, *chunks]))

    return map_batches(
        blocks.repartitionById(n_partitions, "task"), process_partition, schema
    )


@cache
def _freeze_gc_once() -> None:
    """Freeze loaded objects once per worker, so the garbage collection after each short task skips them."""
    gc.collect()
    gc.freeze()


def _serialize_column(column: pa.Array) -> bytes:
    if pa.types.is_list(column.type):
        return (
            column.value_lengths().cast(pa.uint16()).to_numpy().tobytes()
            + column.flatten().to_numpy().tobytes()
        )
    return pa.record_batch([column], ["column"]).serialize().to_pybytes()


def _deserialize_column(
    value: pa.BinaryScalar, n_rows: int, field: pa.Field
) -> pa.Array:
    data = value.as_buffer()
    if pa.types.is_list(field.type):
        offsets = lengths_to_offsets(np.frombuffer(data, np.uint16, n_rows)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(data, np.int32, offset=2 * n_rows).copy()
        )
    return pa.ipc.read_record_batch(data, pa.schema([field]))[0]
