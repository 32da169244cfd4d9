"""Vectorized helpers for processing Arrow batches of text inside Spark tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
REMEMBERED_CHUNKS = 600_000

# The increment and the two multipliers of SplitMix64.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

BatchFunction = Callable[[pa.Array], pa.Array]
TaskFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(df: DataFrame, task_fn: TaskFunction, schema: str) -> DataFrame:
    """Apply ``task_fn`` to each partition's Arrow batches and return a DataFrame with the given ``schema``."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _release_memory_after(task_fn(batches)), schema
    )


def apply_batch_udf(
    spark: SparkSession,
    start: Callable[[], BatchFunction],
    column: Column | str,
    result: str,
) -> Column:
    """Apply an Arrow UDF with return type ``result`` to ``column``. ``start`` builds its function once per task."""
    _limit_batch_size(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or start()
            yield batch_fn(batch)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(process_batches(batches))

    return F.arrow_udf(apply, result)(column)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``. This is the inverse of ``get_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``lengths[i]`` values starting at ``starts[i]``, spaced by ``step``."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def split_by_bytes(strings: pa.Array, n_bytes: int = BATCH_BYTES) -> list[pa.Array]:
    """Split ``strings`` into consecutive slices, each exceeding ``n_bytes`` by at most the size of its last string."""
    starts = find_run_starts(get_utf8_buffers(strings)[1][:-1] // n_bytes)
    return [
        strings[start:end] for start, end in itertools.pairwise([*starts, len(strings)])
    ]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_run_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_run_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_run_start]])
            buffered = []
        buffered.append(batch[last_run_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def hash_integers(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with SplitMix64."""
    hashes = values.astype(np.uint64) + np.uint64(int(GOLDEN) * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a text batch. Word ``i`` is ``distinct[ids[i]]`` and belongs to text ``owners[i]``."""

    distinct: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> WordBatch:
        """Build a batch from texts already split into words, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = ids != pc.index(encoded.dictionary, "").as_py()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            ids[is_word],
            text_indices,
            np.searchsorted(text_indices, np.arange(len(word_lists) + 1)),
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value per word occurrence."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def total(self, values: pa.Array) -> np.ndarray:
        """Sum ``values`` over each text's words, given one value per distinct word."""
        return self.per_text(values.to_numpy(zero_copy_only=False)[self.ids])

    def windows(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and combined hash of every n-gram of ``width`` words within a single text."""
        n_windows = max(len(self.ids) - width + 1, 0)
        ngram_hashes = np.zeros(n_windows, np.uint64)
        for offset in range(width):
            ngram_hashes *= GOLDEN
            ngram_hashes += word_hashes[offset : offset + n_windows]
        starts = np.flatnonzero(self.owners[:n_windows] == self.owners[width - 1 :])
        return starts, ngram_hashes[starts]


class ChunkEncoder:
    """Tokenizes texts in chunks, encoding duplicate chunks only once. No token may span a chunk boundary.

    ``encode`` maps distinct byte strings to lists of token ids. The first chunks seen are cached across batches.
    """

    def __init__(self, encode: BatchFunction) -> None:
        self._encode = encode
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(
        self, data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
    ) -> pa.ListArray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        n_cached = len(self._chunks)
        chunks = pa.concat_arrays(
            [self._chunks, cut(data, chunk_offsets)]
        ).dictionary_encode()
        token_ids = self._ids
        if len(chunks.dictionary) > n_cached:
            token_ids = pa.concat_arrays(
                [token_ids, self._encode(chunks.dictionary[n_cached:])]
            )
        self._chunks, self._ids = (
            chunks.dictionary[:REMEMBERED_CHUNKS],
            token_ids[:REMEMBERED_CHUNKS],
        )
        chunk_tokens = token_ids.take(chunks.indices[n_cached:])
        return pa.ListArray.from_arrays(
            chunk_tokens.offsets.take(np.searchsorted(chunk_offsets, text_offsets)),
            chunk_tokens.values,
        )


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as intermediate arrays are many times larger than a batch."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _release_memory_after(results: Iterator) -> Iterator:
    """Yield ``results``, then release unused memory from the Arrow pool.

    Python workers are reused across tasks and would otherwise retain that memory while later stages sort and join.
    """
    yield from results
    pa.default_memory_pool().release_unused()
