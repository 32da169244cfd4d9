"""Self-join lines on their passage (character n-gram) keys to build candidate buckets of similar lines.

Each line has dozens of join keys and its sketch is replicated for each one, so lines are shuffled as Arrow batches
rather than rows. Keys are spread over several columns and processed in passes, so only one pass's shuffle data is on
disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    TaskFunction,
    lengths_to_offsets,
    cut,
    ranges,
    find_run_starts,
    get_utf8_buffers,
)
from skytally.llm.edit_distance import may_be_within
from skytally.llm.frames import Materializer
from skytally.llm.linking import batch_pairs, in_waves, merge_components
from skytally.llm.packs import (
    PACK_SIZE,
    PARCEL_SCHEMA,
    map_packs,
    map_shuffle_blocks,
    n_values,
    pack_batches,
    build_shuffle_blocks,
)
from skytally.llm.passages import (
    SKETCH_BITS,
    max_edit_distance,
    max_similar_length,
    max_sketch_distances,
)

KEY_COLUMNS = tuple(f"passages_{i}" for i in range(20))
KEYS_PER_TASK = 200_000

# Sketches discriminate poorly between short lines, so those lines also store their characters in ``short_text``.
SHORT_LINE_CHARS = 128

_FEW_PARTNERS = 16
_ROWS_AT_ONCE = 64
_COLUMNS_AT_ONCE = 1024
_PAIRS_AT_ONCE = 100_000
# Number of pairs whose full sketches fit in one core's cache.
_CACHED_PAIRS = 4096
# Lines within this Hamming distance are almost always similar, so prefiltering them for every shared key is wasted work.
_UNSCREENED_DISTANCE = 110
_SKETCH = pa.binary(SKETCH_BITS // 8)
_LINE = {
    "node": pa.int64(),
    "n_chars": pa.int32(),
    "wide_sketch": _SKETCH,
    "short_text": pa.binary(),
}
_KEYED_LINE = pa.schema({**_LINE, "key": pa.int32()})

PASSAGE_COLUMNS = {**_LINE, **dict.fromkeys(KEY_COLUMNS, pa.list_(pa.int32()))}
MEMBER_SCHEMA = "bucket bigint, node bigint"


def truncate_keys(keys: pa.ListArray) -> pa.ListArray:
    """Truncate each line's keys to 32 bits. Collisions only produce extra candidates."""
    return pa.ListArray.from_arrays(
        keys.offsets, (keys.flatten().to_numpy() // len(KEY_COLUMNS)).astype(np.int32)
    )


def build_key_columns(keys: pa.ListArray) -> dict[str, pa.ListArray]:
    """Distribute each line's keys across ``KEY_COLUMNS``, truncated with ``truncate_keys``."""
    column_indices = keys.flatten().to_numpy() % len(KEY_COLUMNS)
    n_lines = len(keys)
    cell_indices = column_indices * n_lines + pc.list_parent_indices(keys).to_numpy()
    offsets = lengths_to_offsets(
        np.bincount(cell_indices, minlength=len(KEY_COLUMNS) * n_lines)
    ).astype(np.int32)
    order = np.argsort(column_indices.astype(np.uint8), kind="stable")
    key_lists = pa.ListArray.from_arrays(
        offsets, truncate_keys(keys).flatten().take(order)
    )
    return {
        name: key_lists.slice(i * n_lines, n_lines)
        for i, name in enumerate(KEY_COLUMNS)
    }


def build_sketch_column(sketches: np.ndarray) -> pa.Array:
    """Build the ``wide_sketch`` column from a byte matrix with one row per line."""
    return cut(sketches.ravel(), np.arange(len(sketches) + 1) * sketches.shape[1])


def unpack_wide_sketches(lines: pa.RecordBatch) -> np.ndarray:
    """Unpack ``wide_sketch`` into a matrix with one row per 64-bit word and one column per line."""
    return (
        get_utf8_buffers(lines["wide_sketch"])[0]
        .copy()
        .view(np.uint64)
        .reshape(-1, SKETCH_BITS // 64)
        .T.copy()
    )


def compute_hamming_distances(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Hamming distances between the sketches at line indices ``left`` and ``right``.

    ``words`` is the output of ``unpack_wide_sketches``.
    """
    if np.broadcast(left, right).size <= _CACHED_PAIRS:
        right = right.reshape((1,) * (left.ndim - right.ndim) + right.shape)
        return np.bitwise_count(
            words.take(left, axis=1) ^ words.take(right, axis=1)
        ).sum(axis=0, dtype=np.uint16)
    return sum(
        (np.bitwise_count(word.take(left) ^ word.take(right)) for word in words),
        np.uint16(0),
    )


def find_passage_bucket_members(
    lines: DataFrame,
    hot_keys: np.ndarray,
    threshold: float,
    keys_per_pass: int,
    materialize: Materializer,
) -> DataFrame:
    """Return distinct ``(bucket, node)`` rows. Similar lines with close sketches and a common key share a bucket.

    ``lines`` must have the ``PASSAGE_COLUMNS`` and is packed with ``pack_batches`` unless already packed. ``hot_keys``
    have too many lines for a single task, so each becomes its own unfiltered bucket for the tiled comparison.
    """
    packed_df = (
        lines
        if PACK_SIZE in lines.columns
        else materialize(pack_batches(lines, iter, pa.schema(PASSAGE_COLUMNS)))
    )
    n_keys = packed_df.agg(F.sum(sum(map(n_values, KEY_COLUMNS)))).first()[0] or 0
    n_passes = min(n_keys // keys_per_pass + 1, len(KEY_COLUMNS))
    n_cores = packed_df.sparkSession.sparkContext.defaultParallelism

    def map_keyed_batches(
        line: dict, columns: Sequence[str], func: TaskFunction, schema: str
    ) -> DataFrame:
        read_schema = pa.schema(
            {**line, **{name: PASSAGE_COLUMNS[name] for name in columns}}
        )
        return map_packs(
            packed_df,
            read_schema,
            lambda batches: func(_unpivot_key_columns(batches, list(line), columns)),
            schema,
        )

    def run_pass(columns: Sequence[str]) -> DataFrame:
        n_tasks = _round_to_task_waves(
            n_keys * len(columns) // len(KEY_COLUMNS) // KEYS_PER_TASK + 1, n_cores
        )
        blocks_df = map_keyed_batches(
            _LINE,
            columns,
            lambda batches: _partition_by_key(batches, hot_keys, n_tasks),
            PARCEL_SCHEMA,
        )
        return materialize(
            map_shuffle_blocks(
                blocks_df,
                n_tasks,
                _KEYED_LINE,
                lambda partition: _find_candidate_sets(partition, threshold),
                MEMBER_SCHEMA,
            )
        )

    def extract_hot_key_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = _extract_distinct_line_keys(batch)
            yield get_hot_key_members(batch, row_indices, keys, hot_keys)

    candidates_df = reduce(
        DataFrame.unionByName,
        (run_pass(KEY_COLUMNS[i::n_passes]) for i in range(n_passes)),
    )
    members_df = _merge_overlapping_sets(materialize(candidates_df.distinct()))
    if len(hot_keys):
        members_df = members_df.union(
            map_keyed_batches(
                {"node": _LINE["node"]},
                KEY_COLUMNS,
                extract_hot_key_members,
                MEMBER_SCHEMA,
            )
        )
    return materialize(members_df.distinct())


def get_hot_key_members(
    lines: pa.RecordBatch,
    row_indices: np.ndarray,
    keys: np.ndarray,
    hot_keys: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per occurrence of a hot key, with the key as ``bucket`` and its line's ``node``."""
    hot_indices = np.flatnonzero(np.isin(keys, hot_keys))
    return pa.record_batch(
        {
            "bucket": keys[hot_indices].astype(np.int64),
            "node": lines["node"].take(row_indices[hot_indices]),
        }
    )


def get_distinct_line_indices(lines: pa.RecordBatch) -> np.ndarray:
    """Return one row index per distinct ``node``, in ascending order."""
    nodes = lines["node"].to_numpy()
    order = np.argsort(nodes)
    return np.sort(order[find_run_starts(nodes[order])])


def filter_shared_keys(lines: pa.RecordBatch, *size_columns: str) -> pa.RecordBatch:
    """Return the deduplicated lines of keys that occur more than once, sorted by ``key`` and then ``size_columns``."""
    keys = lines["key"].to_numpy()
    nodes = lines["node"].to_numpy()
    order = np.argsort(keys)
    n_lines = np.diff(find_run_starts(keys[order]), append=len(order))
    shared_rows = order[np.repeat(n_lines > 1, n_lines)]
    n_lines = n_lines[n_lines > 1]
    key_ranks = np.repeat(np.arange(len(n_lines)), n_lines)
    order = np.argsort(nodes[shared_rows])
    for ranks in [
        *(
            lines[name].to_numpy()[shared_rows].astype(np.int64)
            for name in reversed(size_columns)
        ),
        key_ranks,
    ]:
        # Sorting values with their index packed into the low bits is stable, and much faster than argsort.
        order = order[np.sort(ranks[order] << 32 | np.arange(len(order))) & 0xFFFFFFFF]
    order, is_first = shared_rows[order], np.zeros(len(order), bool)
    is_first[find_run_starts(keys[order])] = is_first[find_run_starts(nodes[order])] = (
        True
    )
    return lines.take(order[is_first])


def _round_to_task_waves(n_tasks: int, n_cores: int) -> int:
    """Round ``n_tasks`` down to full waves to avoid idle cores, provided each task grows by at most 20%."""
    remainder = n_tasks % n_cores
    return n_tasks - remainder if 6 * remainder <= n_tasks else n_tasks


def _merge_overlapping_sets(candidates_df: DataFrame) -> DataFrame:
    """Merge each candidate set, identified by its minimum node, into the lowest-id set containing that node.

    Variants of a line form a slightly different set for each key and would otherwise be compared in all of them.
    """
    min_buckets_df = (
        candidates_df.groupBy("node").agg(F.min("bucket")).toDF("bucket", "first")
    )
    return candidates_df.join(min_buckets_df, "bucket").selectExpr(
        "first AS bucket", "node"
    )


def _unpivot_key_columns(
    batches: Iterator[pa.RecordBatch], line: list[str], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's ``line`` fields once per column in ``columns``, with that column appended as ``keys``."""
    return (
        batch.select(line).append_column("keys", batch[name])
        for batch in batches
        for name in columns
    )


def _extract_distinct_line_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate lines and explode their keys into parallel arrays of row indices and keys."""
    distinct_rows = get_distinct_line_indices(batch)
    key_lists = batch["keys"].take(distinct_rows)
    return (
        distinct_rows[pc.list_parent_indices(key_lists).to_numpy()],
        key_lists.flatten().to_numpy(),
    )


def _partition_by_key(
    batches: Iterator[pa.RecordBatch], hot_keys: np.ndarray, n_tasks: int
) -> Iterator[pa.RecordBatch]:
    """Partition each batch's distinct lines by key into per-task shuffle blocks, skipping ``hot_keys``."""
    for batch in batches:
        row_indices, keys = _extract_distinct_line_keys(batch)
        should_shuffle = ~np.isin(keys, hot_keys)
        yield from build_shuffle_blocks(
            batch.select(list(_LINE)),
            row_indices[should_shuffle],
            keys[should_shuffle],
            n_tasks,
        )


def _find_candidate_sets(lines: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Group each key's lines into connected components of candidate pairs, each identified by its minimum node."""
    if not len(lines := filter_shared_keys(lines, "n_chars")):
        return pa.record_batch({"bucket": lines["node"], "node": lines["node"]})
    nodes = lines["node"].to_numpy()
    n_chars = lines["n_chars"].to_numpy()
    (chars, offsets), roots = get_utf8_buffers(lines["short_text"]), np.arange(
        len(lines)
    )
    words = unpack_wide_sketches(lines)
    for pairs in batch_pairs(_close_pairs(lines, words, roots, threshold)):
        needs_prefilter = (n_chars[pairs[1]] <= SHORT_LINE_CHARS) & (
            compute_hamming_distances(words, *pairs) > _UNSCREENED_DISTANCE
        )
        roots[:] = merge_components(roots, pairs[:, ~needs_prefilter])
        for pair_batch in in_waves(pairs[:, needs_prefilter]):
            pair_batch = pair_batch[:, roots[pair_batch[0]] != roots[pair_batch[1]]]
            pair_batch = pair_batch[
                :,
                may_be_within(
                    chars,
                    offsets,
                    pair_batch,
                    max_edit_distance(n_chars[pair_batch[1]], threshold),
                ),
            ]
            roots[:] = merge_components(roots, pair_batch)
    bucket_ids = nodes.copy()
    np.minimum.at(bucket_ids, roots, nodes)
    return pa.record_batch({"bucket": bucket_ids[roots], "node": nodes}).filter(
        np.bincount(roots)[roots] > 1
    )


def _close_pairs(
    lines: pa.RecordBatch, words: np.ndarray, roots: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield pairs of lines that share a key and are close in length and sketch distance.

    The caller updates ``roots`` during iteration, and pairs that are already connected may be skipped.
    """
    n_chars = lines["n_chars"].to_numpy()
    rows = np.arange(len(lines))
    keys = lines["key"].to_numpy().astype(np.int64) << 32
    max_distances = max_sketch_distances(n_chars).astype(np.uint16)
    window_ends = np.searchsorted(
        keys + n_chars,
        keys + np.minimum(max_similar_length(n_chars, threshold), n_chars.max()),
        "right",
    )
    n_candidates = window_ends - rows - 1
    sparse_rows = rows[n_candidates <= _FEW_PARTNERS]
    dense_rows = rows[n_candidates > _FEW_PARTNERS]
    for chunk in np.array_split(
        sparse_rows, n_candidates[sparse_rows].sum() // _PAIRS_AT_ONCE + 1
    ):
        pairs = np.stack(
            [
                np.repeat(chunk, n_candidates[chunk]),
                ranges(chunk + 1, n_candidates[chunk]),
            ]
        )
        yield pairs[
            :, compute_hamming_distances(words, *pairs) <= max_distances[pairs[1]]
        ]

    def compare_rows(
        left_rows: np.ndarray, right_rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        for start in range(
            0, len(right_rows) if len(left_rows) else 0, _COLUMNS_AT_ONCE
        ):
            chunk = right_rows[start : start + _COLUMNS_AT_ONCE]
            is_close = (
                compute_hamming_distances(words, left_rows[:, None], chunk)
                <= max_distances[chunk]
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(chunk))
            left, right = left_rows[left], chunk[right]
            yield np.stack([left, right])[
                :, (left < right) & (right < window_ends[left])
            ]

    for group_start, group_end in pairwise(
        [*find_run_starts(keys[dense_rows]), len(dense_rows)]
    ):
        for start in range(group_start, group_end, _ROWS_AT_ONCE):
            left_rows = dense_rows[start : min(start + _ROWS_AT_ONCE, group_end)]
            right_rows = rows[left_rows[0] + 1 : window_ends[left_rows[-1]]]
            # If most of these lines are in one component, the median root is that component's root.
            median_root = np.sort(roots[left_rows])[len(left_rows) // 2]
            in_component = roots[left_rows] == median_root
            unconnected_rows = right_rows[roots[right_rows] != median_root]
            yield from compare_rows(left_rows[in_component], unconnected_rows)
            yield from compare_rows(left_rows[~in_component], right_rows)
