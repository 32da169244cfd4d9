"""Remove exact and near-duplicate lines across a corpus.

Texts are split on line feeds, and lines are normalized to ignore case, punctuation and extra whitespace. Identical
normalized lines share one node, identified by a 64-bit hash. Two nodes are linked if they are a candidate pair and
their edit similarity meets the threshold. Only the first occurrence in each connected component is kept.
Candidate pairs come from two searches:

* Lines that match on a block of their SimHash signatures and have close 64-bit sketches. Each block excludes one
  part of the line's words, so lines that differ only within that part match on that block.
* Lines that share a passage and have close wide sketches of overlapping n-grams. This catches inserted and deleted
  words and scattered edits. It is exhaustive up to 32 characters; longer lines are keyed by sampled passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    lengths_to_offsets,
    map_batches,
    ranges,
    find_run_starts,
    hash_strings,
)
from skytally.llm.edit_distance import (
    CHARACTER_CELLS,
    are_similar,
    bucket_code_points,
    may_be_within,
)
from skytally.llm.frames import (
    Materializer,
    let,
    scratch_tables,
    unwrap_rows,
    wrap_rows,
)
from skytally.llm.linking import (
    PairComparator,
    batch_pairs,
    in_waves,
    merge_components,
    linked_groups,
    with_labels,
)
from skytally.llm.packs import (
    PACK_SIZE,
    PARCEL_SCHEMA,
    coalesce_packs,
    map_packs,
    map_shuffle_blocks,
    pack_batches,
    build_shuffle_blocks,
)
from skytally.llm.passage_join import (
    KEY_COLUMNS,
    MEMBER_SCHEMA,
    PASSAGE_COLUMNS,
    SHORT_LINE_CHARS,
    get_hot_key_members,
    get_distinct_line_indices,
    build_key_columns,
    find_passage_bucket_members,
    filter_shared_keys,
    truncate_keys,
    build_sketch_column,
    compute_hamming_distances,
    unpack_wide_sketches,
)
from skytally.llm.passages import Passages, max_edit_distance, max_sketch_distances
from skytally.llm.simhash import normalize_lines, compute_simhashes
from skytally.operators.joins import join_lookup
from skytally.storage.workspace import written

SKETCH_BITS = 64
LINES_AT_ONCE = 1024
CROWD_SETTING = "spark.skytally.lines.maxBucketLines"
DEFAULT_CROWD = 20_000
DEFAULT_PASSAGE_CROWD = 200_000
SAMPLED_PER_CROWD = 20
KEYS_PER_PASS = 3_000_000
PAIRS_AT_ONCE = 20_000
GRID_PAIRS = 100_000
FEWEST_GRID_LINES = 64
LIKELY_SKETCH_DISTANCE = 140
# In a broadcast, a list of line numbers uses as much memory as several narrow rows.
LOOKUP_ROWS_PER_LINE = 4
BLOCKS_PER_TASK = 600_000

_PLACE = {
    "doc_id": pa.int64(),
    "text_hash": pa.int64(),
    "line_no": pa.int32(),
    "node": pa.int64(),
}
_SKETCHED = {"node": pa.int64(), "sketch": pa.int64()}
_BLOCKS = {"blocks": pa.list_(pa.int32())}
_SIGNED = pa.schema({**_PLACE, **_SKETCHED, **_BLOCKS, **PASSAGE_COLUMNS})
_SIGNED_FORM = "form binary, node bigint, sketch bigint, blocks array<int>, wide_sketch binary, keys array<int>"


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. More or narrower blocks improve recall; wider blocks keep buckets small in a huge corpus."""

    threshold: float = 0.8
    n_blocks: int = 10
    block_bits: int = 25
    max_sketch_distance: int = 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.block_bits < 32 and 0 < self.n_blocks
        ):
            raise ValueError(
                "give a threshold above 0 and at most 1, and some blocks of 1 to 31 bits"
            )


DEFAULT_SIMHASH = SimHashSettings()


def dedup_lines(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and list their zero-based indices in ``removed_lines``.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last), text hash and line number. Lines with no
    letters or digits are always kept, so null and empty texts are unchanged. Rows with the same id and text are
    treated as one document and get the same result.
    """
    return unwrap_rows(_remove_duplicate_lines(docs, settings), "text", "removed_lines")


def drop_repeated_lines(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH
) -> DataFrame:
    """Deduplicate as in ``dedup_lines``, keeping the input columns and dropping documents that become blank.

    If an ``n_chars`` column is present, it is recomputed for documents that had lines removed.
    """
    is_changed = F.size("removed_lines") > 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
    }
    columns = (
        updates.get(name, F.col("row").getField(name)).alias(name)
        for name in docs.columns
    )
    return (
        _remove_duplicate_lines(docs, settings)
        .filter(~is_changed | F.col("text").rlike(r"\S"))
        .select(*columns)
    )


class _LineSimilarity(PairComparator):
    """Line comparator that filters pairs in bulk across all jobs in a batch, as many candidates are false positives."""

    def __init__(self, batch: pa.RecordBatch, settings: SimHashSettings) -> None:
        self._forms = [line[:-1].decode() for line in batch["form"].to_pylist()]
        self._threshold = settings.threshold
        self._max_distance = settings.max_sketch_distance
        self._sketches = batch["sketch"].to_numpy().view(np.uint64)
        self._wide_sketches = unpack_wide_sketches(batch)
        self._blocks = (
            batch["blocks"].flatten().to_numpy().reshape(-1, settings.n_blocks)
        )
        self._keys = batch["keys"].flatten().to_numpy()
        self._key_bounds = lengths_to_offsets(
            batch["keys"].value_lengths().to_numpy()
        ).tolist()
        self._n_chars = np.array([len(line) for line in self._forms], np.int64)
        self._cells = bucket_code_points(
            np.frombuffer("".join(self._forms).encode("utf-32-le"), np.uint32)
        )
        bin_indices = np.repeat(np.arange(len(batch)) * CHARACTER_CELLS, self._n_chars)
        bin_indices += self._cells
        counts = np.bincount(bin_indices, minlength=len(batch) * CHARACTER_CELLS)
        self._counts = counts.astype(np.int32).reshape(-1, CHARACTER_CELLS)

    def confirm(self, left: int, right: int) -> bool:
        return are_similar(self._forms[left], self._forms[right], self._threshold)

    def links(
        self, jobs: list[tuple[int, int, int]], labels: np.ndarray
    ) -> list[tuple[int, int]]:
        unique_labels, groups = np.unique(labels, return_inverse=True)
        roots = np.arange(len(unique_labels))
        is_unseen = np.ones(len(labels), bool)
        for pairs in chain.from_iterable(
            map(in_waves, batch_pairs(self._close_pairs(jobs, groups, roots)))
        ):
            pairs = pairs[:, np.not_equal(*roots[groups[pairs]])]
            # A line's first pair almost always matches if the sketches are very close, so skip the redundant prefilter.
            is_likely = (
                compute_hamming_distances(self._wide_sketches, *pairs)
                <= LIKELY_SKETCH_DISTANCE
            ) & is_unseen[pairs[1]]
            is_unseen[pairs[1]] = False
            roots[:] = merge_components(
                roots, self._confirmed(pairs[:, is_likely], roots[groups])
            )
            pairs = pairs[:, ~is_likely & np.not_equal(*roots[groups[pairs]])]
            max_edits = max_edit_distance(
                self._n_chars[pairs].max(axis=0), self._threshold
            )
            pairs = pairs[
                :,
                may_be_within(
                    self._cells, lengths_to_offsets(self._n_chars), pairs, max_edits
                ),
            ]
            roots[:] = merge_components(roots, self._confirmed(pairs, roots[groups]))
        merged = np.flatnonzero(roots != np.arange(len(unique_labels)))
        return list(zip(unique_labels[roots[merged]], unique_labels[merged]))

    def _meet_in_block(self, pairs: np.ndarray) -> np.ndarray:
        is_match = (
            np.bitwise_count(np.bitwise_xor(*self._sketches[pairs]))
            <= self._max_distance
        )
        close_indices = np.flatnonzero(is_match)
        is_match[close_indices] = np.equal(*self._blocks[pairs[:, close_indices]]).any(
            axis=1
        )
        return is_match

    def _share_passage(self, left: int, right: int) -> bool:
        left_keys, right_keys = (
            self._keys[self._key_bounds[i] : self._key_bounds[i + 1]].tolist()
            for i in (left, right)
        )
        return not set(left_keys).isdisjoint(right_keys)

    def _pairs(
        self, jobs: list[tuple[int, int, int]], groups: np.ndarray, roots: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield chunks of pairs: all pairs for small jobs, and only those that pass ``_in_grid`` for large jobs."""
        bounds = np.array(jobs, np.int64).reshape(-1, 3)
        is_large = bounds[:, 1] - bounds[:, 0] >= FEWEST_GRID_LINES
        starts, splits, ends = bounds[~is_large].T
        left_rows = ranges(starts, splits - starts)
        splits, ends = np.repeat([splits, ends], splits - starts, axis=1)
        right_starts = np.where(splits < ends, splits, left_rows + 1)
        n_pairs = ends - right_starts
        for chunk in np.array_split(
            np.arange(len(left_rows)), n_pairs.sum() // PAIRS_AT_ONCE + 1
        ):
            yield np.stack(
                [
                    np.repeat(left_rows[chunk], n_pairs[chunk]),
                    ranges(right_starts[chunk], n_pairs[chunk]),
                ]
            )
        for start, split, end in bounds[is_large].tolist():
            chunk_size = GRID_PAIRS // (end - start) + 1
            for offset in range(start, split, chunk_size):
                right_rows = np.arange(split if split < end else offset, end)
                pairs = self._in_grid(
                    np.arange(offset, min(offset + chunk_size, split))[:, None],
                    right_rows,
                    groups,
                    roots,
                )
                yield from np.array_split(
                    pairs, pairs.shape[1] // PAIRS_AT_ONCE + 1, axis=1
                )

    def _in_grid(
        self, left: np.ndarray, right: np.ndarray, groups: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Pair the column vector ``left`` with later ``right`` rows, keeping unconnected pairs close on either sketch."""
        max_distances = np.maximum(
            max_sketch_distances(self._n_chars[left]),
            max_sketch_distances(self._n_chars[right]),
        )
        is_close = (
            compute_hamming_distances(self._wide_sketches, left, right) <= max_distances
        )
        is_close |= (
            np.bitwise_count(self._sketches[left] ^ self._sketches[right])
            <= self._max_distance
        )
        left_idx, right_idx = np.nonzero(
            is_close & (left < right) & (roots[groups[left]] != roots[groups[right]])
        )
        return np.stack([left[left_idx, 0], right[right_idx]])

    def _close_pairs(
        self, jobs: list[tuple[int, int, int]], groups: np.ndarray, roots: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield pairs that pass the prefilters, skipping those whose ``groups`` have since been merged in ``roots``."""
        for pairs in self._pairs(jobs, groups, roots):
            pairs = pairs[:, np.not_equal(*roots[groups[pairs]])]
            max_lengths = np.maximum(*self._n_chars[pairs])
            is_close = compute_hamming_distances(
                self._wide_sketches, *pairs
            ) <= max_sketch_distances(max_lengths)
            is_close |= self._meet_in_block(pairs)
            pairs = pairs[:, is_close]
            max_lengths = max_lengths[is_close]
            # Lower bound on edit distance: each character of the longer line missing from the other costs one edit.
            min_edits = max_lengths - np.minimum(
                self._counts[pairs[0]], self._counts[pairs[1]]
            ).sum(axis=1)
            yield pairs[:, min_edits <= max_edit_distance(max_lengths, self._threshold)]

    def _confirmed(self, pairs: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Verify candidate pairs and return the resulting edges between ``groups``, skipping already connected pairs."""
        parents: dict[int, int] = {}

        def find_root(group: int) -> int:
            while group in parents:
                parents[group] = parents.get(parents[group], parents[group])
                group = parents[group]
            return group

        block_matches = self._meet_in_block(pairs).tolist()
        for left, right, left_group, right_group, is_block_match in zip(
            *pairs.tolist(), *groups[pairs].tolist(), block_matches
        ):
            left_root = find_root(left_group)
            right_root = find_root(right_group)
            if (
                left_root != right_root
                and (is_block_match or self._share_passage(left, right))
                and self.confirm(left, right)
            ):
                parents[right_root] = left_root
        return np.array([list(parents), list(parents.values())], np.int64)


def _document_key_columns() -> tuple[Column, Column]:
    return F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"
    )


def _remove_duplicate_lines(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each wrapped row with its deduplicated ``text`` and its ``removed_lines``."""
    with scratch_tables(docs.sparkSession) as materialize:
        removals = written(
            _find_lines_to_remove(
                docs.select(*_document_key_columns(), "text"), settings, materialize
            )
        )
    rows = wrap_rows(docs, identity=F.struct(*_document_key_columns())).join(
        removals, "identity", "left"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduped_text = F.when(
        F.isnotnull("removed_lines"), let(F.split("row.text", "\n"), rebuild_text)
    )
    updates = {
        "text": deduped_text.otherwise(F.col("row.text")),
        "removed_lines": F.coalesce("removed_lines", F.array()),
    }
    return rows.withColumns(updates)


def _find_lines_to_remove(
    texts: DataFrame, settings: SimHashSettings, materialize: Materializer
) -> DataFrame:
    """Return the ``identity`` and ``removed_lines`` of each document that has lines to remove."""
    occurrences, members = _find_candidates(texts, settings, materialize)

    def fetch_contents(nodes: DataFrame) -> DataFrame:
        lines = _fetch_lines(texts, occurrences, nodes)
        return map_batches(
            lines,
            lambda batches: _recompute_signatures(batches, settings),
            _SIGNED_FORM,
        )

    n_bytes = (
        F.length("form")
        + F.length("wide_sketch")
        + 4 * (F.size("keys") + settings.n_blocks)
    )
    groups = linked_groups(
        members,
        fetch_contents,
        lambda batch: _LineSimilarity(batch, settings),
        materialize,
        n_bytes,
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash", "line_no"
    )
    labelled = with_labels(occurrences, groups).select(
        "label", "doc_id", "text_hash", "line_no"
    )
    duplicate_groups = (
        labelled.groupBy("label")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = labelled.join(materialize(duplicate_groups), "label").filter(
        sort_key != F.col("first")
    )
    by_document = duplicates.groupBy(F.struct("doc_id", "text_hash").alias("identity"))
    return by_document.agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )


def _find_candidates(
    texts: DataFrame, settings: SimHashSettings, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the location and ``node`` of every line, and the bucket members from both candidate searches.

    The signatures are larger than the texts, so they are deleted from disk before any lines are fetched.
    """
    with scratch_tables(texts.sparkSession) as materialize_temp:
        packs = coalesce_packs(
            materialize_temp(
                pack_batches(
                    texts,
                    lambda batches: _compute_line_signatures(batches, settings),
                    _SIGNED,
                )
            )
        )
        occurrences = map_packs(
            packs,
            pa.schema(_PLACE),
            iter,
            "doc_id bigint, text_hash bigint, line_no int, node bigint",
        )
        hot_block_keys, hot_passage_keys = _find_hot_keys(packs)
        passage_members = find_passage_bucket_members(
            packs, hot_passage_keys, settings.threshold, KEYS_PER_PASS, materialize
        )
        block_members = _find_bucket_members(packs, hot_block_keys, settings)
        return materialize(occurrences), materialize(
            block_members.union(passage_members).distinct()
        )


def _compute_line_signatures(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        lines, doc_indices = (
            doc_lines.flatten(),
            pc.list_parent_indices(doc_lines).to_numpy(),
        )
        line_nos = (
            np.arange(len(lines)) - doc_lines.offsets.to_numpy()[doc_indices]
        ).astype(np.int32)
        for start in range(0, len(lines), LINES_AT_ONCE):
            normalized = normalize_lines(lines[start : start + LINES_AT_ONCE])
            non_empty = np.flatnonzero(pc.binary_length(normalized).to_numpy())
            if not len(non_empty):
                continue
            normalized = normalized.take(non_empty)
            passages = Passages(normalized)
            columns = {
                **{
                    name: batch[name].take(doc_indices[start + non_empty])
                    for name in ("doc_id", "text_hash")
                },
                "line_no": line_nos[start + non_empty],
                **_build_block_columns(normalized, settings),
                "n_chars": passages.n_chars,
                "wide_sketch": build_sketch_column(
                    passages.sketches(settings.threshold)
                ),
                "short_text": passages.short_texts(SHORT_LINE_CHARS),
                **build_key_columns(passages.keys(settings.threshold)),
            }
            yield pa.record_batch(columns)


def _build_block_columns(normalized: pa.Array, settings: SimHashSettings) -> dict:
    bits = compute_simhashes(
        normalized,
        SKETCH_BITS,
        1 - settings.threshold,
        settings.n_blocks,
        settings.block_bits,
    )
    blocks = bits[:, SKETCH_BITS:].reshape(-1, settings.block_bits) @ (
        1 << np.arange(settings.block_bits)
    )
    block_offsets = np.arange(len(normalized) + 1, dtype=np.int32) * settings.n_blocks
    return {
        "node": hash_strings(normalized).view(np.int64),
        "sketch": np.packbits(bits[:, :SKETCH_BITS]).view(np.int64),
        "blocks": pa.ListArray.from_arrays(block_offsets, blocks.astype(np.int32)),
    }


def _find_bucket_members(
    packs: DataFrame, hot_keys: np.ndarray, settings: SimHashSettings
) -> DataFrame:
    """Self-join on SimHash blocks, returning the nodes in each ``bucket`` whose sketch is close to another member's.

    The buckets in ``hot_keys`` are too large for one task. All of their nodes are returned, and the sketch check
    is deferred to the tiled comparison.
    """
    n_partitions = (
        packs.agg(F.sum(PACK_SIZE)).first()[0] or 0
    ) * settings.n_blocks // BLOCKS_PER_TASK + 1

    def partition_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = _extract_block_keys(batch)
            is_regular = ~np.isin(keys, hot_keys)
            yield from build_shuffle_blocks(
                batch.select(list(_SKETCHED)),
                row_indices[is_regular],
                keys[is_regular],
                n_partitions,
            )

    def select_hot_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            get_hot_key_members(batch, *_extract_block_keys(batch), hot_keys)
            for batch in batches
        )

    def filter_candidates(lines: pa.RecordBatch) -> pa.RecordBatch:
        return _filter_by_sketch_distance(
            filter_shared_keys(lines), settings.max_sketch_distance
        )

    read_schema = pa.schema({**_SKETCHED, **_BLOCKS})
    keyed_schema = pa.schema({**_SKETCHED, "key": pa.int64()})
    members = map_shuffle_blocks(
        map_packs(packs, read_schema, partition_by_key, PARCEL_SCHEMA),
        n_partitions,
        keyed_schema,
        filter_candidates,
        MEMBER_SCHEMA,
    )
    return (
        members.union(map_packs(packs, read_schema, select_hot_members, MEMBER_SCHEMA))
        if len(hot_keys)
        else members
    )


def _extract_block_keys(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bucket key (block index, then block bits) for each block of the distinct lines."""
    distinct_indices = get_distinct_line_indices(lines)
    blocks = (
        lines["blocks"].flatten().to_numpy().reshape(len(lines), -1)[distinct_indices]
    )
    return (
        np.repeat(distinct_indices, blocks.shape[1]),
        (blocks + (np.arange(blocks.shape[1]) << 32)).ravel(),
    )


def _find_hot_keys(packs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the block keys and passage keys that have too many lines for one task.

    There are few hot keys, since each covers many lines. They are estimated from a sample of the nodes, which only
    affects how a bucket's lines are compared, never whether they are.
    """

    def estimate_hot_keys(
        columns: Sequence[str], default_limit: int, extract_keys: Callable
    ) -> np.ndarray:
        fraction = min(
            SAMPLED_PER_CROWD
            / int(packs.sparkSession.conf.get(CROWD_SETTING, str(default_limit))),
            1,
        )

        def sample_members(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(
                    lines := batch.filter(
                        batch["node"].to_numpy() <= int(fraction * 2**64) - 2**63 - 1
                    )
                ):
                    row_indices, keys = extract_keys(lines)
                    yield pa.record_batch(
                        {
                            "bucket": keys.astype(np.int64),
                            "node": lines["node"].take(row_indices),
                        }
                    )

        members = map_packs(
            packs,
            pa.schema(map(_SIGNED.field, ["node", *columns])),
            sample_members,
            MEMBER_SCHEMA,
        )
        bucket_sizes = members.distinct().groupBy("bucket").count()
        return (
            bucket_sizes.filter(F.col("count") >= SAMPLED_PER_CROWD)
            .toArrow()["bucket"]
            .to_numpy()
        )

    return estimate_hot_keys(
        ["blocks"], DEFAULT_CROWD, _extract_block_keys
    ), estimate_hot_keys(KEY_COLUMNS, DEFAULT_PASSAGE_CROWD, _extract_passage_keys)


def _extract_passage_keys(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the passage keys into parallel arrays of row indices and keys."""
    key_lists = pa.concat_arrays([lines[name] for name in KEY_COLUMNS])
    return (
        pc.list_parent_indices(key_lists).to_numpy() % len(lines),
        key_lists.flatten().to_numpy(),
    )


def _filter_by_sketch_distance(
    lines: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Keep lines with another close sketch in their bucket, scanning the bucket cyclically until the first match."""
    sketches = lines["sketch"].to_numpy().view(np.uint64)
    has_match = np.zeros(len(lines), bool)
    starts = find_run_starts(lines["key"].to_numpy())
    next_in_bucket = np.arange(1, len(lines) + 1)
    next_in_bucket[np.append(starts, len(lines))[1:] - 1] = starts
    rows = np.flatnonzero(next_in_bucket != np.arange(len(lines)))
    candidates = next_in_bucket[rows]
    while len(rows):
        is_close = (
            np.bitwise_count(sketches[rows] ^ sketches[candidates]) <= max_distance
        )
        has_match[rows[is_close]] = True
        candidates = next_in_bucket[candidates]
        is_pending = ~is_close & (candidates != rows)
        rows = rows[is_pending]
        candidates = candidates[is_pending]
    return pa.record_batch({"bucket": lines["key"], "node": lines["node"]}).filter(
        has_match
    )


def _fetch_lines(texts: DataFrame, places: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fetch one original ``line`` for each node.

    The lookup holds line numbers rather than text, because it may be broadcast and so pass through the driver.
    """
    lookup_size = nodes.count() * LOOKUP_ROWS_PER_LINE
    occurrences = join_lookup(
        places.select("node", "text_hash", "line_no"),
        nodes,
        "node",
        lookup_size,
        "left_semi",
    )
    first_occurrences = (
        occurrences.groupBy("node")
        .agg(F.min(F.struct("text_hash", "line_no")).alias("first"))
        .select("first.*")
    )
    line_nos_by_text = first_occurrences.groupBy("text_hash").agg(
        F.collect_list("line_no").alias("wanted")
    )

    def select_lines(lines: Column) -> Column:
        return F.transform("wanted", lambda line_no: lines[line_no])

    matched_texts = join_lookup(
        texts.select("text_hash", "text"), line_nos_by_text, "text_hash", lookup_size
    )
    return matched_texts.select(
        F.explode(let(F.split("text", "\n"), select_lines)).alias("line")
    ).distinct()


def _recompute_signatures(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    """Recompute the normalized ``form`` and signatures of each fetched line for comparison."""
    for batch in batches:
        for start in range(0, len(batch), LINES_AT_ONCE):
            normalized = normalize_lines(batch["line"][start : start + LINES_AT_ONCE])
            passages = Passages(normalized)
            columns = {
                "form": normalized,
                **_build_block_columns(normalized, settings),
                "wide_sketch": build_sketch_column(
                    passages.sketches(settings.threshold)
                ),
                "keys": truncate_keys(passages.keys(settings.threshold)),
            }
            yield pa.record_batch(columns)
