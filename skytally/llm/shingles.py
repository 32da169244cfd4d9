"""Word shingles with TF-IDF weights.

A shingle with term frequency ``tf`` and document frequency ``df`` in a corpus of ``n`` documents has weight
``(1 + ln tf) * sqrt(1 + ln(n / max(df, 2)))``. This downweights boilerplate. The square root dampens the effect,
because shingles of a heavily duplicated document are also frequent, and its duplicates must still be detected.

All document frequencies are exact. Counts above the ``rare`` threshold, a fixed fraction of the corpus's shingles,
are few enough to broadcast. The rest are joined to their documents, so ``rare`` affects performance, not weights.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    GOLDEN,
    WordBatch,
    map_batches,
    hash_integers,
    find_run_starts,
    split_by_bytes,
    hash_strings,
    rebatch_by_key,
)
from skytally.llm.frames import Materializer, get_shuffle_partitions

MAX_FREQUENT_SHINGLES = 1 << 18
FULL_WEIGHT_DOCUMENTS = 2
SHINGLES_PER_PART = 1 << 18
CELL_BITS = 21
CELLS_PER_ROW = 1 << 11

# A text's sorted distinct shingle hashes and their weights.
WeightedShingles = tuple[np.ndarray, np.ndarray]


class DocumentFrequencies(NamedTuple):
    """Document ``counts`` for the ``shingles`` that occur in more than ``rare`` documents."""

    n_documents: int
    rare: float
    shingles: np.ndarray
    counts: np.ndarray

    def completed(self, batch: pa.RecordBatch) -> DocumentFrequencies:
        """Return all frequencies needed for a batch by merging in its columns from ``count_infrequent_shingles``."""
        shingles = np.append(
            self.shingles, batch["shingles"].flatten().to_numpy().view(np.uint64)
        )
        counts = np.append(self.counts, batch["counts"].flatten().to_numpy())
        return DocumentFrequencies(
            self.n_documents, FULL_WEIGHT_DOCUMENTS, shingles, counts
        )

    def idf(self, shingles: np.ndarray) -> np.ndarray:
        indices = (
            pc.index_in(pa.array(shingles), pa.array(self.shingles))
            .fill_null(-1)
            .to_numpy()
        )
        return np.sqrt(
            1
            + np.log(
                max(self.n_documents, self.rare) / np.append(self.counts, self.rare)
            )
        )[indices]


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices (ascending) and hashes of all shingles of ``width`` lowercased words.

    A text with fewer words, including an empty text, produces a single shingle.
    """
    words = WordBatch.of(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.ids]
    starts, hashes = words.windows(word_hashes, width)
    text_indices = words.owners[starts]
    short_indices = np.flatnonzero(np.diff(words.bounds) < width)
    short_hashes = np.zeros(len(short_indices), np.uint64)
    for offset in range(width - 1):
        has_word = (
            words.bounds[short_indices] + offset < words.bounds[short_indices + 1]
        )
        short_hashes[has_word] = (
            short_hashes[has_word] * GOLDEN
            + word_hashes[words.bounds[short_indices[has_word]] + offset]
        )
    insert_at = np.searchsorted(text_indices, short_indices)
    return np.insert(text_indices, insert_at, short_indices), hash_integers(
        np.insert(hashes, insert_at, short_hashes)
    )


def compute_weighted_shingles(
    texts: pa.Array, width: int, frequencies: DocumentFrequencies
) -> list[WeightedShingles]:
    """Return the shingles and TF-IDF weights of each text."""
    return [
        weighted
        for chunk in split_by_bytes(texts)
        for weighted in _weight_shingles(chunk, width, frequencies)
    ]


def compute_document_frequencies(
    docs: DataFrame, width: int, materialize: Materializer
) -> DocumentFrequencies:
    """Compute exact document frequencies of frequent shingles over all rows, without shuffling every shingle.

    The first scan counts shingles in buckets keyed by hash prefix. Only a bucket whose count exceeds the ``rare``
    threshold can contain a frequent shingle, so the second scan counts only the shingles in those buckets.
    """
    texts = docs.select("text")
    schema = "row_no int, counts array<bigint>"
    partial_counts = map_batches(
        texts, lambda batches: _count_hash_buckets(batches, width), schema
    )
    buckets = materialize(
        map_batches(partial_counts.repartition("row_no"), _sum_count_rows, schema)
    )
    buckets = buckets.select("row_no", F.posexplode("counts").alias("place", "n"))
    threshold = max(
        (buckets.agg(F.sum("n")).first()[0] or 0) / MAX_FREQUENT_SHINGLES,
        FULL_WEIGHT_DOCUMENTS,
    )
    bucket_mask = np.zeros(1 << CELL_BITS, bool)
    candidate_buckets = buckets.filter(F.col("n") > threshold).select(
        F.col("row_no") * CELLS_PER_ROW + F.col("place")
    )
    bucket_mask[candidate_buckets.toArrow()[0].to_numpy()] = True
    bucket_mask_bc = docs.sparkSession.sparkContext.broadcast(bucket_mask)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, hashes = hash_shingles(batch["text"], width)
            is_candidate = bucket_mask_bc.value[_cells(hashes)]
            occurrences = pa.table(
                {
                    "shingle": hashes[is_candidate].view(np.int64),
                    "owner": text_indices[is_candidate],
                }
            )
            counts = occurrences.group_by("shingle", use_threads=False).aggregate(
                [("owner", "count_distinct")]
            )
            yield from counts.rename_columns(["shingle", "n"]).to_batches()

    batch_counts = map_batches(texts, count_shingles, "shingle bigint, n bigint")
    total_counts = batch_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    shingles, counts = (
        column.to_numpy()
        for column in total_counts.filter(F.col("n") > threshold).toArrow().columns
    )
    order = np.argsort(shingles.view(np.uint64))
    return DocumentFrequencies(
        docs.count(), threshold, shingles.view(np.uint64)[order], counts[order]
    )


def count_infrequent_shingles(
    docs: DataFrame, width: int, frequent: DocumentFrequencies
) -> DataFrame:
    """Return the infrequent ``shingles`` of each ``node`` and their document ``counts``, omitting full-weight ones.

    Shingles are shuffled as arrays, one per hash partition. Excluding frequent shingles avoids partition skew.
    """
    n_partitions = max(
        int(frequent.rare * MAX_FREQUENT_SHINGLES / SHINGLES_PER_PART),
        get_shuffle_partitions(docs),
    )
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent.shingles)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, hashes, _ = _count_distinct_shingles(batch["text"], width)
            is_infrequent = ~pc.is_in(
                pa.array(hashes), pa.array(frequent_bc.value)
            ).to_numpy(zero_copy_only=False)
            nodes = batch["node"].to_numpy()[text_indices[is_infrequent]]
            hashes = hashes[is_infrequent].view(np.int64)
            yield _collect_lists_by_key(
                "part", hashes % n_partitions, shingles=hashes, nodes=nodes
            )

    keyed = map_batches(
        docs.select("node", "text"),
        partition_shingles,
        "part bigint, shingles array<bigint>, nodes array<bigint>",
    )
    partitioned = keyed.repartition("part").sortWithinPartitions("part")
    counts = map_batches(
        partitioned,
        _count_shingles_by_partition,
        "node bigint, shingles array<bigint>, counts array<bigint>",
    )
    by_node = counts.groupBy("node").agg(
        F.collect_list(F.struct("shingles", "counts")).alias("parts")
    )
    return by_node.select(
        "node",
        *(F.flatten(f"parts.{name}").alias(name) for name in ("shingles", "counts")),
    )


def _count_shingles_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "part"):
        shingles, nodes = (
            batch[name].flatten().to_numpy() for name in ("shingles", "nodes")
        )
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        occurrences = pa.table(
            {"node": nodes, "shingle": shingles, "n": counts[inverse]}
        )
        occurrences = occurrences.filter(counts[inverse] > FULL_WEIGHT_DOCUMENTS)
        distinct = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([])
        nodes, shingles, counts = (column.to_numpy() for column in distinct.columns)
        yield _collect_lists_by_key("node", nodes, shingles=shingles, counts=counts)


def _collect_lists_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group by ``keys`` and collect each column's values into an array, returning one row per key."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    offsets = np.append(starts, len(keys)).astype(np.int32)
    lists = {
        column: pa.ListArray.from_arrays(offsets, values[order])
        for column, values in columns.items()
    }
    return pa.record_batch({name: keys[order[starts]], **lists})


def _count_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and term frequency of each text's distinct shingles, sorted by index and hash."""
    text_indices, hashes = hash_shingles(texts, width)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        text_indices[run_starts],
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
    )


def _weight_shingles(
    texts: pa.Array, width: int, frequencies: DocumentFrequencies
) -> list[WeightedShingles]:
    text_indices, hashes, term_frequencies = _count_distinct_shingles(texts, width)
    weights = (1 + np.log(term_frequencies)) * frequencies.idf(hashes)
    split_indices = np.searchsorted(text_indices, np.arange(1, len(texts)))
    return list(zip(np.split(hashes, split_indices), np.split(weights, split_indices)))


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).view(np.int64)


def _count_hash_buckets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        np.add.at(counts, _cells(hash_shingles(batch["text"], width)[1]), 1)
    yield from _counts_to_batches(
        {i: row for i, row in enumerate(counts.reshape(-1, CELLS_PER_ROW)) if row.any()}
    )


def _sum_count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(CELLS_PER_ROW, np.int64))
    for batch in batches:
        for i, row in zip(
            batch["row_no"].to_pylist(),
            batch["counts"].flatten().to_numpy().reshape(len(batch), -1),
        ):
            totals[i] += row
    yield from _counts_to_batches(totals)


def _counts_to_batches(rows: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for row_indices in itertools.batched(rows, 128):
        yield pa.record_batch(
            {
                "row_no": pa.array(row_indices, pa.int32()),
                "counts": [rows[i] for i in row_indices],
            }
        )
