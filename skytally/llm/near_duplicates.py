"""Detect near-duplicate documents with weighted MinHash.

Each distinct text gets a signature sampled from its TF-IDF weighted shingles. Texts that match on a full LSH band
are candidates, and candidates are linked if their exact weighted Jaccard similarity meets the threshold. Each
cluster is a connected component. Identical texts share one node from the start, identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.batches import map_batches
from skytally.llm.frames import scratch_tables, unwrap_rows, wrap_rows
from skytally.llm.linking import PairComparator, linked_groups, with_labels
from skytally.llm.shingles import (
    DocumentFrequencies,
    WeightedShingles,
    compute_document_frequencies,
    count_infrequent_shingles,
    compute_weighted_shingles,
)
from skytally.llm.weighted_minhash import (
    WeightedSampler,
    compute_band_keys,
    weighted_jaccard,
)
from skytally.operators.joins import join_lookup
from skytally.storage.workspace import written

ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. The defaults give a candidate recall of 99.8% at similarity 0.8 and 99.99% at 0.85."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 20
    band_samples: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_samples) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )


DEFAULT_MINHASH = MinHashSettings()


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_MINHASH
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``class_id``, ``class_size`` and ``is_representative`` for every row.

    The representative has the smallest id in its cluster (nulls last), and that id is the ``class_id``. Matching
    ignores case and the type of whitespace. Texts shorter than a shingle only match texts with the same words, and
    texts with no words, including nulls, form one cluster. Duplicate rows are each counted and get the same result.
    """
    return _assign_clusters(docs, settings).drop("node")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_MINHASH
) -> DataFrame:
    """Return one unchanged representative row per ``cluster_near_duplicates`` cluster, even if that row is duplicated."""
    representatives = (
        _assign_clusters(docs, settings)
        .filter("is_representative")
        .select(F.struct("doc_id", "node").alias("identity"))
    )
    # The join can only reuse the window's shuffle if both join keys have exactly the same type, including nullability.
    rows = wrap_rows(
        docs,
        identity=F.struct(*_document_key_columns()).cast(
            representatives.schema["identity"].dataType
        ),
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return unwrap_rows(
        rows.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .join(representatives.distinct(), "identity")
    )


class _DocumentSimilarity(PairComparator):
    def __init__(self, doc_shingles: list[WeightedShingles], threshold: float) -> None:
        self._texts = doc_shingles
        self._threshold = threshold

    def screen(self, row: int, candidates: np.ndarray) -> np.ndarray:
        similarities = weighted_jaccard(
            self._texts[row], [self._texts[candidate] for candidate in candidates]
        )
        return candidates[similarities >= self._threshold - ROUNDING_TOLERANCE]


def _document_key_columns() -> tuple[Column, Column]:
    return F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias(
        "node"
    )


def _assign_clusters(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    rows = docs.select(*_document_key_columns(), "text")
    with scratch_tables(docs.sparkSession) as materialize:
        frequencies = compute_document_frequencies(
            rows, settings.shingle_words, materialize
        )
        broadcast_frequencies = docs.sparkSession.sparkContext.broadcast(
            tuple(frequencies)
        )
        infrequent_counts = materialize(
            count_infrequent_shingles(rows, settings.shingle_words, frequencies)
        )

        def with_counts(texts: DataFrame) -> DataFrame:
            return (
                texts.select("node", "text")
                .dropDuplicates(["node"])
                .join(infrequent_counts.hint("merge"), "node", "left")
            )

        def build_shingles(
            batch: pa.RecordBatch,
        ) -> tuple[list[WeightedShingles], np.ndarray]:
            """Return the weighted shingles of the distinct texts, and each row's index into that list."""
            _, first_indices, inverse = np.unique(
                batch["node"].to_numpy(), return_index=True, return_inverse=True
            )
            distinct = batch.take(first_indices)
            exact_frequencies = DocumentFrequencies(
                *broadcast_frequencies.value
            ).completed(distinct)
            return (
                compute_weighted_shingles(
                    distinct["text"].fill_null(""),
                    settings.shingle_words,
                    exact_frequencies,
                ),
                inverse,
            )

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sampler = WeightedSampler(settings.n_bands * settings.band_samples)
            for batch in batches:
                doc_shingles, inverse = build_shingles(batch)
                keys = compute_band_keys(
                    np.stack([sampler(*shingles) for shingles in doc_shingles]),
                    settings.n_bands,
                )
                yield batch.select(["node"]).append_column(
                    "buckets", pa.array(list(keys[inverse]))
                )

        def fetch_contents(nodes: DataFrame) -> DataFrame:
            return with_counts(
                join_lookup(
                    rows.select("node", "text"),
                    nodes,
                    "node",
                    nodes.count(),
                    "left_semi",
                )
            )

        def make_comparator(batch: pa.RecordBatch) -> PairComparator:
            doc_shingles, inverse = build_shingles(batch)
            return _DocumentSimilarity(
                [doc_shingles[i] for i in inverse], settings.threshold
            )

        node_buckets = materialize(
            map_batches(
                with_counts(rows), assign_buckets, "node bigint, buckets array<bigint>"
            )
        )
        members = node_buckets.select("node", F.explode("buckets").alias("bucket"))
        labelled = materialize(
            with_labels(
                rows.select("doc_id", "node"),
                linked_groups(members, fetch_contents, make_comparator, materialize),
            )
        )
        sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "node")
        clusters = materialize(
            labelled.groupBy("label").agg(
                F.min(sort_key).alias("first"), F.count("*").alias("class_size")
            )
        )
        is_representative = (sort_key == F.col("first")).alias("is_representative")
        cluster_columns = (
            F.col("first.doc_id").alias("class_id"),
            "class_size",
            is_representative,
        )
        return written(
            labelled.join(clusters, "label").select("doc_id", *cluster_columns, "node")
        )
