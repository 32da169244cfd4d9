"""Group bucketed candidates into verified duplicates without materializing every pair in a bucket.

Two nodes are linked if they share a bucket and pass a comparison; each group is a connected component. The first
pass compares each bucket member with the bucket's head (its smallest node), which links most duplicates in linear
time. The second pass compares only members that are still in different groups, so no edge that would change a group
is missed. Both passes split buckets into tiles, so a comparison job holds at most two tiles regardless of bucket size.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    BATCH_BYTES,
    map_batches,
    find_run_starts,
    rebatch_by_key,
)
from skytally.llm.frames import Materializer, get_shuffle_partitions
from skytally.operators.graphs import connected_components

TILE_NODES_SETTING = "spark.skytally.linking.nodesPerTile"
TASK_LINKS_SETTING = "spark.skytally.linking.linksPerTask"
DEFAULT_TILE_NODES = 200
DEFAULT_TASK_LINKS = 1_000_000
WAVE_STARTS = (1, 4, 20)
BULK_PAIRS = 100_000
# Sized so that a job's two tiles fill one batch.
TILE_BYTES = BATCH_BYTES // 2


class PairComparator:
    """Compares the rows of a batch by index. A pair is linked if it passes both ``screen`` and ``confirm``."""

    def screen(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that pass a vectorized check against ``row``."""
        return candidates

    def confirm(self, left: int, right: int) -> bool:
        """Run the expensive per-pair check, which is skipped for pairs that are already connected."""
        return True

    def links(
        self, jobs: list[tuple[int, int, int]], labels: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the edges found between ``labels``. Each job is a tuple of row offsets: start, right-side start, end."""
        edges = []
        for start, split, end in jobs:
            job_labels = labels[start:end]
            for row in range(start, split):
                candidates = np.arange(split if split < end else row + 1, end)
                candidates = candidates[labels[candidates] != labels[row]]
                for candidate in (
                    self.screen(row, candidates).tolist() if len(candidates) else ()
                ):
                    if labels[candidate] != labels[row] and self.confirm(
                        row, candidate
                    ):
                        edges.append((labels[row], labels[candidate]))
                        job_labels[job_labels == labels[candidate]] = labels[row]
        return edges


def linked_groups(
    members: DataFrame,
    fetch_contents: Callable[[DataFrame], DataFrame],
    make_comparator: Callable[[pa.RecordBatch], PairComparator],
    materialize: Materializer,
    n_bytes: Column | None = None,
) -> DataFrame:
    """Map each linked ``node`` to its ``label``, the smallest node in its group. That node itself is omitted.

    ``members`` holds distinct (``bucket``, ``node``) pairs. ``fetch_contents`` takes a materialized table of nodes
    and adds the columns that ``make_comparator`` needs. It only receives nodes that share a bucket.

    Pass ``n_bytes``, the size of a fetched row, when most pairs are cheaper to reject than to shuffle. Unless the
    session configures the nodes per tile, each bucket is then shuffled once and split only to fit in memory.
    """
    configured_tile_size = members.sparkSession.conf.get(TILE_NODES_SETTING, None)
    tile_size = int(configured_tile_size or DEFAULT_TILE_NODES)
    weight, capacity = (
        (F.lit(1), tile_size)
        if configured_tile_size or n_bytes is None
        else (n_bytes, TILE_BYTES)
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("head"), F.count("*").alias("n_members")
    )
    candidates = materialize(
        members.join(materialize(buckets.filter("n_members > 1")), "bucket")
    )
    contents = materialize(
        fetch_contents(materialize(candidates.select("node").distinct()))
    )

    def compute_groups(jobs: DataFrame) -> DataFrame:
        sorted_jobs = jobs.repartition(
            get_shuffle_partitions(jobs), "job"
        ).sortWithinPartitions("job", "side")
        return find_connected_components(
            materialize(
                map_batches(
                    sorted_jobs,
                    lambda rows: _run_comparison_jobs(rows, make_comparator),
                    "a bigint, b bigint",
                )
            ),
            materialize,
        )

    non_heads = candidates.filter("node != head")
    first_pass = compute_groups(
        _build_head_comparison_jobs(non_heads, tile_size).join(contents, "node")
    )
    weighted_nodes = with_labels(
        contents.select("node", F.least(weight, F.lit(capacity)).alias("weight")),
        first_pass,
    )
    tiled = _assign_tiles(
        materialize(with_labels(non_heads.filter("n_members > 2"), weighted_nodes)),
        capacity,
        materialize,
    )
    second_pass = compute_groups(_build_cross_group_jobs(tiled, contents))
    relabelled = with_labels(
        first_pass.selectExpr("node AS member", "label AS node"), second_pass
    )
    return materialize(
        relabelled.selectExpr("member AS node", "label").union(second_pass)
    )


def with_labels(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each row's ``label`` from ``groups``, defaulting to the row's own ``node``."""
    return rows.join(groups, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return (``node``, ``label``) rows for a materialized table of edges from ``a`` to ``b``.

    Each task contracts a bounded number of edges to star graphs. Joins then only resolve nodes that span partitions.
    """
    n_partitions = (
        edges.count()
        // int(edges.sparkSession.conf.get(TASK_LINKS_SETTING, str(DEFAULT_TASK_LINKS)))
        + 1
    )
    stars = materialize(
        map_batches(
            edges.repartition(n_partitions),
            _contract_to_stars,
            "node bigint, label bigint",
        )
    )
    if n_partitions == 1:
        return stars
    return materialize(connected_components(stars.toDF("a", "b")).toDF("node", "label"))


def merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components along ``edges`` and return each row's root, the smallest row index in its component.

    ``roots`` holds the current roots. It is mutated and should not be reused.
    """
    edges = roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def batch_pairs(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer chunks of pairs into batches large enough to compare in bulk."""
    buffer, n_buffered = [], 0
    for pairs in chunks:
        buffer.append(pairs)
        if (n_buffered := n_buffered + pairs.shape[1]) >= BULK_PAIRS:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def in_waves(pairs: np.ndarray) -> Iterator[np.ndarray]:
    """Split pairs into rounds with progressively more pairs per right-hand row.

    The first few pairs connect most similar rows, so the remaining comparisons can often be skipped.
    """
    pairs = pairs[:, np.argsort(pairs[1], kind="stable")]
    ranks = np.arange(pairs.shape[1]) - np.searchsorted(pairs[1], pairs[1])
    round_ids = np.searchsorted(WAVE_STARTS, ranks, "right")
    return (pairs[:, round_ids == i] for i in range(round_ids.max(initial=-1) + 1))


def _build_head_comparison_jobs(non_heads: DataFrame, tile_size: int) -> DataFrame:
    """Build one job per bucket head and tile of other members. Pairs that share several buckets are compared once."""
    pairs = non_heads.groupBy("head", "node").agg(
        F.ceil(F.max("n_members") / tile_size).alias("n_tiles")
    )
    sides = F.expr("stack(2, 0, head, 1, node) AS (side, node)")
    jobs = pairs.select(
        F.xxhash64("head", F.pmod(F.xxhash64("node"), "n_tiles")).alias("job"), sides
    ).distinct()
    return jobs.withColumn("label", F.col("node"))


def _assign_tiles(
    labelled: DataFrame, capacity: int, materialize: Materializer
) -> DataFrame:
    """Assign each member of a multi-label bucket to a ``tile`` with a total ``weight`` of about ``capacity``.

    Members outside the bucket's largest group fill the first ``n_stray_tiles`` tiles, each of which is compared with
    itself and every later tile. The largest group fills the remaining tiles, which are never compared with each other.
    """
    group_weights = (
        labelled.groupBy("bucket", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
    )
    bucket_stats = group_weights.agg(
        F.max_by("label", "weight").alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / capacity).alias("n_stray_tiles"),
        F.ceil(F.max("weight") / capacity).alias("n_group_tiles"),
        (F.sum("weight") <= capacity).alias("is_small"),
    )
    return labelled.join(
        materialize(bucket_stats.filter("n_stray_tiles > 0")), "bucket"
    ).selectExpr(
        "bucket",
        "node",
        "label",
        """CASE WHEN is_small THEN 0
            WHEN label = largest THEN n_stray_tiles + pmod(xxhash64(node), n_group_tiles)
            ELSE pmod(xxhash64(node), n_stray_tiles) END AS tile""",
        "if(is_small, 1, n_stray_tiles + if(label = largest, 0, n_group_tiles)) AS n_partners",
    )


def _build_cross_group_jobs(tiled: DataFrame, contents: DataFrame) -> DataFrame:
    """Build jobs covering all pairs of bucket members with different labels. Each member is looked up only once."""
    replicated = tiled.join(contents, "node").withColumn(
        "partner", F.expr("explode(sequence(0L, n_partners - 1))")
    )
    job_id = F.xxhash64(
        "bucket", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    return replicated.select(
        job_id.alias("job"),
        F.expr("int(tile > partner) AS side"),
        "label",
        *contents.columns,
    )


def _run_comparison_jobs(
    batches: Iterator[pa.RecordBatch],
    make_comparator: Callable[[pa.RecordBatch], PairComparator],
) -> Iterator[pa.RecordBatch]:
    """Yield edges between labels. Each job compares its two sides, or all pairs of rows if it has only one side."""
    for batch in rebatch_by_key(batches, "job"):
        sides, offsets = batch["side"].to_numpy(), [
            *find_run_starts(batch["job"].to_numpy()).tolist(),
            len(batch),
        ]
        jobs = [
            (start, end - int(sides[start:end].sum()), end)
            for start, end in itertools.pairwise(offsets)
        ]
        edges = make_comparator(batch).links(jobs, batch["label"].to_numpy().copy())
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest node in its component, using only this partition's edges."""
    edge_chunks = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_chunks:
        return
    nodes, edges = np.unique(np.concatenate(edge_chunks, axis=1), return_inverse=True)
    roots = merge_components(np.arange(len(nodes)), edges)
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        [nodes[is_non_root], nodes[roots[is_non_root]]], ["node", "label"]
    )
