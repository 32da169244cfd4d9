"""Approximate aggregations using bounded-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.energy import DEFAULT_BINS, EnergyBins
from skytally.functions.grid import (
    CELL_COLUMNS,
    DEGREE_GRID,
    TENTH_DEGREE_GRID,
    TILE_COLUMNS,
    Grid,
    build_tile_grid,
    tile,
)
from skytally.functions.quality import is_on_sky, is_valid_photon
from skytally.operators.counts import sum_by_key
from skytally.sources.tables import empty_table
from skytally.storage.workspace import checkpointed

# 2**14 HyperLogLog registers: 8 kB per sketch and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

_BINS_SCHEMA = "bin_no int, bin_start_mev double, bin_end_mev double, n_photons bigint"
_TOTAL_SENTINEL = -1
_PHOTONS_PER_MERGE = 2**20


def estimate_energy_quantiles(
    photons: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    grid: Grid = DEGREE_GRID,
    rank_error: float = 0.0025,
) -> DataFrame:
    """Return ``n_photons`` and energy percentiles (``p50`` etc.) per cell, within ``rank_error`` of the true rank."""
    quantiles = F.percentile_approx(
        "energy_mev",
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    cells = (
        grid.place(photons)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("n_photons"), quantiles.alias("quantiles"))
    )
    percentile_cols = [
        F.col("quantiles")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return cells.select(*CELL_COLUMNS, "n_photons", *percentile_cols)


def build_coverage_sketches(photons: DataFrame, grid: Grid) -> DataFrame:
    """Return ``n_photons`` and a HyperLogLog ``sketch`` of the occupied cells for each week."""
    sketch = F.hll_sketch_agg(grid.cell_id(), HLL_LOG_REGISTERS)
    return (
        grid.place(photons)
        .groupBy("week_no")
        .agg(F.count("*").alias("n_photons"), sketch.alias("sketch"))
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct cell counts using only the weekly sketches."""

    def estimate_cardinality(sketch_col: str) -> Column:
        # Union the sketch with itself: a fresh sketch's estimate depends on input order, but a union's does not.
        return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))

    cumulative = sketches.withColumn(
        "so_far", F.hll_union_agg("sketch").over(Window.orderBy("week_no"))
    )
    return cumulative.select(
        "week_no",
        "n_photons",
        estimate_cardinality("sketch").alias("cells_week"),
        estimate_cardinality("so_far").alias("cells_so_far"),
    )


def find_hot_cells(
    photons: DataFrame, threshold_divisor: int = 1000, grid: Grid = TENTH_DEGREE_GRID
) -> DataFrame:
    """Find all heavy-hitter cells (more than ``n_total / threshold_divisor`` photons) with their ``n_estimate``.

    Each task builds a Misra-Gries summary. The merged summaries undercount a cell by less than a quarter of the
    threshold and never overcount it (Agarwal et al., "Mergeable Summaries", 2012).
    """
    n_counters = 4 * threshold_divisor
    cell_ids = grid.place(photons).select(grid.cell_id().alias("cell_id"))
    summaries = cell_ids.mapInArrow(
        lambda batches: _build_misra_gries_summary(batches, n_counters),
        "cell_id bigint, n_estimate bigint",
    )
    estimates = checkpointed(sum_by_key(summaries, keys=["cell_id"]))
    n_total = estimates.agg(F.max("n_estimate")).first()[0] or 0
    hot_cells = estimates.filter(
        (F.col("cell_id") != _TOTAL_SENTINEL)
        & (F.col("n_estimate") * n_counters > 3 * n_total)
    )
    return hot_cells.select(
        *grid.cell_of_id("cell_id"),
        "n_estimate",
        F.lit(n_total).cast("long").alias("n_total"),
    )


def _build_misra_gries_summary(
    batches: Iterator[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``n_counters`` cell counters for one partition, plus its exact total keyed by ``_TOTAL_SENTINEL``."""
    tracked_ids = np.empty(0, np.int64)
    counters = np.empty(0, np.int64)
    total = 0
    for batch_ids in _coalesce_batches(batches):
        total += len(batch_ids)
        merged_ids, counts = np.unique(
            np.append(batch_ids, tracked_ids), return_counts=True
        )
        counts[np.searchsorted(merged_ids, tracked_ids)] += counters - 1
        if len(merged_ids) > n_counters:
            counts -= np.partition(counts, -n_counters - 1)[-n_counters - 1]
        tracked_ids = merged_ids[counts > 0]
        counters = counts[counts > 0]
    yield pa.record_batch(
        {
            "cell_id": np.append(tracked_ids, _TOTAL_SENTINEL),
            "n_estimate": np.append(counters, total),
        }
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    pending: list[np.ndarray] = []
    for batch in batches:
        pending.append(batch["cell_id"].to_numpy())
        if sum(map(len, pending)) >= _PHOTONS_PER_MERGE:
            yield np.concatenate(pending)
            pending = []
    if pending:
        yield np.concatenate(pending)


def sample_deterministically(
    df: DataFrame, sampling_factor: int, seed: int = 0
) -> DataFrame:
    """Sample each row of a DataFrame read from Parquet with probability 1 / ``sampling_factor``.

    Sampling hashes the row's position in its file, so it is reproducible across clusters and retries.
    Unlike hashing the values, this samples duplicate rows independently.
    """
    row_id_cols = [
        df.metadataColumn("_metadata")[name]
        for name in ("file_name", "file_size", "row_index")
    ]
    return df.filter(
        F.pmod(F.xxhash64(F.lit(seed), *row_id_cols), F.lit(sampling_factor)) == 0
    )


def estimate_tile_counts(
    photons: DataFrame, sampling_factor: int = 20, seed: int = 0
) -> DataFrame:
    """Return the sampled and extrapolated photon counts per ten-degree tile, using a deterministic sample."""
    sampled = (
        sample_deterministically(photons, sampling_factor, seed)
        .filter(is_valid_photon())
        .withColumns(tile())
    )
    tiles = sum_by_key(
        sampled.selectExpr(*TILE_COLUMNS, "1L AS n_sampled"),
        build_tile_grid(photons.sparkSession).selectExpr(
            *TILE_COLUMNS, "0L AS n_sampled"
        ),
        keys=TILE_COLUMNS,
    )
    return tiles.withColumn("n_estimate", F.col("n_sampled") * sampling_factor)


def compute_quantile_bins(
    photons: DataFrame,
    n_bins: int = 40,
    energy_range: EnergyBins = DEFAULT_BINS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return approximately equal-frequency bins over ``energy_range``, with their exact counts."""
    energies = photons.filter(is_on_sky() & energy_range.covers()).select("energy_mev")
    bin_starts = energies.approxQuantile(
        "energy_mev", [k / n_bins for k in range(n_bins)], rank_error
    )
    if not bin_starts:
        return empty_table(photons.sparkSession, _BINS_SCHEMA)
    splits = bin_starts[1:]
    edges = F.lit([0.0, *splits, float(energy_range.count * energy_range.width)])
    counts = sum_by_key(
        energies.selectExpr(
            f"{_binary_search_sql(splits)} AS bin_no", "1L AS n_photons"
        ),
        photons.sparkSession.range(n_bins, numPartitions=1).selectExpr(
            "int(id) AS bin_no", "0L AS n_photons"
        ),
        keys=["bin_no"],
    )
    start = edges[F.col("bin_no")]
    end = edges[F.col("bin_no") + 1]
    return counts.select(
        "bin_no", start.alias("bin_start_mev"), end.alias("bin_end_mev"), "n_photons"
    )


def _binary_search_sql(splits: Sequence[float], offset: int = 0) -> str:
    """Build a binary-search SQL expression that counts the ascending ``splits`` at or below ``energy_mev``."""
    if not splits:
        return str(offset)
    mid = len(splits) // 2
    left_sql = _binary_search_sql(splits[:mid], offset)
    right_sql = _binary_search_sql(splits[mid + 1 :], offset + mid + 1)
    return f"if(energy_mev < {splits[mid]!r}D, {left_sql}, {right_sql})"
