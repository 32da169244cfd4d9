"""Neighbourhood operations on a count map whose right ascension wraps around.

Each cell's count is exploded to its few neighbours and combined in a single aggregation, so the cost
scales with the number of cells rather than the number of photons.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.grid import (
    CELL_COLUMNS,
    TILE_COLUMNS,
    TILE_DEGREES,
    WRAPPED_DEGREE_GRID,
    Grid,
    build_tile_grid,
    tile,
)
from skytally.functions.quality import is_valid_photon

# Binomial blur kernel weights along one axis.
BLUR_WEIGHTS = (1, 4, 6, 4, 1)
BLUR_RADIUS = len(BLUR_WEIGHTS) // 2


def explode_to_neighbours(cells: DataFrame, grid: Grid, radius: int) -> DataFrame:
    """Replicate each row to every cell within ``radius`` steps, adding the offsets ``d_ra`` and ``d_dec``."""
    offsets = range(-radius, radius + 1)
    offsets_sql = ", ".join(
        f"({d_ra} AS d_ra, {d_dec} AS d_dec)" for d_ra in offsets for d_dec in offsets
    )
    target_coords = {
        "cell_ra": F.pmod(F.col("cell_ra") + F.col("d_ra"), F.lit(grid.full_circle)),
        "cell_dec": F.col("cell_dec") + F.col("d_dec"),
    }
    exploded = cells.selectExpr("*", f"inline(array({offsets_sql}))").withColumns(
        target_coords
    )
    return exploded.filter(F.abs("cell_dec") <= grid.pole)


def cell_area(grid: Grid) -> Column:
    """Return a cell's area in square degrees. Polar cells are half the height of the others."""
    top = F.least(F.lit(90.0), (F.col("cell_dec") + 0.5) / grid.scale)
    bottom = F.greatest(F.lit(-90.0), (F.col("cell_dec") - 0.5) / grid.scale)
    return (
        math.degrees(1)
        / grid.scale
        * (F.sin(F.radians(top)) - F.sin(F.radians(bottom)))
    )


def smoothed(counts: DataFrame, grid: Grid = WRAPPED_DEGREE_GRID) -> DataFrame:
    """Return every grid cell with its raw count, smoothed count and smoothed count per square degree."""
    weights = F.lit(list(BLUR_WEIGHTS))
    weight = (
        weights[F.col("d_ra") + BLUR_RADIUS] * weights[F.col("d_dec") + BLUR_RADIUS]
    )
    contributions = explode_to_neighbours(counts, grid, BLUR_RADIUS).select(
        *CELL_COLUMNS,
        F.expr("if(d_ra = 0 AND d_dec = 0, n_photons, 0) AS own"),
        (F.col("n_photons") * weight).alias("weighted"),
    )
    zero_rows = grid.all_cells(counts.sparkSession).selectExpr(
        "*", "0L AS own", "0L AS weighted"
    )
    return (
        contributions.unionByName(zero_rows)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("own").alias("n_photons"),
            (F.sum("weighted") / sum(BLUR_WEIGHTS) ** 2).alias("smoothed"),
        )
        .withColumn("per_sq_deg", F.col("smoothed") / cell_area(grid))
    )


def find_significant_peaks(
    counts: DataFrame,
    grid: Grid = WRAPPED_DEGREE_GRID,
    min_photons: int = 5,
    min_score: float = 5.0,
    ring: int = 3,
) -> DataFrame:
    """Find 3x3 local maxima that significantly exceed the background of the cells 2 to ``ring`` steps away.

    Ties between neighbours resolve to the first cell in sky order.
    """

    def count_cells_within(radius: int) -> Column:
        n_clipped_rows = F.greatest(F.abs("cell_dec") + radius - grid.pole, F.lit(0))
        return (2 * radius + 1) * (2 * radius + 1 - n_clipped_rows)

    def value_or_zero(condition: Column, value: Column) -> Column:
        return F.when(condition, value).otherwise(0)

    count = F.col("n_photons")
    distance = F.greatest(F.abs("d_ra"), F.abs("d_dec"))
    min_peak_count = count + (F.col("sender") < grid.cell_id()).cast("int")
    neighbourhood_stats = (
        explode_to_neighbours(counts.withColumn("sender", grid.cell_id()), grid, ring)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum(value_or_zero(distance == 0, count)).alias("n_photons"),
            F.max(value_or_zero(distance == 1, min_peak_count)).alias("needed"),
            F.sum(value_or_zero(distance > 1, count)).alias("n_ring"),
        )
    )
    background = (F.col("n_ring") + 1) / (
        count_cells_within(ring) - count_cells_within(1)
    )
    score = (count - background) / F.sqrt(background)
    peaks = neighbourhood_stats.filter(
        (count >= F.col("needed")) & (count >= min_photons) & (score >= min_score)
    )
    return peaks.select(
        *CELL_COLUMNS, count, background.alias("background"), score.alias("score")
    )


def estimate_tile_backgrounds(photons: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Return each ten-degree tile's mean count per one-degree cell, after iteratively sigma-clipping bright cells."""
    cells = (
        photons.filter(is_valid_photon())
        .groupBy(*(c.alias(name) for name, c in tile(1).items()))
        .count()
    )
    tile_cols = [
        F.floor(F.col(name) / TILE_DEGREES).cast("int").alias(name)
        for name in TILE_COLUMNS
    ]
    tile_counts = cells.select(*tile_cols, "count").unionByName(
        build_tile_grid(photons.sparkSession), True
    )

    @F.arrow_udf(
        "n_kept int, background double, n_clipped_photons bigint, n_rounds int"
    )
    def clip(tiles: pa.Array) -> pa.Array:
        padded = (
            pc.list_slice(tiles, 0, TILE_DEGREES**2, return_fixed_size_list=True)
            .flatten()
            .fill_null(0)
        )
        return _sigma_clip(padded.to_numpy().reshape(len(tiles), -1), n_sigma)

    return (
        tile_counts.groupBy(*TILE_COLUMNS)
        .agg(clip(F.collect_list("count")).alias("clipped"))
        .select(*TILE_COLUMNS, "clipped.*")
    )


def _sigma_clip(counts: np.ndarray, n_sigma: int) -> pa.StructArray:
    """Sigma-clip all rows at once, using exact integer arithmetic so that counts equal to the threshold are kept."""
    values = counts.T.astype(object)
    keep_mask = np.ones(counts.T.shape, bool)
    n_passes = np.zeros(len(counts), np.int32)
    while True:
        n = keep_mask.sum(axis=0)
        total = (values * keep_mask).sum(axis=0)
        scaled_variance = np.maximum(
            n * n, n * (values**2 * keep_mask).sum(axis=0) - total**2
        )
        is_outlier = keep_mask & (
            np.maximum(n * values - total, 0) ** 2 > n_sigma**2 * scaled_variance
        )
        if not is_outlier.any():
            break
        keep_mask &= ~is_outlier
        n_passes += is_outlier.any(axis=0)
    columns = [
        n.astype(np.int32),
        (total / n).astype(float),
        (counts.T * ~keep_mask).sum(axis=0),
        n_passes,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_kept", "background", "n_clipped_photons", "n_rounds"]
    )
