"""Iterative neighbourhood operations on a high-resolution map with a single shuffle.

The map is partitioned into fixed-size square blocks. Each block also receives a margin (halo) of cells
from adjacent blocks, wide enough that results for its interior cells exactly match those on the full map.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.functions.grid import WRAPPED_TENTH_DEGREE_GRID, Grid
from skytally.operators.sky_maps import BLUR_RADIUS, BLUR_WEIGHTS

# Evenly divides the number of cells in 360 degrees at every grid precision.
BLOCK_SIDE = 180


@dataclass(frozen=True)
class Block:
    """Non-empty cells of a block and its margin, sorted by ``cell_id``. ``x`` and ``y`` are offsets from its corner."""

    cell_id: np.ndarray
    n_photons: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @property
    def depth(self) -> np.ndarray:
        """Distance in cells from the block's edge: 0 for its outermost cells and negative in the margin."""
        return np.minimum.reduce(
            [self.x, self.y, BLOCK_SIDE - 1 - self.x, BLOCK_SIDE - 1 - self.y]
        )

    def neighbours(self, radius: int) -> np.ndarray:
        """Return the indices of each cell's square neighbourhood in row-major order, with -1 for missing cells."""
        x = self.x - self.x.min() + radius
        y = self.y - self.y.min() + radius
        index = np.full((y.max() + radius + 1, x.max() + radius + 1), -1)
        index[y, x] = np.arange(len(x))
        d_y, d_x = np.mgrid[-radius : radius + 1, -radius : radius + 1].reshape(2, -1)
        return index[y[:, None] + d_y, x[:, None] + d_x]


def map_blocks(
    counts: DataFrame,
    grid: Grid,
    margin: int,
    func: Callable[[Block], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every block of a count map on a wrapping grid. It must return the columns of ``schema``."""
    if not grid.wrap:
        raise ValueError("blocks need a grid whose right ascension wraps around")
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def explode_block_indices(column: str) -> Column:
        return F.explode(
            F.sequence(
                *(
                    F.floor((F.col(column) + offset) / BLOCK_SIDE)
                    for offset in (-margin, margin)
                )
            )
        )

    def process_block(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell_id")
        block = Block(
            *(cells[name].to_numpy() for name in ("cell_id", "n_photons", "x", "y"))
        )
        return pa.table(dict(func(block)), schema=result_schema)

    exploded = counts.withColumn("across", explode_block_indices("cell_ra")).withColumn(
        "up", explode_block_indices("cell_dec")
    )
    block_cells = exploded.select(
        F.pmod("across", F.lit(grid.full_circle // BLOCK_SIDE)).alias("block_ra"),
        F.col("up").alias("block_dec"),
        grid.cell_id().alias("cell_id"),
        "n_photons",
        (F.col("cell_ra") - F.col("across") * BLOCK_SIDE).alias("x"),
        (F.col("cell_dec") - F.col("up") * BLOCK_SIDE).alias("y"),
    )
    return block_cells.groupBy("block_ra", "block_dec").applyInArrow(
        process_block, schema
    )


def deconvolve(
    counts: DataFrame, grid: Grid = WRAPPED_TENTH_DEGREE_GRID, n_iterations: int = 5
) -> DataFrame:
    """Compute each cell's ``sharpened`` count by Richardson-Lucy deconvolution with the binomial blur kernel."""
    kernel = np.outer(BLUR_WEIGHTS, BLUR_WEIGHTS).ravel() / sum(BLUR_WEIGHTS) ** 2

    def deconvolve_block(block: Block) -> dict[str, np.ndarray]:
        neighbour_idx = block.neighbours(BLUR_RADIUS)

        def blur(values: np.ndarray) -> np.ndarray:
            return np.einsum("ij,j->i", np.append(values, 0.0)[neighbour_idx], kernel)

        estimate = block.n_photons.astype(float)
        for _ in range(n_iterations):
            estimate *= blur(block.n_photons / blur(estimate))
        interior = block.depth >= 0
        return {
            "cell_id": block.cell_id[interior],
            "n_photons": block.n_photons[interior],
            "sharpened": estimate[interior],
        }

    margin = 2 * BLUR_RADIUS * n_iterations
    cells = map_blocks(
        counts,
        grid,
        margin,
        deconvolve_block,
        "cell_id bigint, n_photons bigint, sharpened double",
    )
    return cells.select(*grid.cell_of_id("cell_id"), "n_photons", "sharpened")
