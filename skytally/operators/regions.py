"""Cluster the cells of a fine-grained count map into sources.

Each block of the map is processed by a single task. Only links that cross block boundaries need iterative
joins, so chains of any length are resolved exactly in a few passes over a small table.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.grid import WRAPPED_TENTH_DEGREE_GRID, Grid
from skytally.operators.blocks import Block, map_blocks
from skytally.operators.graphs import (
    advance_pointers,
    connected_components,
    resolve_roots,
)
from skytally.storage.workspace import checkpointed

PEAK_KEY = ("peak_ra", "peak_dec")


def filter_bright_cells(counts: DataFrame, mean_multiplier: int = 2) -> DataFrame:
    """Return cells whose count is at least ``mean_multiplier`` times the mean."""
    counts = checkpointed(counts)
    n_cells, n_photons = counts.agg(F.count("*"), F.sum("n_photons")).first()
    if n_cells == 0:
        return counts
    return counts.filter(
        F.col("n_photons") >= math.ceil(mean_multiplier * Fraction(n_photons, n_cells))
    )


def find_regions(
    counts: DataFrame, grid: Grid = WRAPPED_TENTH_DEGREE_GRID
) -> DataFrame:
    """Return the peak cell and totals of each connected region. Ties resolve to the first cell in sky order."""
    schema = "cell_id bigint, n_photons bigint, depth int, piece bigint"
    cells = checkpointed(map_blocks(counts, grid, 1, _label_components, schema))
    # A boundary cell appears in up to four blocks, so the local components containing it must be merged.
    min_label = F.min("piece").over(Window.partitionBy("cell_id"))
    boundary_edges = cells.filter(F.col("depth") <= 0).select(
        F.col("piece").alias("a"), min_label.alias("b")
    )
    components = connected_components(boundary_edges).withColumnRenamed("node", "piece")
    sort_key = F.struct((-F.col("n_photons")).alias("faintness"), "cell_id")
    local_regions = (
        cells.filter(F.col("depth") >= 0)
        .groupBy("piece")
        .agg(
            F.min(sort_key).alias("peak"),
            F.count("*").alias("n_cells"),
            F.sum("n_photons").alias("n_photons"),
        )
    )
    regions = (
        local_regions.join(components, "piece", "left")
        .groupBy(F.coalesce("component", "piece"))
        .agg(
            F.min("peak").alias("peak"),
            F.sum("n_cells").alias("n_cells"),
            F.sum("n_photons").alias("n_photons"),
        )
    )
    peak_photons = (-F.col("peak.faintness")).alias("peak_photons")
    return regions.select(
        *grid.cell_of_id("peak.cell_id", PEAK_KEY), peak_photons, "n_cells", "n_photons"
    )


def _label_components(block: Block) -> dict[str, np.ndarray]:
    """Label each connected component in a block with the ID of its first cell."""
    labels = np.arange(len(block.cell_id))
    neighbours = block.neighbours(1)
    neighbours = np.where(neighbours < 0, labels[:, None], neighbours)
    while not np.array_equal(min_labels := labels[neighbours].min(axis=1), labels):
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]
    return {
        "cell_id": block.cell_id,
        "n_photons": block.n_photons,
        "depth": block.depth,
        "piece": block.cell_id[labels],
    }


def find_basins(counts: DataFrame, grid: Grid = WRAPPED_TENTH_DEGREE_GRID) -> DataFrame:
    """Return each cell with the peak it reaches by steepest-ascent hill climbing and the path length ``n_steps``."""
    schema = (
        "node bigint, n_photons bigint, target bigint, n_steps int, left_block boolean"
    )
    cells = checkpointed(map_blocks(counts, grid, 1, _hill_climb, schema))
    entry_nodes = cells.filter("left_block").selectExpr("target AS node")
    pointers = (
        cells.filter(F.col("n_steps") > 0)
        .join(entry_nodes, "node", "left_semi")
        .select("node", "target", "n_steps")
    )
    resolved = advance_pointers(
        cells.filter("left_block"), resolve_roots(pointers)
    ).unionByName(cells.filter("NOT left_block"))
    return resolved.select(
        *grid.cell_of_id("node"),
        "n_photons",
        *grid.cell_of_id("target", PEAK_KEY),
        "n_steps",
    )


def _hill_climb(block: Block) -> dict[str, np.ndarray]:
    """Hill-climb from each cell in a block until reaching a peak or a cell in another block."""
    indices = np.arange(len(block.cell_id))
    is_owned = block.depth >= 0
    descending_order = np.argsort(-block.n_photons, kind="stable")
    rank = np.append(np.argsort(descending_order), len(indices))
    target = np.where(
        is_owned, descending_order[rank[block.neighbours(1)].min(axis=1)], indices
    )
    n_steps = (target != indices).astype(np.int32)
    while n_steps[target].any():
        n_steps = n_steps + n_steps[target]
        target = target[target]
    columns = {
        "node": block.cell_id,
        "n_photons": block.n_photons,
        "target": block.cell_id[target],
        "n_steps": n_steps,
        "left_block": ~is_owned[target],
    }
    return {name: values[is_owned] for name, values in columns.items()}
