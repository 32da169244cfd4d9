"""Build an adaptive quadtree sky grid that subdivides cells where photons are dense.

Counts never increase with depth, so a cell is a leaf exactly when its parent exceeds capacity and it does
not. This can be evaluated for several depths at once. The first scan resolves the top eight depths, and each
later scan resolves four more, using only photons in the few cells still over capacity. Each scan therefore
aggregates into a bounded number of cells, and its shuffle size does not grow with a task's input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.quality import is_valid_photon
from skytally.operators.counts import sum_by_key
from skytally.operators.joins import join_lookup
from skytally.storage.workspace import checkpointed

FIRST_SCAN_DEPTH = 8
DEPTHS_PER_SCAN = 4


def build_adaptive_cells(
    photons: DataFrame,
    min_capacity: int = 20,
    capacity_divisor: int = 10_000,
    max_depth: int = 16,
) -> DataFrame:
    """Return the leaf cells (``depth``, ``ix``, ``iy``) with their ``n_photons`` and ``average_energy``.

    A cell shallower than ``max_depth`` splits if its photon count exceeds both ``min_capacity`` and the
    total count divided by ``capacity_divisor``.
    """
    valid_photons = photons.filter(is_valid_photon())
    depth = min(FIRST_SCAN_DEPTH, max_depth)
    counts = checkpointed(_count_at_depth(valid_photons, depth))
    capacity = max(
        min_capacity,
        (counts.agg(F.sum("n_photons")).first()[0] or 0) // capacity_divisor,
    )
    leaf_dfs = [_select_leaf_cells(counts, range(depth + 1), capacity, max_depth)]
    while depth < max_depth:
        ix, iy = _cell_indices_at_depth(depth)
        cells_to_split = counts.filter(F.col("n_photons") > capacity).select(
            _cell_key(F.col("ix"), F.col("iy"))
        )
        # At most capacity_divisor cells can exceed capacity, which bounds the size of the lookup table.
        remaining = join_lookup(
            valid_photons.select("*", _cell_key(ix, iy)),
            cells_to_split,
            "cell",
            capacity_divisor,
            "left_semi",
        )
        depths = range(depth + 1, min(depth + DEPTHS_PER_SCAN, max_depth) + 1)
        depth = depths[-1]
        counts = (
            _count_at_depth(remaining, depth)
            if depth == max_depth
            else checkpointed(_count_at_depth(remaining, depth))
        )
        leaf_dfs.append(_select_leaf_cells(counts, depths, capacity, max_depth))
    cells = reduce(DataFrame.unionByName, leaf_dfs)
    return cells.selectExpr(
        "depth", "ix", "iy", "n_photons", "energy_sum / n_photons AS average_energy"
    )


def _cell_indices_at_depth(depth: int) -> list[Column]:
    cells_per_axis = 2**depth
    scaled_coords = (
        cells_per_axis * F.col("ra_deg") / 360,
        cells_per_axis * (F.col("dec_deg") + 90) / 180,
    )
    return [
        F.least(F.floor(coord), F.lit(cells_per_axis - 1)).try_cast("int")
        for coord in scaled_coords
    ]


def _cell_key(ix: Column, iy: Column) -> Column:
    return (F.shiftleft(iy.cast("long"), 32) + ix).alias("cell")


def _count_at_depth(photons: DataFrame, depth: int) -> DataFrame:
    ix, iy = _cell_indices_at_depth(depth)
    grouped = photons.groupBy(ix.alias("ix"), iy.alias("iy"))
    return grouped.agg(
        F.count("*").alias("n_photons"), F.sum("energy_mev").alias("energy_sum")
    )


def _select_leaf_cells(
    deepest_counts: DataFrame, depths: range, capacity: int, max_depth: int
) -> DataFrame:
    """Return the leaf cells at ``depths`` by rolling up the counts from the deepest level."""
    ancestors = deepest_counts.withColumn(
        "depth", F.explode(F.sequence(F.lit(depths[0]), F.lit(depths[-1])))
    )
    ancestors = ancestors.withColumns(
        {i: F.expr(f"shiftright({i}, {depths[-1]} - depth)") for i in ("ix", "iy")}
    )
    sibling_window = Window.partitionBy(
        "depth", F.shiftright("ix", 1), F.shiftright("iy", 1)
    )
    cells = sum_by_key(ancestors, keys=["depth", "ix", "iy"]).withColumn(
        "in_parent", F.sum("n_photons").over(sibling_window)
    )
    is_in_tree = (F.col("depth") == 0) | (F.col("in_parent") > capacity)
    return cells.filter(
        is_in_tree & ((F.col("n_photons") <= capacity) | (F.col("depth") == max_depth))
    )
