"""K-means clustering of sky cells by energy spectrum."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS, DEGREE_GRID, Grid
from skytally.storage.workspace import checkpointed

FRACTION_EDGES_MEV = (300.0, 1000.0, 10_000.0)


def compute_energy_fractions(
    photons: DataFrame,
    edges: Sequence[float] = FRACTION_EDGES_MEV,
    grid: Grid = DEGREE_GRID,
    min_photons: int = 5,
) -> DataFrame:
    """Return the photon fraction per energy range (``share_0``, ...) for each cell with at least ``min_photons``."""
    energy, count = F.col("energy_mev"), F.count("*")
    fractions = [
        (F.count_if((energy >= start) & (energy < end)) / count).alias(f"share_{k}")
        for k, (start, end) in enumerate(pairwise([-math.inf, *edges, math.inf]))
    ]
    cells = (
        grid.place(photons)
        .groupBy(*CELL_COLUMNS)
        .agg(count.alias("n_photons"), *fractions)
    )
    return cells.filter(F.col("n_photons") >= min_photons)


def with_cluster(cells: DataFrame, n_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Add ``cluster_no`` to the output of ``compute_energy_fractions``. Cells are not weighted by brightness."""
    cells = checkpointed(cells)
    if cells.isEmpty():
        return cells.withColumn("cluster_no", F.lit(0))
    feature_columns = [name for name in cells.columns if name.startswith("share_")]
    features = cells.withColumn("features", array_to_vector(F.array(feature_columns)))
    model = KMeans(
        k=n_clusters, predictionCol="cluster_no", maxIter=200, tol=1e-3, seed=seed
    ).fit(features)
    return model.transform(features).drop("features")
