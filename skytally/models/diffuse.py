"""Model diffuse sky brightness by regressing each cell's log count on neighbourhood and position features."""

from __future__ import annotations

from itertools import pairwise

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS, WRAPPED_DEGREE_GRID, Grid
from skytally.functions.sphere import to_galactic
from skytally.operators.joins import fill_missing_counts
from skytally.operators.sky_maps import explode_to_neighbours
from skytally.storage.workspace import checkpointed

# Boundaries of the neighbour rings, as squared distances in grid steps.
RING_BOUNDS = (0, 1, 2, 8)
RING_REACH = 2
GALACTIC_BAND_WIDTHS_DEG = (2.0, 8.0)


def is_held_out() -> Column:
    """Flag one fifth of the cells as the holdout set, such that no two held-out cells are adjacent."""
    return (F.col("cell_ra") + 2 * F.col("cell_dec")) % 5 == 0


def predict_counts(counts: DataFrame, grid: Grid = WRAPPED_DEGREE_GRID) -> DataFrame:
    """Return every cell with its observed count, ``held_out`` flag and ``predicted`` count.

    To avoid leakage, features exclude the cell's own count and all held-out counts, and held-out cells are
    excluded from training.
    """
    cells = fill_missing_counts(
        counts, grid.all_cells(counts.sparkSession), ["n_photons"]
    )
    masked_cells = cells.withColumn(
        "known", F.when(~is_held_out(), F.log1p("n_photons"))
    )
    squared_distance = F.expr("d_ra * d_ra + d_dec * d_dec")
    ring_features = {
        f"ring_{k}": F.zeroifnull(
            F.avg(F.when(squared_distance.between(inner + 1, outer), F.col("known")))
        )
        for k, (inner, outer) in enumerate(pairwise(RING_BOUNDS))
    }
    neighbourhoods = explode_to_neighbours(masked_cells, grid, RING_REACH).groupBy(
        *CELL_COLUMNS
    )
    neighbourhoods = neighbourhoods.agg(
        F.max(F.when(squared_distance == 0, F.col("n_photons"))).alias("n_photons"),
        *(mean.alias(name) for name, mean in ring_features.items()),
    )
    ra, dec = (grid.degrees(F.col(name)) for name in CELL_COLUMNS)
    _, latitude = to_galactic(ra, dec)
    position_features = {
        f"band_{k}": F.exp(-0.5 * (latitude / width) ** 2)
        for k, width in enumerate(GALACTIC_BAND_WIDTHS_DEG)
    }
    position_features["area"] = F.cos(F.radians(dec))
    labelled = neighbourhoods.withColumns(
        {**position_features, "held_out": is_held_out(), "label": F.log1p("n_photons")}
    )
    examples = VectorAssembler(
        inputCols=[*ring_features, *position_features], outputCol="features"
    ).transform(checkpointed(labelled))
    model = LinearRegression(solver="normal", regParam=1e-6).fit(
        examples.filter("NOT held_out")
    )
    predicted = F.expm1(F.greatest("prediction", F.lit(0.0)))
    return model.transform(examples).select(
        *CELL_COLUMNS, "n_photons", "held_out", predicted.alias("predicted")
    )


def compute_held_out_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout MSE of ln(1 + count), and its variance as a mean-prediction baseline."""
    actual = F.log1p("n_photons")
    return predictions.filter("held_out").agg(
        F.count("*").alias("n_cells"),
        F.avg((F.log1p("predicted") - actual) ** 2).alias("mean_squared_error"),
        F.var_pop(actual).alias("variance"),
    )
