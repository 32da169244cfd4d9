"""Photon count and average-energy aggregations by sky cell and energy bin.

These are all hash aggregations with a map-side combine, so they tolerate skew: even a cell with a third of all
photons shuffles only one row per task. ``by`` lists additional grouping columns, usually ``week_no``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.energy import DEFAULT_BINS, EnergyBins
from skytally.functions.equal_area import healpix_pixel
from skytally.functions.grid import (
    CELL_COLUMNS,
    DEGREE_GRID,
    EXACT_POSITIONS,
    CELL_SORT_COLUMNS,
    Grid,
)
from skytally.functions.quality import is_on_sky, is_valid_photon
from skytally.functions.sphere import to_galactic
from skytally.operators.wide import pivot_bins, pivot_sparse_bins
from skytally.settings import DEFAULT_SETTINGS, Settings

SQUARE_DEGREE_CELLS = 360 * 180
TASK_POSITIONS_SETTING = "spark.skytally.counts.positionsPerTask"
DEFAULT_TASK_POSITIONS = 500_000


def tag_photons(
    photons: DataFrame, grids: Mapping[str, Grid], bins: EnergyBins = DEFAULT_BINS
) -> DataFrame:
    """Add each grid's cell (``<name>_ra``, ``<name>_dec``, in degrees) and the energy bin; null where undefined."""
    cell_columns = {}
    for name, grid in grids.items():
        for axis, cell_index in zip(("ra", "dec"), grid.cell().values()):
            cell_columns[f"{name}_{axis}"] = F.when(
                is_on_sky(), grid.degrees(cell_index)
            )
    return photons.withColumns({**cell_columns, "bin_no": bins.number()}).withColumns(
        bins.bounds()
    )


def count_by_cell(
    photons: DataFrame, grid: Grid = DEGREE_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_photons`` per cell, across all energies."""
    return (
        grid.place(photons)
        .groupBy(*by, *CELL_COLUMNS)
        .agg(F.count("*").alias("n_photons"))
    )


def average_energy(
    photons: DataFrame, grid: Grid = DEGREE_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_photons`` and ``average_energy`` per cell."""
    by_cell = grid.place(photons).groupBy(*by, *CELL_COLUMNS)
    return by_cell.agg(
        F.count("*").alias("n_photons"), F.avg("energy_mev").alias("average_energy")
    )


def count_by_bin(
    photons: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
    keep_unbinned: bool = False,
) -> DataFrame:
    """Count per cell and bin in long format. ``keep_unbinned`` counts photons outside all bins under a null ``bin_no``."""
    with_cells = settings.grid.place(
        photons if keep_unbinned else photons.filter(settings.bins.covers())
    )
    return with_cells.groupBy(
        *by, *CELL_COLUMNS, settings.bins.number().alias("bin_no")
    ).agg(F.count("*").alias("n_photons"))


def build_wide_counts(
    photons: DataFrame, settings: Settings = DEFAULT_SETTINGS, by: Sequence[str] = ()
) -> DataFrame:
    """Return wide-format counts in sky order. A cell with only unbinned photons gets a row of zeros."""
    return pivot_bins(
        count_by_bin(photons, settings, by, keep_unbinned=True), settings, by
    )


def build_wide_position_counts(
    photons: DataFrame, settings: Settings = DEFAULT_SETTINGS, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``build_wide_counts``, but with one row per exact position (``ra_deg``, ``dec_deg``), so cells can repeat.

    The row count is not bounded by the grid size, so the number of tasks scales with the photon count.
    """
    counts = count_by_bin(
        photons, Settings(EXACT_POSITIONS, settings.bins), by, keep_unbinned=True
    )
    positions = counts.withColumnsRenamed({"cell_ra": "ra_deg", "cell_dec": "dec_deg"})
    spark = photons.sparkSession
    n_tasks = (
        photons.count()
        // int(spark.conf.get(TASK_POSITIONS_SETTING, str(DEFAULT_TASK_POSITIONS)))
        + 1
    )
    n_tasks = max(n_tasks, spark.sparkContext.defaultParallelism)
    position_keys = ["dec_deg", "ra_deg"]
    wide = pivot_sparse_bins(
        positions.withColumns(settings.grid.cell()),
        [*by, *CELL_SORT_COLUMNS, *position_keys],
        n_tasks,
        settings.bins,
    )
    return wide.select(*by, *CELL_COLUMNS, *position_keys, *settings.bins.columns)


def sum_by_key(*dfs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union DataFrames with the same columns, group by ``keys`` and sum every other column."""
    unioned = reduce(DataFrame.unionByName, dfs)
    return unioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in unioned.columns if name not in keys)
    )


def pivot_counts_by_origin(counts_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Combine long-format counts into one column per origin, plus their sum ``n_total``."""
    keys = [*CELL_COLUMNS, "bin_no"]
    labelled = [
        counts.selectExpr(
            *keys,
            *(
                f"{'n_photons' if name == origin else '0L'} AS {name}"
                for name in counts_by_origin
            ),
        )
        for origin, counts in counts_by_origin.items()
    ]
    return sum_by_key(*labelled, keys=keys).withColumn(
        "n_total", F.expr(" + ".join(counts_by_origin))
    )


def spectrum(
    photons: DataFrame,
    bins: EnergyBins = DEFAULT_BINS,
    by: Sequence[str] = ("week_no",),
) -> DataFrame:
    """Return the all-sky count and cumulative ``n_at_or_above`` for every labelled bin, including empty bins."""
    counts = (
        photons.filter(is_valid_photon())
        .groupBy(*by, bins.number().alias("filled_bin"))
        .count()
    )
    in_bin = F.when(F.col("filled_bin") == F.col("bin_no"), F.col("count")).otherwise(0)
    at_or_above = F.when(
        F.col("filled_bin") >= F.col("bin_no"), F.col("count")
    ).otherwise(0)
    labels = {**bins.bounds(), "bin_label": bins.label()}
    return (
        counts.select("*", bins.every_number())
        .groupBy(*by, "bin_no")
        .agg(
            F.sum(in_bin).alias("n_photons"), F.sum(at_or_above).alias("n_at_or_above")
        )
        .withColumns(labels)
        .select(*by, "bin_no", *labels, "n_photons", "n_at_or_above")
    )


def count_at_precisions(
    photons: DataFrame, precisions: Sequence[int], bins: EnergyBins = DEFAULT_BINS
) -> DataFrame:
    """Compute long-format counts for each ``grid_precision`` in a single scan, with cell coordinates in degrees."""
    exploded = _explode_by_precision(photons.filter(bins.covers()), precisions)
    counts = exploded.groupBy(
        "grid_precision", *CELL_COLUMNS, bins.number().alias("bin_no")
    ).agg(F.count("*").alias("n_photons"))
    return counts.withColumns(
        {name: F.col(name) / F.pow(10.0, "grid_precision") for name in CELL_COLUMNS}
    )


def coverage(photons: DataFrame, precisions: Sequence[int]) -> DataFrame:
    """Return exact counts of non-empty cells per precision and week: weekly, newly seen and cumulative."""
    cell_weeks = (
        _explode_by_precision(photons, precisions)
        .select("grid_precision", *CELL_COLUMNS, "week_no")
        .distinct()
    )
    # Grouping sets compute each cell's first week and each week's cell count in one aggregation.
    by_cell = ["grid_precision", *CELL_COLUMNS]
    by_week = ["grid_precision", "week_no"]
    groups = cell_weeks.groupingSets([by_cell, by_week], *cell_weeks.columns).agg(
        F.min("week_no").alias("first_week"), F.count("*").alias("n_visits")
    )
    is_cell = F.isnotnull("cell_ra")
    weekly = groups.groupBy("grid_precision", F.col("first_week").alias("week_no")).agg(
        F.sum(F.when(~is_cell, F.col("n_visits"))).alias("n_cells"),
        F.count_if(is_cell).alias("n_new"),
    )
    cumulative_cells = F.sum("n_new").over(
        Window.partitionBy("grid_precision").orderBy("week_no")
    )
    nominal_cells = F.pow(100.0, "grid_precision").cast("long") * SQUARE_DEGREE_CELLS
    return weekly.withColumns(
        {
            "n_so_far": cumulative_cells,
            "n_nominal": nominal_cells,
            "coverage": cumulative_cells / nominal_cells,
        }
    )


def count_by_galactic_cell(
    photons: DataFrame, bins: EnergyBins = DEFAULT_BINS
) -> DataFrame:
    """Return long-format counts on a one-degree grid of galactic longitude and latitude, both rounded down."""
    longitude, latitude = to_galactic(F.col("ra_deg"), F.col("dec_deg"))
    cells = photons.filter(is_on_sky() & bins.covers()).select(
        F.floor(longitude).cast("int").alias("cell_lon"),
        F.least(F.floor(latitude), F.lit(89)).cast("int").alias("cell_lat"),
        bins.number().alias("bin_no"),
    )
    return cells.groupBy(cells.columns).agg(F.count("*").alias("n_photons"))


def count_by_healpix(
    photons: DataFrame, n_side: int = 64, bins: EnergyBins = DEFAULT_BINS
) -> DataFrame:
    """Return long-format counts per HEALPix ``pixel_no``. The default pixels are just under one degree across."""
    keys = healpix_pixel(n_side).alias("pixel_no"), bins.number().alias("bin_no")
    return (
        photons.filter(is_on_sky() & bins.covers())
        .groupBy(*keys)
        .agg(F.count("*").alias("n_photons"))
    )


def _explode_by_precision(photons: DataFrame, precisions: Sequence[int]) -> DataFrame:
    cell_structs = [
        F.struct(
            F.lit(p).alias("grid_precision"),
            *(cell_index.alias(name) for name, cell_index in Grid(p).cell().items()),
        )
        for p in precisions
    ]
    return photons.filter(is_valid_photon()).select(
        "*", F.inline(F.array(*cell_structs))
    )
