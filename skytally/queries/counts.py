"""Photon counts and average energies by sky cell and energy bin, and their exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.energy import DEFAULT_BINS, EnergyBins
from skytally.functions.grid import DEGREE_GRID, TRUNCATED_DEGREE_GRID, Grid
from skytally.operators import counts
from skytally.operators.ordering import sort_in_sky_order
from skytally.plans import exports
from skytally.settings import SETTING_COLUMNS, Settings
from skytally.sources.tables import read_photons, write_table
from skytally.storage.workspace import new_scratch_path

ZOOM_PRECISIONS = (0, 1, 2)


def counts_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counts cube: photon counts per one-degree cell and energy bin.

    Totals, exports and images all derive from it. It uses long format and omits empty bins, because most cells
    populate only a few of the 40 bins.
    """
    return counts.count_by_bin(read_photons(spark, data_dir))


def photon_cells_and_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the truncated, rounded and tenth-degree cells and the energy bin to every photon row.

    Listings truncate positions while counts round them, so this shows a photon's cell under each scheme. No rows
    are dropped: invalid positions get null cells, and out-of-range energies get a null bin.
    """
    grids = {"trunc": TRUNCATED_DEGREE_GRID, "round": DEGREE_GRID, "fine": Grid(1)}
    return counts.tag_photons(read_photons(spark, data_dir), grids)


def weekly_average_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean energy per week and truncated one-degree cell, sorted in sky order.

    Gives an overview of where emission is hard or soft. Energies outside the bin range are included.
    """
    averages = counts.average_energy(
        read_photons(spark, data_dir), TRUNCATED_DEGREE_GRID, by=["week_no"]
    )
    return sort_in_sky_order(averages, TRUNCATED_DEGREE_GRID, by=["week_no"])


def average_energy_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean energy per tenth-degree cell across all weeks.

    This resolution separates a source from its surroundings. Photons are weighted equally, regardless of week.
    """
    grid = Grid(1)
    return grid.in_degrees(counts.average_energy(read_photons(spark, data_dir), grid))


def energy_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photons per week and labelled energy bin, including empty bins.

    ``n_at_or_above`` is the integral spectrum, which is less noisy than individual bins at high energy, where
    counts are low.
    """
    return counts.spectrum(read_photons(spark, data_dir))


def galactic_counts_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counts cube in galactic coordinates, where the galactic plane is horizontal.

    Coordinates are transformed per photon, before cell assignment. Transforming aggregated cells would cause
    striping artefacts.
    """
    return counts.count_by_galactic_cell(read_photons(spark, data_dir))


def equal_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counts cube on a HEALPix grid (nside 64, 49,152 pixels, RING ordering).

    Pixels have equal area, so counts are directly comparable across the sky. Common sky-map tools support this
    pixel numbering.
    """
    return counts.count_by_healpix(read_photons(spark, data_dir))


def sky_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty cells, per week and cumulatively, at three grid precisions.

    Shows how fine a grid the data to date can populate. The counts are exact. ``coverage`` is relative to a
    360 by 180 degree grid and can exceed 1, since both endpoints of each axis have cells.
    """
    return counts.coverage(read_photons(spark, data_dir), ZOOM_PRECISIONS)


def multi_resolution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counts cube at three zoom levels and write it partitioned by settings.

    All levels are computed in one scan. Each rounds the original position, since double rounding would put some
    photons in the wrong cell.
    """
    bin_columns = {
        "bin_width_mev": F.lit(DEFAULT_BINS.width),
        "max_energy_mev": F.lit(DEFAULT_BINS.maximum),
    }
    zoom_counts = counts.count_at_precisions(
        read_photons(spark, data_dir), ZOOM_PRECISIONS
    ).withColumns(bin_columns)
    return write_table(
        zoom_counts, new_scratch_path(spark, "zoom-levels"), by=SETTING_COLUMNS
    ).drop(*bin_columns)


def weekly_counts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export weekly counts per cell as CSV in sky order, with one column per bin.

    Spreadsheets and plotting tools expect this wide format. Late-arriving photons keep the week of their source
    file, and a cell with only out-of-range energies appears with zero counts.
    """
    return exports.export_weekly_counts(
        read_photons(spark, data_dir), new_scratch_path(spark, "weekly-counts")
    )


def weekly_counts_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export weekly counts with one row per exact position, labelled with rounded coordinates.

    Matches the layout of the archived exports, which existing tools expect. Summing the rows of each cell gives
    ``weekly_counts_export``.
    """
    return exports.export_weekly_position_counts(
        read_photons(spark, data_dir), new_scratch_path(spark, "weekly-counts")
    )


def uneven_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export counts in 30 GeV bins, where the last bin extends past the maximum energy.

    Columns and headers are derived from the settings. The last bin is not truncated, so all bins have equal width.
    """
    settings = Settings(bins=EnergyBins(width=30_000))
    return exports.export_counts(
        read_photons(spark, data_dir), new_scratch_path(spark, "counts"), settings
    )


def sky_ordered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export counts per hundredth-degree cell in sky order, with global row numbers.

    The grid has 648 million cells, too many for one file. Reading the part files in name order yields rows sorted
    by ``row_no``, which is contiguous.
    """
    output_dir = new_scratch_path(spark, "numbered-cells")
    return exports.export_numbered_cells(
        read_photons(spark, data_dir), output_dir, Settings(Grid(2))
    )
