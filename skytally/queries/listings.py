"""Photon energy listings, built from photon data and archived listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.energy import EnergyBins
from skytally.functions.grid import CELL_COLUMNS, EXACT_POSITIONS, TRUNCATED_DEGREE_GRID
from skytally.operators.counts import count_by_bin
from skytally.operators.listings import (
    bin_energies,
    collect_energy_lists,
    paginate_energies,
    parse_listings,
)
from skytally.operators.wide import collect_bin_maps, merge_bin_maps
from skytally.plans.exports import export_weekly_listing
from skytally.settings import Settings
from skytally.sources.tables import read_photons, read_table
from skytally.storage.workspace import new_scratch_path

LISTING_SETTINGS = Settings(TRUNCATED_DEGREE_GRID)
ONE_GEV_BINS = EnergyBins(width=1000)


def weekly_energy_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export weekly energies per truncated cell as CSV in sky order, with one string column per bin.

    Unlike counts, a listing can be rebinned later. Energies are sorted ascending, semicolon-delimited, and
    round-trip to the same doubles.
    """
    return export_weekly_listing(
        read_photons(spark, data_dir),
        new_scratch_path(spark, "listings"),
        LISTING_SETTINGS,
    )


def paged_weekly_listing(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Export the weekly energy listing with long lists paginated across rows by a zero-based ``page_no``.

    Row size is bounded, so this layout scales to cells of any brightness. Concatenating a bin's pages in order
    gives its full list.
    """
    output_dir = new_scratch_path(spark, "listings")
    return export_weekly_listing(
        read_photons(spark, data_dir), output_dir, LISTING_SETTINGS, page_size
    )


def weekly_listing_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weekly energy listing with one row per exact position.

    Most archived listings use this layout. It preserves the full precision of both positions and energies.
    """
    output_dir = new_scratch_path(spark, "listings")
    listing = export_weekly_listing(
        read_photons(spark, data_dir), output_dir, Settings(EXACT_POSITIONS)
    )
    return listing.withColumnsRenamed({"cell_ra": "ra_deg", "cell_dec": "dec_deg"})


def energies_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the energies of each truncated cell and bin into an ascending array, for unbinned analyses.

    Arrays are not capped, so the largest must fit in one row. ``paged_energies_by_bin`` has no such limit.
    """
    return collect_energy_lists(
        bin_energies(read_photons(spark, data_dir), LISTING_SETTINGS)
    ).drop("n_weeks")


def paged_energies_by_bin(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Paginate the arrays of ``energies_by_bin``, for cells with too many photons to fit in one row.

    Concatenating a cell's pages in ``page_no`` order gives the full array, which no task ever materialises.
    """
    return paginate_energies(
        bin_energies(read_photons(spark, data_dir), LISTING_SETTINGS), page_size
    )


def merge_energy_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived weekly listings into one ascending array per cell and bin.

    The listings are the only remaining data for those weeks. Entries that are not finite numbers are dropped, and
    each energy keeps the bin of its source column.
    """
    listings = read_table(spark, data_dir, "archived_listings")
    return collect_energy_lists(
        parse_listings(listings, LISTING_SETTINGS, by=["week_no"])
    )


def rebin_energy_listings(
    spark: SparkSession, data_dir: str, bins: EnergyBins = ONE_GEV_BINS
) -> DataFrame:
    """Compute counts in finer bins from the archived listings, without the original photon data.

    Each energy is binned by its value, regardless of its source column.
    """
    energies = parse_listings(
        read_table(spark, data_dir, "archived_listings"), LISTING_SETTINGS
    )
    rebinned = energies.filter(bins.covers()).groupBy(
        *CELL_COLUMNS, bins.number().alias("bin_no")
    )
    return rebinned.agg(F.count("*").alias("n_photons"))


def sparse_cell_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archived listings and new photons into a sparse spectrum per cell.

    ``bin_nos`` holds the non-empty bins and ``counts`` their photon counts. One compact row per cell suits a viewer
    that shows the spectrum on hover.
    """
    archived_energies = parse_listings(
        read_table(spark, data_dir, "archived_listings"), LISTING_SETTINGS
    )
    archived_spectra = collect_bin_maps(
        archived_energies.groupBy(*CELL_COLUMNS, "bin_no").count(), "count"
    )
    new_spectra = collect_bin_maps(
        count_by_bin(read_photons(spark, data_dir), LISTING_SETTINGS), "n_photons"
    )
    entries = F.sort_array(F.map_entries("by_bin"))
    merged = merge_bin_maps(archived_spectra, new_spectra, lambda a, b: a + b)
    return merged.select(
        *CELL_COLUMNS, entries["key"].alias("bin_nos"), entries["value"].alias("counts")
    )
