"""Counts map analysis: variability, source detection, background estimation and exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.grid import (
    TENTH_DEGREE_NAMES,
    WRAPPED_DEGREE_GRID,
    WRAPPED_TENTH_DEGREE_GRID,
)
from skytally.operators import exposure, regions, sky_maps, variability
from skytally.operators.blocks import deconvolve
from skytally.operators.colours import count_bands
from skytally.operators.counts import count_by_cell
from skytally.operators.quadtree import build_adaptive_cells
from skytally.sources.tables import read_photons, read_table


def rolling_four_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling four-week counts and the week-over-week change for each cell.

    Single weeks are noisy and cumulative totals barely change; a four-week window shows recent brightness. Weeks
    without photons count as zero and are not skipped.
    """
    return variability.compute_rolling_counts(
        count_by_cell(read_photons(spark, data_dir), by=["week_no"])
    )


def brightest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 brightest cells per week and colour band, with their share of the band total.

    Intended as a summary to review after a run. Ties are broken by sky order.
    """
    return variability.rank_brightest_cells(
        count_bands(read_photons(spark, data_dir), by=["week_no"])
    )


def flaring_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cells that are significantly brighter in one week than in the others.

    A flare has at least five photons and is at least five Poisson standard deviations above the cell's mean over
    the other weeks, so steady sources are excluded regardless of brightness.
    """
    return variability.detect_flares(
        count_by_cell(read_photons(spark, data_dir), by=["week_no"])
    )


def smoothed_sky_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the one-degree map, returning both counts and photons per square degree.

    The 5x5 binomial kernel reduces counting noise, and normalising by area makes the small cells near the poles
    comparable with the others. Empty cells are included.
    """
    return sky_maps.smoothed(
        count_by_cell(read_photons(spark, data_dir), WRAPPED_DEGREE_GRID)
    )


def source_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-degree cells that are local maxima and significantly above the local background.

    The background is estimated from the neighbours two and three cells away, so the detection threshold is higher
    in the galactic plane than in faint regions.
    """
    return sky_maps.find_significant_peaks(
        count_by_cell(read_photons(spark, data_dir), WRAPPED_DEGREE_GRID)
    )


def clipped_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the diffuse background of each ten-degree tile, using sigma clipping to exclude sources.

    A single source would dominate an unclipped mean. Cells more than three standard deviations above the mean are
    removed iteratively until convergence.
    """
    return sky_maps.estimate_tile_backgrounds(read_photons(spark, data_dir))


def bright_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of tenth-degree cells with at least twice the mean count.

    Each region is identified by its brightest cell. ``n_cells`` distinguishes point-like from extended sources.
    """
    return regions.find_regions(
        regions.filter_bright_cells(_load_fine_map(spark, data_dir))
    ).withColumnsRenamed(TENTH_DEGREE_NAMES)


def peak_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tenth-degree cell to a local peak by hill climbing.

    Nearby sources merge into one bright region, but each keeps its own peak and basin.
    """
    return regions.find_basins(_load_fine_map(spark, data_dir)).withColumnsRenamed(
        TENTH_DEGREE_NAMES
    )


def deconvolved_sky_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deconvolve the detector's point spread function from the tenth-degree map.

    Five Richardson-Lucy iterations move counts toward the peaks while preserving the total.
    """
    return deconvolve(_load_fine_map(spark, data_dir)).withColumnsRenamed(
        TENTH_DEGREE_NAMES
    )


def adaptive_sky_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quadtree grid with small cells where photons are dense and large cells where they are sparse.

    No single precision suits both bright sources and faint regions. Cells are split recursively until their photon
    count is low enough, and every photon is counted in exactly one leaf cell.
    """
    return build_adaptive_cells(read_photons(spark, data_dir))


def good_time_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily photon rates within good time intervals, per second of live time.

    Normalising by live time corrects for downtime, which lowers a day's raw count. Photons in overlapping intervals
    are counted only once.
    """
    return exposure.compute_daily_rates(
        read_photons(spark, data_dir), read_table(spark, data_dir, "pointing_history")
    )


def exposure_corrected_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ten-degree tile's photon rate within good time intervals, per second of exposure.

    Raw counts depend on detector pointing as much as on sky brightness.
    """
    return exposure.compute_tile_rates(
        read_photons(spark, data_dir), read_table(spark, data_dir, "pointing_history")
    )


def _load_fine_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_cell(read_photons(spark, data_dir), WRAPPED_TENTH_DEGREE_GRID)
