"""Queries over circular marker regions: light curves, spectra and centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.models.change_points import fit_bayesian_blocks
from skytally.models.mixture import fit_central_sources
from skytally.models.periods import find_dominant_periods
from skytally.operators import circles
from skytally.operators.exposure import compute_weekly_marker_rates
from skytally.operators.nearest import count_by_nearest_marker
from skytally.plans.extracts import export_event_lists
from skytally.sources.photon_store import write_by_position
from skytally.sources.tables import read_photons, read_table
from skytally.storage.workspace import new_scratch_path


def marker_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photons per marker region and detection day.

    Every observed day has a row, which distinguishes zero counts from missing data. A photon is counted in every
    region that contains it.
    """
    return circles.compute_light_curves(*_read_photons_and_markers(spark, data_dir))


def marker_weekly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each marker's weekly count rate: photons in good time intervals per second of exposure.

    Unlike raw light curves, these rates are corrected for spacecraft pointing.
    """
    return compute_weekly_marker_rates(
        *_read_photons_and_markers(spark, data_dir),
        read_table(spark, data_dir, "pointing_history"),
    )


def marker_period_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dominant period in each marker's light curve, from twenty minutes to about seven months.

    Counts expected from exposure alone are subtracted first, so the orbital period is not detected in every source.
    Markers with fewer than ten photons in good time intervals, or with no exposure, are omitted.
    """
    return find_dominant_periods(
        *_read_photons_and_markers(spark, data_dir),
        read_table(spark, data_dir, "pointing_history"),
    )


def marker_photon_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each marker's photons in good time intervals as a numbered CSV event list for analysis tools.

    Photons are first stored by position, so additional regions can be extracted without a full scan.
    """
    folder = new_scratch_path(spark, "extracts")
    photons, markers = _read_photons_and_markers(spark, data_dir)
    stored_photons = write_by_position(photons, f"{folder}/photons")
    return export_event_lists(
        stored_photons,
        markers,
        read_table(spark, data_dir, "pointing_history"),
        f"{folder}/lists",
    )


def marker_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each marker's spectrum, with a background estimate from the surrounding annulus.

    The annulus extends to twice the marker radius, and its counts are scaled to the marker's area. The excess of
    ``n_inside`` over ``background`` is attributed to the source.
    """
    return circles.compute_spectra_with_background(
        *_read_photons_and_markers(spark, data_dir)
    )


def nearest_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each photon to its nearest marker, with no distance limit, and count photons per marker.

    Overlapping regions double-count photons, whereas ``n_nearest`` sums to the number of valid photons.
    """
    return count_by_nearest_marker(*_read_photons_and_markers(spark, data_dir))


def refine_marker_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recentre each marker on the centroid of the photons in its region.

    Markers are placed manually. Five mean-shift iterations move each one onto its source. Markers with no photons
    keep their position.
    """
    return circles.recentre_markers(*_read_photons_and_markers(spark, data_dir))


def light_curve_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each marker's daily counts into constant-rate Bayesian blocks to find when flares occur.

    The segmentation is globally optimal. A per-block penalty avoids overfitting to noise.
    """
    return fit_bayesian_blocks(
        circles.count_daily_photons(*_read_photons_and_markers(spark, data_dir))
    )


def marker_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the central source's mixture weight and width for each marker with at least ten photons.

    A small ``source_share`` suggests a marker with no source, and a large ``width_deg`` an extended source.
    """
    return fit_central_sources(*_read_photons_and_markers(spark, data_dir))


def _read_photons_and_markers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_photons(spark, data_dir), read_table(spark, data_dir, "sky_markers")
