"""Approximate queries and model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.grid import TENTH_DEGREE_NAMES, WRAPPED_DEGREE_GRID
from skytally.models import diffuse, marker_kinds, power_law, spectral_classes
from skytally.models.catalogue import fit_catalogue
from skytally.operators import sketches
from skytally.operators.counts import count_by_cell
from skytally.operators.pairs import compute_pair_correlation
from skytally.plans.coverage import CoverageSketchStore
from skytally.reporting import report_metrics
from skytally.sources.tables import read_photons, read_table
from skytally.storage.workspace import new_scratch_path


def approx_energy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail energy quantiles of each one-degree cell.

    Uses mergeable sketches to avoid holding all of a bright cell's energies in memory.
    """
    return sketches.estimate_energy_quantiles(read_photons(spark, data_dir))


def approx_sky_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative counts of non-empty hundredth-degree cells from stored weekly sketches.

    Unlike ``sky_coverage``, adding a week does not require rescanning earlier weeks. The standard error is under 1%.
    """
    sketch_store = CoverageSketchStore(spark, new_scratch_path(spark, "coverage"))
    sketch_store.merge_photons(read_photons(spark, data_dir))
    return sketch_store.estimates()


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tenth-degree cells that contain more than 0.1% of all photons.

    These are the hot keys that would skew a join. The search uses a few thousand counters per task instead of one
    per cell. Cells slightly below the threshold may appear as false positives.
    """
    return sketches.find_hot_cells(read_photons(spark, data_dir)).withColumnsRenamed(
        TENTH_DEGREE_NAMES
    )


def photon_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair excess of soft and hard photons over an isotropic sky, from 6 to 300 arcminutes.

    Point sources raise ``excess`` at small angles, and the galactic plane at large ones. ``n_pairs`` is approximate,
    bounded by the exact pair counts within 0.9 and 1.1 times the angle.
    """
    return compute_pair_correlation(read_photons(spark, data_dir))


def sampled_quick_look(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a ten-degree counts map from a deterministic 5% sample.

    Intended as a quick sanity check. ``n_estimate`` scales the sample count to the full dataset.
    """
    return sketches.estimate_tile_counts(read_photons(spark, data_dir))


def equal_count_energy_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40 energy bins of approximately equal frequency.

    With equal-width bins, 90% of photons fall in the first bin. The edges are approximate quantiles; the counts
    between them are exact.
    """
    return sketches.compute_quantile_bins(read_photons(spark, data_dir))


def cell_spectral_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a maximum-likelihood power law to each cell with at least five photons from 200 MeV to 400 GeV.

    The spectral index summarises the spectrum: the smaller the index, the harder the source.
    """
    return power_law.fit_cells(read_photons(spark, data_dir))


def cluster_cell_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells with enough photons into five spectral classes.

    The clusters can replace fixed bands for colouring sky maps. The features are the photon fractions in four
    energy ranges, so clustering is independent of brightness.
    """
    return spectral_classes.with_cluster(
        spectral_classes.compute_energy_fractions(read_photons(spark, data_dir))
    )


def classify_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the source kind in each marker's region and report the accuracy on held-out markers.

    Only some markers are manually labelled. A random forest is trained on the energies, spread and variability
    of their photons, then predicts a label for every marker.
    """
    predictions = marker_kinds.classify(
        read_photons(spark, data_dir), read_table(spark, data_dir, "sky_markers")
    )
    report_metrics(marker_kinds.accuracy(predictions), "marker-accuracy")
    return predictions.drop("source_kind")


def diffuse_background_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each one-degree cell's count with a smooth background model and report the held-out error.

    The prediction is the expected count if the cell contained no source. 20% of the cells are held out for
    evaluation.
    """
    predictions = diffuse.predict_counts(
        count_by_cell(read_photons(spark, data_dir), WRAPPED_DEGREE_GRID)
    )
    report_metrics(diffuse.compute_held_out_error(predictions), "background-error")
    return predictions


def all_sky_source_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a source catalogue by jointly fitting the sources and the diffuse background.

    The fit is seeded with map peaks and the marker watch list. Sources without a ``marker_id`` are candidates
    for that list. See ``models.catalogue`` for the output columns.
    """
    pointing = read_table(spark, data_dir, "pointing_history")
    markers = read_table(spark, data_dir, "sky_markers")
    return fit_catalogue(read_photons(spark, data_dir), pointing, markers)
