"""Build a catalogue of the sources confirmed by ``sky_model``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.sphere import Vector
from skytally.models import sky_model
from skytally.models.power_law import DEFAULT_POWER_LAW
from skytally.models.seeds import initialize_sources
from skytally.operators.circles import join_photons_to_circles, filter_usable_markers
from skytally.operators.exposure import (
    compute_marker_exposure,
    exposure_corrected_rate,
    filter_pointed_intervals,
    with_good_time,
)
from skytally.reporting import logger
from skytally.storage.workspace import checkpointed, written


def fit_catalogue(
    photons: DataFrame,
    pointing: DataFrame,
    markers: DataFrame,
    max_iterations: int = 100,
    min_significance: float = 3,
) -> DataFrame:
    """Jointly fit all sources and the background to the usable photons, and return one row per significant source.

    * ``source_id``, ``ra_deg``, ``dec_deg``, and the per-axis ``position_error_deg``
    * ``width_deg``: Gaussian width of the source's photons, including the detector's point spread
    * ``n_photons``: fitted photon count, and ``significance``: that count divided by its standard error
    * ``range_photons``: fitted counts below 0.3 GeV, from 0.3 to 1 GeV, from 1 to 10 GeV, and above 10 GeV
    * ``spectral_index``: index of the power law fitted to the photons attributed to the source
    * ``rate_hz``: good-time photons per second of exposure at the source position
    * ``background_per_sq_deg`` at the source, and the ``marker_id`` of the nearest circle containing it, if any
    * ``is_settled``: false if the source had not converged after ``max_iterations``, which also logs a warning
    """
    intervals = checkpointed(filter_pointed_intervals(pointing))
    circles = filter_usable_markers(markers)
    pixels = written(
        sky_model.aggregate_by_pixel(
            with_good_time(photons, intervals, keep_untimed=True)
        )
    )
    fitted_sources = sky_model.fit(
        pixels, initialize_sources(pixels, circles), max_iterations, min_significance
    )
    direction = Vector.named("sum")
    sources = fitted_sources.withColumns(
        {"ra_deg": direction.longitude(), "dec_deg": direction.latitude()}
    )
    if n_unconverged := sources.filter("NOT is_settled").count():
        logger.warning(
            "%d sources had not settled after %d iterations",
            n_unconverged,
            max_iterations,
        )

    exposure = compute_marker_exposure(
        sources.withColumnRenamed("source_id", "marker_id"), intervals, F.lit(0)
    )
    sources_with_exposure = sources.join(
        exposure.withColumnRenamed("marker_id", "source_id"), "source_id", "left"
    )
    return sources_with_exposure.join(
        _match_sources_to_markers(sources, circles), "source_id", "left"
    ).select(
        "source_id",
        "ra_deg",
        "dec_deg",
        F.try_divide("width_deg", "significance").alias("position_error_deg"),
        "width_deg",
        "n_photons",
        "significance",
        "range_photons",
        DEFAULT_POWER_LAW.best_index(F.try_divide("log_energy", "n_fitted")).alias(
            "spectral_index"
        ),
        exposure_corrected_rate("n_good").alias("rate_hz"),
        (F.col("background") * math.radians(1) ** 2).alias("background_per_sq_deg"),
        "marker_id",
        "is_settled",
    )


def _match_sources_to_markers(sources: DataFrame, circles: DataFrame) -> DataFrame:
    matches = join_photons_to_circles(
        sources.select("source_id", "ra_deg", "dec_deg"), circles
    )
    return matches.groupBy("source_id").agg(
        F.min(F.struct("squared_chord", "marker_id"))["marker_id"].alias("marker_id")
    )
