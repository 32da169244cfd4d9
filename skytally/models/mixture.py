"""Fit an isotropic Gaussian source plus uniform background in each marker's circle by expectation-maximisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.quality import is_valid_photon
from skytally.functions.sphere import squared_chord_to_degrees
from skytally.operators.circles import join_photons_to_circles, filter_usable_markers
from skytally.operators.joins import join_lookup
from skytally.storage.workspace import checkpointed, written

MIN_WIDTH_DEG = 0.01


def fit_central_sources(
    photons: DataFrame,
    markers: DataFrame,
    n_iterations: int = 10,
    min_photons: int = 10,
) -> DataFrame:
    """Fit the central source's photon fraction (``source_share``) and ``width_deg`` per marker with enough photons.

    Distances are computed once. Each iteration is a single pass over them for all markers, and only two partial
    sums per marker and task are shuffled, so even the circle with the most photons is spread across all tasks.
    """
    circles = filter_usable_markers(markers)
    distance = squared_chord_to_degrees(F.col("squared_chord"))
    matched_photons = join_photons_to_circles(
        photons.filter(is_valid_photon()), circles
    )
    distances = written(
        matched_photons.select(
            "marker_id", "radius_deg", (distance * distance).alias("squared_distance")
        )
    )
    n_circles = circles.count()

    source_share = F.col("source_share")
    width = F.col("width_deg")
    radius = F.col("radius_deg")
    two_sigma_sq = 2 * width * width
    source_density = F.try_divide(
        source_share * F.exp(-F.try_divide("squared_distance", two_sigma_sq)),
        two_sigma_sq,
    )
    responsibility = F.try_divide(
        source_density, source_density + F.try_divide(1 - source_share, radius * radius)
    )
    variance = F.try_divide(
        F.sum(F.col("weight") * F.col("squared_distance")), 2 * F.sum("weight")
    )
    m_step_aggs = [
        F.count("*").alias("n_photons"),
        F.avg("weight").alias("source_share"),
        F.greatest(F.sqrt(variance), F.lit(MIN_WIDTH_DEG)).alias("width_deg"),
    ]

    def run_em_step(distances_with_params: DataFrame) -> DataFrame:
        params = (
            distances_with_params.withColumn("weight", responsibility)
            .groupBy("marker_id")
            .agg(*m_step_aggs)
        )
        return params.filter(F.col("n_photons") >= min_photons)

    params = run_em_step(
        distances.withColumns({"source_share": F.lit(0.5), "width_deg": radius / 4})
    )
    for _ in range(n_iterations - 1):
        params = run_em_step(
            join_lookup(distances, checkpointed(params), "marker_id", n_circles)
        )
    return params
