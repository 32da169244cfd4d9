"""Initial source positions, widths and brightnesses for the joint fit."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.grid import (
    CELL_COLUMNS,
    WRAPPED_DEGREE_GRID,
    WRAPPED_TENTH_DEGREE_GRID,
    Grid,
)
from skytally.functions.sphere import Vector, squared_chord_to_degrees
from skytally.models.sky_model import N_RANGES, PIXELS_PER_DEGREE, Sources
from skytally.operators.circles import join_photons_to_circles
from skytally.operators.counts import sum_by_key
from skytally.operators.sky_maps import find_significant_peaks
from skytally.storage.workspace import checkpointed

# Aperture radii double at each step. Each aperture is compared with the sectors of the ring out to the next radius.
RADII_DEG = 0.1 * 2.0 ** np.arange(7)
N_SECTORS = 6
RING_PER_CIRCLE = 3
RADIUS_PER_WIDTH = 2.5
MIN_SCORE = 4
MAX_ASYMMETRY = 0.5

# Fallback for seeds that are not significant in any aperture.
DEFAULT_RADIUS_INDEX = 3

# Side length, in cells, of the square tiles used to partition a map.
SQUARE_CELLS = 64


def initialize_sources(pixels: DataFrame, markers: DataFrame) -> Sources:
    """Seed a source at every marker and at every peak of the one-degree and tenth-degree maps.

    Seeds are deduplicated by pixel, so the number of sky pixels bounds their count. Further merging is left to the fit.
    """
    peaks = (
        _find_peak_centroids(pixels, grid)
        for grid in (WRAPPED_DEGREE_GRID, WRAPPED_TENTH_DEGREE_GRID)
    )
    positions = reduce(
        DataFrame.unionByName, peaks, markers.select("ra_deg", "dec_deg")
    )
    ra_idx, dec_idx = (
        F.floor(degrees * PIXELS_PER_DEGREE)
        for degrees in (F.col("ra_deg") % 360, F.col("dec_deg") + 90)
    )
    by_pixel = positions.groupBy(
        (dec_idx * 360 * PIXELS_PER_DEGREE + ra_idx).alias("source_id")
    )
    seeds = checkpointed(
        by_pixel.agg(F.min("ra_deg").alias("ra_deg"), F.min("dec_deg").alias("dec_deg"))
    )

    ids, *centres = map(
        np.asarray,
        seeds.select("source_id", *Vector.toward())
        .toArrow()
        .sort_by("source_id")
        .columns,
    )
    source_ids, *bin_indices, n_photons = map(
        np.asarray, _count_photons_around_seeds(pixels, seeds).toArrow().columns
    )
    counts = np.zeros((len(ids), len(RADII_DEG), N_SECTORS, N_RANGES))
    counts[np.searchsorted(ids, source_ids), *bin_indices] = n_photons

    seed_idx = np.arange(len(ids))
    aperture_idx = _select_apertures(counts.sum(axis=3))
    ring_counts = counts.sum(axis=2)
    n_inside = ring_counts.cumsum(axis=1)[seed_idx, aperture_idx]
    n_ring = ring_counts[seed_idx, aperture_idx + 1]
    # Start spurious sources near zero. From a high initial brightness they would take many iterations to decay.
    brightness = np.maximum(n_inside - n_ring / RING_PER_CIRCLE, np.sqrt(n_inside + 1))
    variance = (
        np.radians(RADII_DEG[aperture_idx] / RADIUS_PER_WIDTH)[:, None].repeat(
            N_RANGES, axis=1
        )
        ** 2
    )
    return Sources(ids, np.column_stack(centres), brightness, variance)


def _find_peak_centroids(pixels: DataFrame, grid: Grid) -> DataFrame:
    """Return the mean position of the photons in each peak cell."""
    direction = Vector.named("sum")
    cells = sum_by_key(
        pixels.withColumns(grid.cell()).select(*CELL_COLUMNS, "n_photons", *direction),
        keys=CELL_COLUMNS,
    )
    # Co-locate neighbouring cells so their contributions to each other are aggregated map-side before the shuffle.
    counts = cells.select(*CELL_COLUMNS, "n_photons").repartition(
        *(F.floor(F.col(name) / SQUARE_CELLS) for name in CELL_COLUMNS)
    )
    peaks = cells.join(
        find_significant_peaks(counts, grid, ring=2), list(CELL_COLUMNS), "left_semi"
    )
    return peaks.select(
        direction.longitude().alias("ra_deg"), direction.latitude().alias("dec_deg")
    )


def _count_photons_around_seeds(pixels: DataFrame, seeds: DataFrame) -> DataFrame:
    """Count the photons around each seed by ring, sector and energy range."""
    circles = seeds.withColumn("radius_deg", F.lit(RADII_DEG[-1]))
    pairs = join_photons_to_circles(
        pixels.select("ra_deg", "dec_deg", "range_no", "n_photons"), circles
    )
    pixel = Vector.named("photon")
    centre = Vector.named("centre")
    doublings = F.ceil(
        F.log2(squared_chord_to_degrees(F.col("squared_chord")) / RADII_DEG[0])
    )
    ring = F.least(F.greatest(doublings, F.lit(0)), F.lit(len(RADII_DEG) - 1))
    bearing = F.atan2(
        centre.x * pixel.y - centre.y * pixel.x, pixel.z - centre.z * pixel.dot(centre)
    )
    sector = F.pmod(F.floor(bearing / math.tau * N_SECTORS), N_SECTORS)
    return pairs.groupBy(
        "source_id", ring.alias("ring"), sector.alias("sector"), "range_no"
    ).sum("n_photons")


def _select_apertures(counts: np.ndarray) -> np.ndarray:
    """Return the index of each seed's smallest aperture whose score is significant and no lower than the next one's.

    Scoring against the brightest sector of the surrounding ring rejects ridges. The asymmetry limit rejects apertures
    dominated by a neighbouring source.
    """
    sector_counts = counts.cumsum(axis=1)[:, :-1]
    n_inside = sector_counts.sum(axis=2)
    asymmetry = np.abs(
        sector_counts @ np.exp(1j * math.tau * np.arange(N_SECTORS) / N_SECTORS)
    )
    n_expected = counts[:, 1:].max(axis=2) * N_SECTORS / RING_PER_CIRCLE
    scores = np.where(
        asymmetry < MAX_ASYMMETRY * n_inside,
        (n_inside - n_expected) / np.sqrt(n_inside + 1),
        0,
    )
    is_candidate = (scores >= MIN_SCORE) & (np.diff(scores, append=0) <= 0)
    return np.where(
        is_candidate.any(axis=1), is_candidate.argmax(axis=1), DEFAULT_RADIUS_INDEX
    )
