"""Spatial joins and aggregations of photons within monitored circles on the sky.

Each circle is indexed by the one-degree patches it may overlap. Photons are joined to this lookup table on patch,
so each photon is compared only with nearby circles and is aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.energy import DEFAULT_BINS, EnergyBins
from skytally.functions.mission_time import day_number
from skytally.functions.quality import is_on_sky, is_valid_photon, is_valid_timed_photon
from skytally.functions.sphere import Vector, degrees_to_squared_chord
from skytally.operators.joins import join_lookup, fill_missing_counts
from skytally.operators.ordering import collect_distinct_periods
from skytally.storage.workspace import checkpointed, written

# Distance tolerance, so that a photon on a circle's boundary counts as inside despite rounding errors.
TOLERANCE_DEG = 1e-9
HARD_ENERGY_MEV = 10_000.0

# Pad circles slightly when indexing them, so that rounding errors cannot drop a patch.
_PATCH_MARGIN_DEG = 1e-6


def filter_usable_markers(markers: DataFrame) -> DataFrame:
    """Keep markers with a valid sky position and a radius in (0, 90] degrees."""
    return markers.filter(
        is_on_sky() & (F.col("radius_deg") > 0) & (F.col("radius_deg") <= 90)
    )


def max_squared_chord(radius_deg: Column) -> Column:
    """Return the largest ``squared_chord`` that counts as within ``radius_deg``, including the tolerance."""
    return degrees_to_squared_chord(radius_deg + TOLERANCE_DEG)


def count_patches(circles: DataFrame) -> int:
    """Return the row count of the patch-to-circle lookup table."""
    return _explode_to_patches(circles, F.col("radius_deg")).count()


def half_width_in_ra(dec: Column, radius: Column) -> Column:
    """Return a circle's half-width in right ascension, or 180 if it contains a pole. All angles are in degrees."""
    half_width = F.degrees(
        F.asin(F.least(F.sin(F.radians(radius)) / F.cos(F.radians(dec)), F.lit(1.0)))
    )
    return F.when(F.abs(dec) + radius < 90, half_width).otherwise(180.0)


def join_photons_to_circles(
    photons: DataFrame,
    circles: DataFrame,
    n_radii: float = 1,
    how: str = "inner",
    max_patches: int | None = None,
) -> DataFrame:
    """Join each photon to every circle whose centre is within ``n_radii`` times that circle's radius.

    Photons must have valid sky positions. The result adds the circle's columns except its position, the photon's unit
    vector (``photon_x`` to ``photon_z``), and the ``squared_chord`` between the two. ``how="left"`` keeps unmatched
    photons. ``max_patches`` is a precomputed ``count_patches`` result; if omitted, the patches are counted here.
    """
    lookup = _explode_to_patches(circles, n_radii * F.col("radius_deg"))
    keyed_photons = photons.withColumns(
        {"patch": _patch_id(), **Vector.toward().columns("photon")}
    )
    squared_chord = Vector.named("photon").squared_chord(Vector.named("centre"))
    max_rows = lookup.count() if max_patches is None else max_patches
    pairs = join_lookup(
        keyed_photons,
        lookup,
        "patch",
        max_rows,
        how,
        where=squared_chord <= F.col("reach"),
    )
    return pairs.withColumn("squared_chord", squared_chord)


def _patch_id() -> Column:
    return _patch_row(F.col("dec_deg")) * 360 + F.floor("ra_deg") % 360


def _patch_row(dec: Column) -> Column:
    return F.greatest(F.least(F.floor(dec) + 90, F.lit(179)), F.lit(0))


def _explode_to_patches(circles: DataFrame, radius_deg: Column) -> DataFrame:
    ra = F.col("ra_deg")
    dec = F.col("dec_deg")
    padded_radius = radius_deg + _PATCH_MARGIN_DEG
    half_width = half_width_in_ra(dec, padded_radius)
    first_column = F.floor(ra - half_width)
    spans = circles.withColumns(
        {
            **Vector.toward().columns("centre"),
            "reach": max_squared_chord(radius_deg),
            "rows": F.sequence(
                _patch_row(dec - padded_radius), _patch_row(dec + padded_radius)
            ),
            "columns": F.sequence(
                first_column, F.least(F.floor(ra + half_width), first_column + 359)
            ),
        }
    )
    patches = spans.withColumn("row", F.explode("rows")).withColumn(
        "column", F.explode("columns")
    )
    patch = F.col("row") * 360 + F.pmod("column", F.lit(360))
    return patches.withColumn("patch", patch).drop(
        "ra_deg", "dec_deg", "rows", "columns", "row", "column"
    )


def count_daily_photons(
    photons: DataFrame,
    markers: DataFrame,
    extra_aggs: Sequence[Column] = (),
    max_patches: int | None = None,
) -> DataFrame:
    """Compute ``n_photons`` and any ``extra_aggs`` per marker and ``day_no``.

    Photons outside every circle are counted under a null ``marker_id``, so the same scan also identifies
    all days with observations.
    """
    valid_photons = photons.filter(is_valid_timed_photon())
    pairs = join_photons_to_circles(
        valid_photons,
        filter_usable_markers(markers),
        how="left",
        max_patches=max_patches,
    )
    return pairs.groupBy("marker_id", day_number().alias("day_no")).agg(
        F.count("*").alias("n_photons"), *extra_aggs
    )


def compute_light_curves(photons: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the photon count, hard photon count and mean energy for every marker and observed day."""
    n_hard = F.count_if(F.col("energy_mev") >= HARD_ENERGY_MEV).alias("n_hard")
    daily_counts = checkpointed(
        count_daily_photons(
            photons, markers, [n_hard, F.avg("energy_mev").alias("average_energy")]
        )
    )
    days = F.lit(np.array(collect_distinct_periods(daily_counts, "day_no"), np.int32))
    marker_days = filter_usable_markers(markers).select(
        "marker_id", F.explode(days).alias("day_no")
    )
    return fill_missing_counts(daily_counts, marker_days, ["n_photons", "n_hard"])


def alerts(
    daily_counts: DataFrame, n_days: int = 7, min_ratio: int = 3, min_photons: int = 5
) -> DataFrame:
    """Return ``count_daily_photons`` rows with at least ``min_ratio`` times the marker's prior ``n_days`` average.

    The first ``n_days`` of observation raise no alerts because their lookback window is incomplete.
    """
    lookback = (
        Window.partitionBy("marker_id").orderBy("day_no").rangeBetween(-n_days, -1)
    )
    first_day = daily_counts.agg(F.min("day_no")).scalar()
    count = F.col("n_photons")
    history = daily_counts.filter(F.isnotnull("marker_id")).withColumn(
        "n_before", F.zeroifnull(F.sum(count).over(lookback))
    )
    is_spike = (count >= min_photons) & (
        n_days * count >= min_ratio * F.col("n_before")
    )
    return history.filter(is_spike & (F.col("day_no") >= first_day + n_days))


def compute_spectra_with_background(
    photons: DataFrame, markers: DataFrame, bins: EnergyBins = DEFAULT_BINS
) -> DataFrame:
    """Count photons per marker and bin in the circle and the ring out to twice its radius, with an area-scaled background."""
    radius = F.col("radius_deg")
    circles = filter_usable_markers(markers).withColumn(
        "rim", max_squared_chord(radius)
    )
    pairs = join_photons_to_circles(
        photons.filter(is_on_sky() & bins.covers()), circles, n_radii=2
    )
    is_inside = F.col("squared_chord") <= F.col("rim")
    counts = pairs.groupBy("marker_id", bins.number().alias("bin_no")).agg(
        F.count_if(is_inside).alias("n_inside"), F.count_if(~is_inside).alias("n_ring")
    )
    marker_bins = circles.select("marker_id", radius, bins.every_number())
    spectra = marker_bins.join(counts, ["marker_id", "bin_no"], "left").fillna(
        0, ["n_inside", "n_ring"]
    )
    # Ring-to-circle area ratio (cos r - cos 2r) / (1 - cos r), rewritten to avoid catastrophic cancellation at small r.
    area_ratio = 2 * F.cos(F.radians(radius)) + 1
    return spectra.withColumn("background", F.col("n_ring") / area_ratio).drop(
        "radius_deg"
    )


def recentre_markers(
    photons: DataFrame, markers: DataFrame, n_moves: int = 5
) -> DataFrame:
    """Recentre each marker on the mean direction of its photons, using ``n_moves`` mean-shift iterations.

    No shift exceeds the radius, so one scan materialises the candidate photons and the iterations read only those.
    ``n_photons`` is the number of photons used in the last iteration.
    """
    circles = filter_usable_markers(markers).selectExpr(
        "marker_id", "ra_deg", "dec_deg", "radius_deg", "0L AS n_photons"
    )
    # Safe to broadcast: the sky has only 64,800 patches.
    candidate_patches = F.broadcast(
        _explode_to_patches(circles, n_moves * F.col("radius_deg"))
        .select("patch")
        .distinct()
    )
    positions = photons.filter(is_valid_photon()).select("ra_deg", "dec_deg")
    candidate_photons = written(
        positions.join(candidate_patches, _patch_id() == F.col("patch"), "left_semi")
    )
    resultant = Vector.named("pull")
    sums = [
        F.sum(component).alias(name)
        for name, component in Vector.named("photon").columns("pull").items()
    ]
    updates = {
        "ra_deg": F.when(resultant.dot(resultant) > 0, resultant.longitude()).otherwise(
            F.col("ra_deg") % 360 + 0.0
        ),
        "dec_deg": F.when(resultant.dot(resultant) > 0, resultant.latitude()).otherwise(
            F.col("dec_deg")
        ),
        "n_photons": F.zeroifnull("n_taken"),
    }
    for _ in range(n_moves):
        pairs = join_photons_to_circles(candidate_photons, circles)
        marker_sums = pairs.groupBy("marker_id").agg(
            F.count("*").alias("n_taken"), *sums
        )
        circles = checkpointed(
            circles.join(marker_sums, "marker_id", "left")
            .withColumns(updates)
            .select(circles.columns)
        )
    return circles.drop("radius_deg")
