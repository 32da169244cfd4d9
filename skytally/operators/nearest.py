"""Nearest-neighbour join from photons to markers, with no distance limit.

The sky is recursively subdivided into patches, each keeping only the markers that could be nearest to some
point in it. A marker is pruned when the whole patch lies beyond the perpendicular bisector between that marker
and the one closest to the patch. Each photon is then compared only with the few candidates of its patch. The
result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.quality import is_valid_photon
from skytally.functions.sphere import Vector, squared_chord_to_degrees
from skytally.operators.circles import filter_usable_markers, max_squared_chord
from skytally.operators.joins import join_lookup
from skytally.storage.workspace import checkpointed

INITIAL_PATCH_DEG = 36
SPLITS_PER_SIDE = 6
PATCHES_PER_MARKER = 100

# Safety margin for the pruning test, well above the tie tolerance and floating-point error.
_EPSILON = 1e-9


def with_nearest_marker(photons: DataFrame, markers: DataFrame) -> DataFrame:
    """Return valid photons with their nearest ``marker_id`` and whether they are ``inside`` its circle.

    Ties within the distance tolerance are broken by lowest id.
    """
    # Deduplicate markers by position, since only the lowest id at each position can be selected.
    positions = filter_usable_markers(markers).groupBy("ra_deg", "dec_deg")
    positions = positions.agg(
        F.min("marker_id").alias("marker_id"),
        max_squared_chord(F.min_by("radius_deg", "marker_id")).alias("rim"),
    )
    positions = checkpointed(
        positions.withColumns(Vector.toward().columns("centre")).drop(
            "ra_deg", "dec_deg"
        )
    )
    candidates, patch_deg = _find_candidates(
        positions, PATCHES_PER_MARKER * positions.count()
    )
    n_ra_patches = round(360 / patch_deg)
    candidate = F.struct("marker_id", "rim", "centre_x", "centre_y", "centre_z")
    by_patch = candidates.groupBy(
        (F.col("up") * n_ra_patches + F.col("across")).alias("patch")
    )
    patch_lookup = checkpointed(
        by_patch.agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))
    )
    n_candidates = patch_lookup.agg(F.sum(F.size("candidates"))).first()[0] or 0

    ra_index = F.least(F.floor(F.col("ra_deg") / patch_deg), F.lit(n_ra_patches - 1))
    dec_index = F.least(
        F.floor((F.col("dec_deg") + 90) / patch_deg), F.lit(n_ra_patches // 2 - 1)
    )
    position_columns = {
        "patch": dec_index * n_ra_patches + ra_index,
        **Vector.toward().columns("photon"),
    }
    matched = _with_nearest_candidate(
        join_lookup(
            photons.filter(is_valid_photon()).withColumns(position_columns),
            patch_lookup,
            "patch",
            n_candidates,
        )
    )
    is_inside = _squared_chord_to(F.col("nearest")) <= F.col("nearest.rim")
    return matched.select(
        *photons.columns, "nearest.marker_id", is_inside.alias("inside")
    )


def count_by_nearest_marker(photons: DataFrame, markers: DataFrame) -> DataFrame:
    """Count the photons nearest to each marker, with the count and maximum energy of those inside its circle."""
    # Union in the markers without photons. A join would make Spark repeat the search in a pushed-down null filter.
    all_markers = filter_usable_markers(markers).select("marker_id")
    attributed = with_nearest_marker(photons, markers).unionByName(
        all_markers, allowMissingColumns=True
    )
    return attributed.groupBy("marker_id").agg(
        F.count("energy_mev").alias("n_nearest"),
        F.count_if("inside").alias("n_inside"),
        F.max(F.when(F.col("inside"), F.col("energy_mev"))).alias("top_energy_mev"),
    )


def _find_candidates(positions: DataFrame, min_patches: int) -> tuple[DataFrame, float]:
    """Return the candidate markers for each patch (``across``, ``up``) and the patch side length in degrees."""
    patch_deg = INITIAL_PATCH_DEG
    root_patch = positions.selectExpr("*", "0L AS across", "0L AS up")
    candidates = _prune_candidates(
        _split_patches(root_patch, 360 // patch_deg, 180 // patch_deg), patch_deg
    )
    while 360 * 180 / patch_deg**2 < min_patches:
        patch_deg /= SPLITS_PER_SIDE
        candidates = _prune_candidates(
            _split_patches(candidates, SPLITS_PER_SIDE, SPLITS_PER_SIDE), patch_deg
        )
    return candidates, patch_deg


def _split_patches(
    candidates: DataFrame, n_ra_splits: int, n_dec_splits: int
) -> DataFrame:
    for axis, n_splits in (("across", n_ra_splits), ("up", n_dec_splits)):
        children = F.sequence(
            F.col(axis) * n_splits, F.col(axis) * n_splits + n_splits - 1
        )
        candidates = candidates.withColumn(axis, F.explode(children))
    return candidates


def _prune_candidates(candidates: DataFrame, patch_deg: float) -> DataFrame:
    patch_centre = Vector.toward(
        (F.col("across") + 0.5) * patch_deg, (F.col("up") + 0.5) * patch_deg - 90
    )
    marker_centre = Vector.named("centre")
    with_cosine = candidates.withColumn("cosine", patch_centre.dot(marker_centre))
    closest = F.max(F.struct("cosine", *marker_centre)).over(
        Window.partitionBy("across", "up")
    )
    closest_centre = Vector(
        *(F.col(f"closest.centre_{axis}") for axis in Vector._fields)
    )
    # Every point in the patch is within half the planar diagonal of its centre. Over that distance, the cosine
    # difference between two markers changes by at most that distance times the chord between the markers.
    max_cosine_gap = math.radians(math.hypot(patch_deg, patch_deg) / 2) * F.sqrt(
        marker_centre.squared_chord(closest_centre)
    )
    can_be_nearest = (
        F.col("closest.cosine") - F.col("cosine") <= max_cosine_gap + _EPSILON
    )
    return (
        with_cosine.withColumn("closest", closest)
        .filter(can_be_nearest)
        .drop("cosine", "closest")
    )


def _squared_chord_to(candidate: Column) -> Column:
    centre = Vector(candidate["centre_x"], candidate["centre_y"], candidate["centre_z"])
    return Vector.named("photon").squared_chord(centre)


def _with_nearest_candidate(photons: DataFrame) -> DataFrame:
    """Add ``nearest``: the first of a photon's ``candidates`` within the tolerance of the minimum distance."""
    # Most patches have a single candidate, so their photons skip the array functions.
    has_multiple_candidates = F.size("candidates") > 1
    min_squared_chord = F.array_min(F.transform("candidates", _squared_chord_to))
    tied_candidates = F.filter(
        "candidates",
        lambda candidate: _squared_chord_to(candidate) <= F.col("tied_within"),
    )
    return (
        photons.withColumn(
            "least_deg",
            F.when(
                has_multiple_candidates, squared_chord_to_degrees(min_squared_chord)
            ),
        )
        .withColumn("tied_within", max_squared_chord(F.col("least_deg")))
        .withColumn(
            "nearest",
            F.get(
                F.when(F.isnull("least_deg"), F.col("candidates")).otherwise(
                    tied_candidates
                ),
                0,
            ),
        )
    )
