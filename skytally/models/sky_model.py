"""A joint all-sky model of sources and diffuse background, fitted by expectation-maximisation (EM).

The model is a Poisson intensity in each of a few energy ranges.

* A source is an isotropic Gaussian with one position, and a separate brightness and variance in each range.
* The background is fitted per zone, a small tile in one range. It has a level and an exponential gradient along both
  axes of the tile, so the edges of the galactic plane are not mistaken for sources.

Both component types have additive sufficient statistics, so the photons are scanned only once and aggregated into
0.05-degree pixels, whose count is bounded by the sky area. In each iteration, Spark apportions every pixel between
the background and the sources that cover it, and the components are refitted to the resulting weighted sums. A
source's footprint is recomputed from its centre and width in every iteration, and its size is not capped.

Each zone's pixels (at most 3,600) are read as one matrix, so the E-step reduces to a few matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.grid import tile
from skytally.functions.sphere import Vector
from skytally.models.patch_index import PatchIndex, get_patch_ids
from skytally.models.power_law import DEFAULT_POWER_LAW
from skytally.operators.counts import sum_by_key
from skytally.storage.workspace import written

RANGE_EDGES_MEV = (300.0, 1000.0, 10_000.0)
N_RANGES = len(RANGE_EDGES_MEV) + 1
PIXELS_PER_DEGREE = 20
ZONE_DEG = 3
ZONE_MAP_SHAPE = (180 // ZONE_DEG, 360 // ZONE_DEG, N_RANGES)
N_ZONES = math.prod(ZONE_MAP_SHAPE)
PIXELS_PER_TASK = 400_000

# Only about four in a million of a Gaussian's photons fall beyond five widths.
CUTOFF_RADIUS_WIDTHS = 5

# Smallest width that the pixel grid can resolve.
MIN_WIDTH_DEG = 0.02

# Prior strengths, as photon pseudo-counts, that regularise sparse data. Per-range widths shrink towards the
# source's overall width, and zone slopes towards a flat background.
WIDTH_PRIOR_PHOTONS = 5
SLOPE_PRIOR_PHOTONS = 50

# Two Gaussians closer than this multiple of the narrower width form a single peak that the fit cannot resolve.
BLEND_THRESHOLD_WIDTHS = 1.5

# A fading source is pruned once its brightness drops below this many standard errors.
PRUNE_SIGNIFICANCE = 1.5

# A source has converged once its brightness and width changes are within the relative or standard-error tolerance.
CONVERGENCE_REL_TOL = 0.002
CONVERGENCE_STD_ERRORS = 0.2

# Faint sources start near zero, so allow this many iterations for them to become significant.
WARM_UP_ITERATIONS = 5

PIXEL_SUMS = (
    "n_photons",
    "sum_across",
    "sum_up",
    "sum_x",
    "sum_y",
    "sum_z",
    "n_good",
    "n_fitted",
    "log_energy",
)
_WEIGHTED_SUMS = (*PIXEL_SUMS, "with_itself", "with_background", "background")
_ZONE_SUMS, _DIRECTION = slice(0, 3), slice(3, 6)


class Sources(NamedTuple):
    """Source parameters, one row per source: ID, unit vector, and photon count and variance per energy range."""

    ids: np.ndarray
    centres: np.ndarray
    brightness: np.ndarray
    variance: np.ndarray

    @property
    def widths(self) -> np.ndarray:
        """The brightness-weighted Gaussian width of each source across all energy ranges, in radians."""
        return np.sqrt(
            _safe_divide(
                (self.brightness * self.variance).sum(axis=1),
                self.brightness.sum(axis=1),
            )
        )

    def chosen(self, mask: np.ndarray) -> Sources:
        return Sources(*(values[mask] for values in self))


def aggregate_by_pixel(photons: DataFrame) -> DataFrame:
    """Aggregate photons into ``PIXEL_SUMS``, keyed by pixel centre and ``range_no``. Requires an ``is_good`` column."""
    ra_idx = F.floor(F.col("ra_deg") * PIXELS_PER_DEGREE) % (360 * PIXELS_PER_DEGREE)
    dec_idx = F.least(
        F.floor(F.col("dec_deg") * PIXELS_PER_DEGREE), F.lit(90 * PIXELS_PER_DEGREE - 1)
    )
    photon_stats = photons.select(
        ((ra_idx + 0.5) / PIXELS_PER_DEGREE).alias("ra_deg"),
        ((dec_idx + 0.5) / PIXELS_PER_DEGREE).alias("dec_deg"),
        sum(
            (F.col("energy_mev") >= edge).cast("int") for edge in RANGE_EDGES_MEV
        ).alias("range_no"),
        F.lit(1).alias("n_photons"),
        F.col("is_good").cast("int").alias("n_good"),
        DEFAULT_POWER_LAW.covers().cast("int").alias("n_fitted"),
        F.zeroifnull(DEFAULT_POWER_LAW.log_energy()).alias("log_energy"),
        *(
            component.alias(name)
            for name, component in Vector.toward().columns("sum").items()
        ),
    )
    tile_ra, tile_dec = tile(ZONE_DEG).values()
    bottom, top = (
        F.sin(F.radians(edge * ZONE_DEG)) for edge in (tile_dec, tile_dec + 1)
    )
    zone_columns = {
        "zone": ((tile_dec + ZONE_MAP_SHAPE[0] // 2) * ZONE_MAP_SHAPE[1] + tile_ra)
        * N_RANGES
        + F.col("range_no"),
        # Equal-area coordinates within the zone, from -0.5 to 0.5.
        "sum_across": F.col("n_photons") * (F.col("ra_deg") / ZONE_DEG - tile_ra - 0.5),
        "sum_up": F.col("n_photons")
        * ((F.sin(F.radians("dec_deg")) - bottom) / (top - bottom) - 0.5),
    }
    return sum_by_key(photon_stats, keys=["ra_deg", "dec_deg", "range_no"]).withColumns(
        zone_columns
    )


def fit(
    pixels: DataFrame, sources: Sources, max_iterations: int, min_significance: float
) -> DataFrame:
    """Run EM from the initial ``sources`` until the significant ones converge or ``max_iterations`` is reached.

    Return one row per significant source with its weighted ``PIXEL_SUMS``, ``range_photons``, ``width_deg``,
    ``significance``, local ``background`` in photons per steradian, and the convergence flag ``is_settled``.
    """
    if max_iterations < 1:
        raise ValueError("a fit needs at least one iteration")
    pixels = pixels.select("zone", *(F.col(name).cast("double") for name in PIXEL_SUMS))
    zones, *sums = (
        sum_by_key(pixels.select("zone", *PIXEL_SUMS[_ZONE_SUMS]), keys=["zone"])
        .toArrow()
        .columns
    )
    zone_sums = _sum_by_group(zones.to_numpy(), np.column_stack(sums), N_ZONES)
    background = _init_background(zone_sums)
    is_active = np.ones(len(sources.ids), bool)
    matrices = written(_build_zone_matrices(pixels))
    for iteration in range(max_iterations):
        previous = sources.chosen(is_active)
        source_idx, zone_idx, weighted_sums = _run_e_step(
            matrices, previous, background
        )
        range_sums = _sum_by_group(
            source_idx * N_RANGES + zone_idx % N_RANGES,
            weighted_sums,
            previous.brightness.size,
        )
        range_sums = range_sums.reshape(-1, N_RANGES, len(_WEIGHTED_SUMS))
        sources = _refit_sources(previous.ids, range_sums)
        residual_sums = zone_sums - _sum_by_group(
            zone_idx, weighted_sums[:, _ZONE_SUMS], N_ZONES
        )
        background = _refit_background(residual_sums)

        significance = _compute_significance(
            source_idx, weighted_sums, residual_sums[zone_idx, 0], len(sources.ids)
        )
        growth = (
            _safe_divide(
                sources.brightness.sum(axis=1), previous.brightness.sum(axis=1)
            )
            - 1
        )
        rel_change = np.maximum(
            np.abs(growth), np.abs(_safe_divide(sources.widths, previous.widths) - 1)
        )
        is_converged = (rel_change <= CONVERGENCE_REL_TOL) | (
            rel_change * significance <= CONVERGENCE_STD_ERRORS
        )
        dimmer, brighter = _find_blended_pairs(sources)
        is_active = (significance >= PRUNE_SIGNIFICANCE) | (growth > 0)
        is_active[dimmer] = is_converged[brighter] = False
        is_detected = is_active & (significance >= min_significance)
        if is_converged[is_detected].all() and iteration >= WARM_UP_ITERATIONS:
            break

    columns = {
        "source_id": sources.ids,
        **dict(zip(PIXEL_SUMS, range_sums.sum(axis=1).T)),
        "range_photons": pa.array(list(sources.brightness), pa.list_(pa.float64())),
        "width_deg": np.degrees(sources.widths),
        "significance": significance,
        "background": _safe_divide(range_sums[..., -1], sources.brightness).sum(axis=1),
        "is_settled": is_converged,
    }
    return pixels.sparkSession.createDataFrame(pa.table(columns).filter(is_detected))


def _build_zone_matrices(pixels: DataFrame) -> DataFrame:
    """Return one row per ``zone`` with its ``patches``, ``n_pixels`` per patch, and ``sums`` as a serialised matrix."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        zones, *columns = map(np.asarray, pa.concat_batches(buffered).columns)
        patches = get_patch_ids(np.column_stack(columns[_DIRECTION]))
        order = np.lexsort((patches, zones))
        zone_ids, starts = np.unique(zones[order], return_index=True)
        sums = np.split(
            np.stack([column[order] for column in columns]), starts[1:], axis=1
        )
        patch_ids, n_pixels = zip(
            *(
                np.unique(group, return_counts=True)
                for group in np.split(patches[order], starts[1:])
            )
        )
        matrices = [matrix.tobytes() for matrix in sums]
        yield pa.record_batch(
            {
                "zone": zone_ids.astype(int),
                "patches": patch_ids,
                "n_pixels": n_pixels,
                "sums": matrices,
            }
        )

    n_partitions = max(
        pixels.count() // PIXELS_PER_TASK + 1,
        pixels.sparkSession.sparkContext.defaultParallelism,
    )
    schema = "zone bigint, patches array<bigint>, n_pixels array<bigint>, sums binary"
    return pixels.repartition(n_partitions, "zone").mapInArrow(pack_partition, schema)


def _run_e_step(
    matrices: DataFrame, sources: Sources, background: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the E-step, returning the source index, zone index and ``_WEIGHTED_SUMS`` of each source-zone overlap."""
    index = PatchIndex(
        sources.centres, CUTOFF_RADIUS_WIDTHS * np.sqrt(sources.variance.max(axis=1))
    )

    def aggregate_zone(
        zone: int, sums: np.ndarray, source_idx: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        n_photons = sums[0]
        variance = sources.variance[source_idx, zone % N_RANGES, None]
        exponent = (sources.centres[source_idx] @ sums[_DIRECTION] - n_photons) / (
            variance * n_photons
        )
        weights = np.exp(exponent, out=np.zeros_like(exponent), where=mask)
        weights *= sources.brightness[source_idx, zone % N_RANGES, None] / (
            2 * math.pi * variance
        )
        diffuse = np.exp(background[zone] @ sums[_ZONE_SUMS] / n_photons)
        total = weights.sum(axis=0) + diffuse
        weights /= total
        diffuse_sum = diffuse * n_photons
        return np.vstack(
            [
                sums @ weights.T,
                weights**2 @ n_photons,
                weights @ (diffuse_sum / total),
                weights @ diffuse_sum,
            ]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zones = batch["zone"].to_numpy()
            n_pixels = batch["n_pixels"].flatten().to_numpy()
            patch_offsets = np.append(0, np.cumsum(batch["patches"].value_lengths()))
            patch_idx, candidate_idx = index.under(
                batch["patches"].flatten().to_numpy()
            )
            if not len(patch_idx):
                continue
            row_idx = np.searchsorted(patch_offsets, patch_idx, "right") - 1
            pair_keys, pair_idx = np.unique(
                row_idx * len(sources.ids) + candidate_idx, return_inverse=True
            )
            mask = np.zeros((len(pair_keys), np.diff(patch_offsets).max()), bool)
            mask[pair_idx, patch_idx - patch_offsets[row_idx]] = True
            pair_rows, source_idx = np.divmod(pair_keys, len(sources.ids))
            pair_offsets = np.searchsorted(pair_rows, np.arange(len(batch) + 1))
            results = []
            for i in np.unique(pair_rows).tolist():
                pairs = slice(*pair_offsets[i : i + 2])
                sizes = n_pixels[patch_offsets[i] : patch_offsets[i + 1]]
                sums = np.frombuffer(batch["sums"][i].as_buffer()).reshape(
                    len(PIXEL_SUMS), -1
                )
                results.append(
                    aggregate_zone(
                        zones[i],
                        sums,
                        source_idx[pairs],
                        mask[pairs, : len(sizes)].repeat(sizes, axis=1),
                    )
                )
            yield pa.record_batch(
                [source_idx, zones[pair_rows], *np.hstack(results)],
                ["source", "zone", *_WEIGHTED_SUMS],
            )

    schema = ", ".join(
        ["source bigint, zone bigint", *(f"{name} double" for name in _WEIGHTED_SUMS)]
    )
    source_idx, zone_idx, *weighted_sums = (
        matrices.mapInArrow(aggregate_partition, schema).toArrow().columns
    )
    return source_idx.to_numpy(), zone_idx.to_numpy(), np.column_stack(weighted_sums)


def _refit_sources(ids: np.ndarray, range_sums: np.ndarray) -> Sources:
    """Run the M-step for the sources, estimating one centre each and a brightness and variance per energy range."""
    brightness = range_sums[..., 0]
    resultant = range_sums[..., _DIRECTION].sum(axis=1)
    centres = _safe_divide(resultant, np.linalg.norm(resultant, axis=1, keepdims=True))
    scatter = _sum_squared_chords(range_sums, centres[:, None])
    mean_scatter = _safe_divide(
        scatter.sum(axis=1, keepdims=True), brightness.sum(axis=1, keepdims=True)
    )
    variance = (scatter + WIDTH_PRIOR_PHOTONS * mean_scatter) / (
        2 * (brightness + WIDTH_PRIOR_PHOTONS)
    )
    return Sources(
        ids, centres, brightness, np.maximum(variance, math.radians(MIN_WIDTH_DEG) ** 2)
    )


def _refit_background(residual_sums: np.ndarray) -> np.ndarray:
    """Run the M-step for the background, fitting each zone's log level and two slopes to its source-subtracted sums.

    Slopes are derived from mean offsets with the inverse Langevin function, using the approximation of Cohen (1991).
    """
    mean_offset = np.clip(
        2 * residual_sums[:, 1:] / (residual_sums[:, :1] + SLOPE_PRIOR_PHOTONS),
        -0.6,
        0.6,
    )
    slopes = 2 * mean_offset * (1 + 2 / (1 - mean_offset * mean_offset))
    norm_factor = np.where(
        slopes == 0, 1, _safe_divide(2 * np.sinh(np.abs(slopes) / 2), np.abs(slopes))
    ).prod(axis=1)
    row_areas = math.radians(ZONE_DEG) * np.diff(
        np.sin(np.radians(np.arange(-90, 91, ZONE_DEG)))
    )
    # A pseudo-count of 0.5 keeps the background from getting stuck at zero where a source initially absorbs all photons.
    level = (
        (np.maximum(residual_sums[:, 0], 0) + 0.5)
        / np.repeat(row_areas, N_ZONES // len(row_areas))
        / norm_factor
    )
    return np.column_stack([np.log(level), slopes])


def _init_background(zone_sums: np.ndarray) -> np.ndarray:
    """Initialise flat zones, capped at the neighbourhood median so that wide sources do not start out as background."""
    levels = _refit_background(zone_sums * [1, 0, 0])[:, 0].reshape(ZONE_MAP_SHAPE)
    neighbour_levels = [
        np.roll(levels, (d_y, d_x), (0, 1))
        for d_y in range(-2, 3)
        for d_x in range(-2, 3)
    ]
    return np.minimum(levels, np.median(neighbour_levels, axis=0)).reshape(-1, 1) * [
        1,
        0,
        0,
    ]


def _compute_significance(
    source_idx: np.ndarray,
    weighted_sums: np.ndarray,
    n_diffuse: np.ndarray,
    n_sources: int,
) -> np.ndarray:
    """Return brightness over its standard error, using the Fisher information with zone levels as nuisance parameters."""
    self_term = weighted_sums[:, -3]
    cross_term = weighted_sums[:, -2]
    information = self_term - cross_term**2 / np.maximum(n_diffuse - cross_term, 1)
    return np.sqrt(np.maximum(np.bincount(source_idx, information, n_sources), 0))


def _find_blended_pairs(sources: Sources) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the dimmer and the brighter source in each unresolved pair."""
    thresholds = BLEND_THRESHOLD_WIDTHS * sources.widths
    rank = sources.brightness.sum(axis=1).argsort().argsort()
    left, right = PatchIndex(sources.centres, thresholds).near(sources.centres)
    distances = np.linalg.norm(sources.centres[left] - sources.centres[right], axis=1)
    is_blended = (rank[left] < rank[right]) & (
        distances < np.minimum(thresholds[left], thresholds[right])
    )
    return left[is_blended], right[is_blended]


def _sum_squared_chords(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the sum of squared chord distances to each centre from the photon counts and summed unit vectors."""
    return 2 * (sums[..., 0] - np.vecdot(sums[..., _DIRECTION], centres))


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in rows.T]
    ).astype(float)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
