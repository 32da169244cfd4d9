"""Count photon pairs within an angular separation without a photon-level self-join.

For each angle, photons are binned into cells 1/15 of the angle wide. Every photon is within 1/20 of the angle of
its cell centre, so the distance between two centres approximates all their pairs to within 1/10 of the angle. Cells
form rows of equal declination, and a cell's neighbours within a row are contiguous. Prefix sums along the rows
therefore give neighbour counts in two lookups per row, regardless of density. The sky is partitioned into blocks,
each with a halo, and a block holds at most about 70,000 cells regardless of its photon count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.quality import is_valid_photon
from skytally.functions.sphere import Vector, degrees_to_squared_chord
from skytally.operators.circles import HARD_ENERGY_MEV, half_width_in_ra
from skytally.operators.counts import sum_by_key
from skytally.storage.workspace import written

ANGLES_ARCMIN = (6, 12, 30, 60, 120, 300)
CELLS_PER_ANGLE = 15
BLOCK_SIDE_ANGLES = 16
SCALE = ("band", "angle_arcmin")

# Pad the search radius so rounding drops no neighbours. Boundary cells are then checked by chord distance.
_MARGIN_DEG = 1e-6


def compute_pair_correlation(
    photons: DataFrame, angles_arcmin: Sequence[int] = ANGLES_ARCMIN
) -> DataFrame:
    """Return ``n_photons``, ``n_pairs``, the uniform-sky expectation ``n_even`` and ``excess`` per band and angle."""
    angle_col = F.explode(F.lit(list(angles_arcmin))).alias("angle_arcmin")
    band = (
        F.when(F.col("energy_mev") < HARD_ENERGY_MEV, "soft")
        .otherwise("hard")
        .alias("band")
    )
    cells = written(
        _cells(
            photons.filter(is_valid_photon()).select(
                band, angle_col, "ra_deg", "dec_deg"
            )
        )
    )
    bands = photons.sparkSession.range(1).select(
        F.explode(F.lit(["soft", "hard"])).alias("band")
    )
    totals = sum_by_key(
        bands.select("band", angle_col).selectExpr(
            *SCALE, "0L AS n_photons", "0L AS n_pairs"
        ),
        cells.selectExpr(*SCALE, "n AS n_photons", "n * (n - 1) div 2 AS n_pairs"),
        _count_cross_cell_pairs(cells).selectExpr(*SCALE, "0L AS n_photons", "n_pairs"),
        keys=SCALE,
    )
    n = F.col("n_photons").cast("double")
    with_expected = totals.withColumn(
        "n_even", F.abs(n * (n - 1)) / 2 * degrees_to_squared_chord(_angle_deg()) / 4
    )
    return with_expected.withColumn("excess", F.try_divide("n_pairs", "n_even") - 1)


def _angle_deg() -> Column:
    return F.col("angle_arcmin") / 60


def _n_ra_divisions(bottom: Column, height: Column, width: Column) -> Column:
    """Return the number of RA divisions a declination strip needs so that none is wider than ``width`` on the sky."""
    nearest_equator = F.least(F.greatest(bottom, F.lit(0.0)), bottom + height)
    return F.greatest(F.ceil(360 * F.cos(F.radians(nearest_equator)) / width), F.lit(1))


def _cells(photons: DataFrame) -> DataFrame:
    """Return the photon count ``n`` per cell, keyed by the coordinates of the cell centre."""
    cell_size = _angle_deg() / CELLS_PER_ANGLE
    binned = photons.withColumn(
        "bottom", F.floor(F.col("dec_deg") / cell_size) * cell_size
    )
    binned = binned.withColumn(
        "step", 360 / _n_ra_divisions(F.col("bottom"), cell_size, cell_size)
    )
    ra = (F.floor(F.col("ra_deg") % 360 / F.col("step")) + 0.5) * F.col("step") % 360
    dec = F.greatest(
        F.least(F.col("bottom") + cell_size / 2, F.lit(90.0)), F.lit(-90.0)
    )
    return binned.groupBy(*SCALE, ra.alias("ra_deg"), dec.alias("dec_deg")).agg(
        F.count("*").alias("n")
    )


def _count_cross_cell_pairs(cells: DataFrame) -> DataFrame:
    """Count photon pairs across cells, replicating each cell to every block that may hold a preceding neighbour."""
    ra = F.col("ra_deg")
    dec = F.col("dec_deg")
    block_size = BLOCK_SIDE_ANGLES * _angle_deg()
    search_radius = _angle_deg() + _MARGIN_DEG

    def block_index(degrees: Column) -> Column:
        return F.floor(degrees * F.col("n_blocks") / 360)

    first = block_index(ra - F.col("reach"))
    last = block_index(ra + F.col("reach"))
    replicated = (
        cells.withColumn(
            "zone",
            F.explode(
                F.sequence(
                    F.floor((dec - search_radius) / block_size),
                    F.floor(dec / block_size),
                )
            ),
        )
        .withColumns(
            {
                "n_blocks": _n_ra_divisions(
                    F.col("zone") * block_size, block_size, block_size
                ),
                "reach": half_width_in_ra(dec, search_radius),
            }
        )
        .withColumn(
            "block",
            F.explode(F.sequence(first, F.least(last, first + F.col("n_blocks") - 1))),
        )
        .withColumn("block", F.pmod("block", "n_blocks"))
        .withColumn(
            "is_home",
            (F.col("zone") == F.floor(dec / block_size))
            & (F.col("block") == block_index(ra)),
        )
    )
    # Pack band, angle, zone and block into one long key, which Spark can sort without reading the rows.
    scale_key = F.col("angle_arcmin").cast("long") * 2 + (F.col("band") == "hard").cast(
        "long"
    )
    block_key = (
        F.shiftleft(scale_key, 32)
        + F.shiftleft(F.pmod("zone", F.lit(1 << 16)), 16)
        + F.col("block")
    )
    blocks = replicated.select(
        block_key.alias("block"), "ra_deg", "dec_deg", "n", "is_home"
    ).repartition("block")
    scale_cols = {
        "band": F.expr("if(getbit(block, 32) = 1, 'hard', 'soft')"),
        "angle_arcmin": F.expr("int(block >> 33)"),
    }
    # Compute unit vectors after the shuffle, since they would more than double its size.
    geometry = {
        **Vector.toward().columns("own"),
        "angle": _angle_deg(),
        "rim": degrees_to_squared_chord(_angle_deg()),
    }
    with_geometry = (
        blocks.sortWithinPartitions("block")
        .withColumns(scale_cols)
        .withColumns(geometry)
        .drop(*SCALE)
    )
    neighbour_counts = with_geometry.mapInArrow(
        _count_neighbours_in_batches, "block bigint, n bigint, n_later bigint"
    ).withColumns(scale_cols)
    return neighbour_counts.groupBy(*SCALE).agg(
        F.sum(F.col("n") * F.col("n_later")).alias("n_pairs")
    )


def _count_neighbours_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count neighbours per block, buffering each batch's last block because it may continue in the next batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch["block"].to_numpy()
        last_block_start = np.searchsorted(blocks, blocks[-1])
        if last_block_start or (
            buffer and buffer[-1]["block"][-1] != batch["block"][0]
        ):
            yield _count_later_neighbours(
                pa.concat_batches([*buffer, batch[:last_block_start]])
            )
            buffer = []
        buffer.append(batch[last_block_start:])
    if buffer:
        yield _count_later_neighbours(pa.concat_batches(buffer))


def _count_later_neighbours(cells: pa.RecordBatch) -> pa.RecordBatch:
    """Return each non-halo cell's ``n`` and ``n_later``, the photon count of its later neighbours in sky order.

    The input must contain only complete blocks.
    """
    cells = cells.sort_by(
        [(name, "ascending") for name in ("block", "dec_deg", "ra_deg")]
    )
    names = (
        "block",
        "ra_deg",
        "dec_deg",
        "n",
        "angle",
        "rim",
        "own_x",
        "own_y",
        "own_z",
    )
    blocks, ra, dec, n, angle, max_squared_chord, *axes = (
        cells[name].to_numpy() for name in names
    )
    is_row_start = np.append(True, (np.diff(blocks) != 0) | (np.diff(dec) != 0))
    row_ids = np.cumsum(is_row_start) - 1
    row_offsets = np.append(np.flatnonzero(is_row_start), len(cells))
    sort_keys = row_ids * 360 + ra
    prefix_sums = np.append(0, np.cumsum(n))
    search_radius = angle + _MARGIN_DEG
    cos_dec = np.cos(np.radians(dec))
    n_later = np.zeros(len(cells), np.int64)

    def count_nearby_photons(
        cell_idx: np.ndarray, row: np.ndarray, half_width: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count photons of later neighbours in ``row``. Positions start at RA 0 and extend one wraparound either way."""
        start, end = row_offsets[row], row_offsets[row + 1]
        ra_bounds = np.stack([ra[cell_idx] - half_width, ra[cell_idx] + half_width])
        wraps = np.floor(ra_bounds / 360).astype(np.int64)
        low, high = (
            np.searchsorted(sort_keys, (row - wraps) * 360 + ra_bounds)
            - start
            + wraps * (end - start)
        )
        non_empty = np.flatnonzero(low < high)
        cell_idx, start, end, low, high = (
            values[non_empty] for values in (cell_idx, start, end, low, high)
        )

        def is_out_of_range(position: np.ndarray) -> np.ndarray:
            neighbour_idx = start + position % (end - start)
            return (
                sum((axis[cell_idx] - axis[neighbour_idx]) ** 2 for axis in axes)
                > max_squared_chord[cell_idx]
            )

        def prefix_sum_at(position: np.ndarray) -> np.ndarray:
            (n_wraps, offset), first = np.divmod(position, end - start), np.maximum(
                start, cell_idx + 1
            )
            return (
                n_wraps * (prefix_sums[end] - prefix_sums[first])
                + prefix_sums[np.maximum(start + offset, first)]
            )

        high = np.minimum(high, low + end - start)
        low += is_out_of_range(low)
        return cell_idx, prefix_sum_at(
            np.maximum(high - is_out_of_range(high - 1), low)
        ) - prefix_sum_at(low)

    home_idx = np.flatnonzero(cells["is_home"].to_numpy(zero_copy_only=False))
    row_starts = row_offsets[:-1]
    # A polar row is half the height of the others, so one extra row can fall within the angle.
    for step in range(min(CELLS_PER_ANGLE + 2, len(row_starts))):
        lower = row_starts[: len(row_starts) - step]
        upper = row_starts[step:]
        remaining_hav = _haversine(np.minimum(search_radius[lower], 180)) - _haversine(
            dec[upper] - dec[lower]
        )
        half_widths = 2 * np.degrees(
            np.arcsin(
                np.sqrt(
                    np.clip(remaining_hav / (cos_dec[lower] * cos_dec[upper]), 0, 1)
                )
            )
        )
        is_row_in_range = np.append(
            (blocks[lower] == blocks[upper]) & (remaining_hav >= 0), False
        )
        home_idx = home_idx[is_row_in_range[row_ids[home_idx]]]
        cell_idx, n_nearby = count_nearby_photons(
            home_idx,
            row_ids[home_idx] + step,
            half_widths[row_ids[home_idx]] + _MARGIN_DEG,
        )
        n_later[cell_idx] += n_nearby
    return pa.record_batch({"block": blocks, "n": n, "n_later": n_later}).filter(
        n_later > 0
    )


def _haversine(degrees: np.ndarray) -> np.ndarray:
    return np.sin(np.radians(degrees) / 2) ** 2
