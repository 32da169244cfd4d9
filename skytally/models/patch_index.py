"""Task-local spatial index for finding circles near a direction when the circles change on every fit iteration."""

from __future__ import annotations

import numpy as np

N_ROWS, N_COLUMNS = 180, 360


class PatchIndex:
    """Index circles (unit-vector centres, radii in radians) by the one-degree patches they may overlap."""

    def __init__(self, centres: np.ndarray, radii: np.ndarray) -> None:
        (ra, dec), radii_deg = _vectors_to_ra_dec(centres), np.degrees(radii)
        max_ra_offset = np.degrees(
            np.arcsin(np.clip(np.sin(radii) / np.cos(np.radians(dec)), 0, 1))
        )
        half_width = np.where(np.abs(dec) + radii_deg < 90, max_ra_offset, 180)
        first_column, last_column = (
            np.floor(edge).astype(int) for edge in (ra - half_width, ra + half_width)
        )
        first_row = _dec_to_row(dec - radii_deg)
        n_columns = np.minimum(last_column - first_column + 1, N_COLUMNS)
        circle_indices, offsets = _expand_run_lengths(
            (_dec_to_row(dec + radii_deg) - first_row + 1) * n_columns
        )
        row_offsets, column_offsets = np.divmod(offsets, n_columns[circle_indices])
        patch_ids = (first_row[circle_indices] + row_offsets) * N_COLUMNS + (
            first_column[circle_indices] + column_offsets
        ) % N_COLUMNS
        self._patches = np.sort(patch_ids)
        self._circles = circle_indices[np.argsort(patch_ids)]

    def near(self, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of direction and circle indices for the circles in each direction's patch."""
        return self.under(get_patch_ids(directions))

    def under(self, patch_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``patch_ids`` and circle indices for the circles in each patch."""
        starts, ends = np.searchsorted(self._patches, [patch_ids, patch_ids + 1])
        query_indices, offsets = _expand_run_lengths(ends - starts)
        return query_indices, self._circles[starts[query_indices] + offsets]


def get_patch_ids(directions: np.ndarray) -> np.ndarray:
    """Return the id of the one-degree patch containing each direction."""
    ra, dec = _vectors_to_ra_dec(directions)
    return _dec_to_row(dec) * N_COLUMNS + np.floor(ra).astype(int) % N_COLUMNS


def _vectors_to_ra_dec(vectors: np.ndarray) -> np.ndarray:
    x, y, z = vectors.T
    return np.degrees([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))])


def _dec_to_row(dec: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(dec).astype(int) + N_ROWS // 2, 0, N_ROWS - 1)


def _expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - (np.cumsum(lengths) - lengths)[run_indices],
    )
