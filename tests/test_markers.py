"""Test nearest-marker search and light curve segmentation against brute force. Rows built here are synthetic."""

import math
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytally.models.change_points import find_optimal_segmentation
from skytally.queries import markers
from tests import awkward_tables
from tests.helpers import (
    assert_same_rows,
    angular_distances,
    collect_tuples,
    read_valid_markers,
    read_valid_photons,
)


def nearest_by_brute_force(data_dir):
    photons = read_valid_photons(data_dir)
    marker_rows = list(read_valid_markers(data_dir).itertuples())
    distances = np.array(
        [
            angular_distances(photons, marker.ra_deg, marker.dec_deg)
            for marker in marker_rows
        ]
    )
    nearest_idx = (distances <= distances.min(axis=0) + 1e-9).argmax(axis=0)
    rows = []
    for idx, marker in enumerate(marker_rows):
        energies = photons.energy_mev[
            (nearest_idx == idx) & (distances[idx] <= marker.radius_deg + 1e-9)
        ]
        rows.append(
            (
                marker.marker_id,
                int((nearest_idx == idx).sum()),
                len(energies),
                max(energies, default=None),
            )
        )
    return rows


def total_score(counts, starts):
    blocks = [counts[start:end] for start, end in pairwise([*starts, len(counts)])]
    return sum(
        sum(block) * math.log(max(sum(block), 1) / len(block)) - 6 for block in blocks
    )


def test_photons_are_assigned_to_nearest_marker(spark, data_dir):
    assert_same_rows(
        markers.nearest_marker_counts(spark, data_dir), nearest_by_brute_force(data_dir)
    )


def test_nearest_marker_counts_with_broadcast_disabled(
    spark, awkward_dir, no_broadcasts
):
    assert_same_rows(
        markers.nearest_marker_counts(spark, awkward_dir),
        nearest_by_brute_force(awkward_dir),
    )


def test_nearest_marker_search_misses_no_candidates_in_dense_clusters(spark, tmp_path):
    rng = np.random.default_rng(8)
    cluster = rng.normal((128.2, -45.2), 0.1, (60, 2)).tolist()
    polar_ring = [(15.0 * k, 89.0) for k in range(24)]
    marker_rows = [
        (100 - k, None, ra, dec, 1.0, None)
        for k, (ra, dec) in enumerate(cluster + polar_ring)
    ]
    awkward_tables.write_table(tmp_path, "sky_markers", marker_rows)
    awkward_tables.write_table(tmp_path, "photons", awkward_tables.photons())
    assert_same_rows(
        markers.nearest_marker_counts(spark, str(tmp_path)),
        nearest_by_brute_force(tmp_path),
    )


@given(st.lists(st.sampled_from([0, 0, 1, 3, 20, 90, 10**7]), min_size=1, max_size=8))
def test_optimal_segmentation_matches_exhaustive_search(counts):
    candidates = range(1, len(counts))
    segmentations = [
        [0, *splits]
        for n_splits in range(len(counts))
        for splits in combinations(candidates, n_splits)
    ]
    score, starts = find_optimal_segmentation(np.array(counts), penalty=6.0)
    assert score == pytest.approx(
        max(total_score(counts, segmentation) for segmentation in segmentations),
        abs=1e-5,
    )
    assert score == pytest.approx(total_score(counts, starts), abs=1e-5)


def test_light_curve_blocks_match_daily_counts_per_marker(spark, data_dir):
    photons = read_valid_photons(data_dir, timed=True)
    days, day_indices = np.unique(photons.time_met // 86_400, return_inverse=True)
    light_curves = {}
    for marker in read_valid_markers(data_dir).itertuples():
        in_radius = (
            angular_distances(photons, marker.ra_deg, marker.dec_deg)
            <= marker.radius_deg + 1e-9
        )
        if in_radius.any():
            light_curves[marker.marker_id] = np.bincount(
                day_indices[in_radius], minlength=len(days)
            )

    rows = collect_tuples(markers.light_curve_blocks(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(light_curves)
    for marker_id, n_photons, score, first_days, block_photons in rows:
        counts = light_curves[marker_id]
        starts = [list(days).index(day) for day in first_days]
        assert (n_photons, block_photons) == (
            counts.sum(),
            np.add.reduceat(counts, starts).tolist(),
        )
        assert score == pytest.approx(total_score(counts, starts))
        assert score == pytest.approx(find_optimal_segmentation(counts, 6.0)[0])
