"""Tests for map, marker and band queries against hand-computed results for 14 synthetic photons."""

import math

import pytest

from skytally import queries
from tests import awkward_tables
from tests.helpers import assert_same_rows

# Week 1: 12 photons at the same position. Week 2: one photon 1.5 degrees north of it and one far away.
PHOTONS = [
    *(
        (1, 10.0, 128.0, -45.0, energy)
        for energy in [100.0] * 9 + [15_000.0] * 2 + [70_000.0]
    ),
    (2, 86_410.0, 128.0, -43.5, 100.0),
    (2, 86_500.0, 359.75, 0.0, 130_000.0),
]

# One interval covering the week 1 photons, with 50 s of livetime and the detector pointing 60 degrees north of them.
POINTING = [(1, 0.0, 100.0, 50.0, 128.0, 15.0, 1)]
MARKERS = [(1, None, 128.0, -45.0, 1.0, None), (2, None, 128.0, -44.6, 0.5, None)]
ARCHIVED_COUNTS = [(1, 10.0, 5.0, *map(float, range(1, 41)))]

# Query name -> (SQL predicate applied to the result, expected rows).
EXPECTED = {
    "rolling_four_week_counts": (
        "true",
        [
            (1, 128, -45, 12, 12, 12),
            (2, 128, -45, 0, 12, -12),
            (2, 128, -44, 1, 1, 1),
            (2, 360, 0, 1, 1, 1),
        ],
    ),
    "brightest_cells": (
        "week_no = 1",
        [(1, "red", 1, 128, -45, 11, 1.0), (1, "green", 1, 128, -45, 1, 1.0)],
    ),
    "flaring_cells": ("true", [(1, 128, -45, 12, 1.0, 11.0)]),
    "source_candidates": ("true", [(128, -45, 12, 1 / 40, 11.975 * math.sqrt(40))]),
    "smoothed_sky_map": (
        "cell_ra = 359 AND cell_dec = 0",
        [
            (
                359,
                0,
                0,
                24 / 256,
                24 / 256 / math.degrees(2 * math.sin(math.radians(0.5))),
            )
        ],
    ),
    "clipped_background": (
        "background > 0",
        [(12, -5, 99, 1 / 99, 12, 1), (35, 0, 100, 0.01, 0, 0)],
    ),
    "good_time_rates": ("true", [(0, 12, 12, 50.0, 0.24), (1, 2, 0, 0.0, None)]),
    "marker_light_curves": (
        "marker_id = 1",
        [(1, 0, 12, 3, 100_900 / 12), (1, 1, 0, 0, None)],
    ),
    "marker_weekly_rates": ("marker_id = 1", [(1, -387, 12, 25.0, 0.48)]),
    "marker_spectra": (
        "marker_id = 1 AND n_inside > 0",
        [(1, 0, 9, 1, 0.333367182), (1, 1, 2, 0, 0.0), (1, 7, 1, 0, 0.0)],
    ),
    "refine_marker_centroids": ("marker_id = 2", [(2, 128.0, -45.0, 12)]),
    "band_sums": ("true", [(10, 5, 820, 171, 21, 57, 93, 1, 27, 26 / 28)]),
    "band_maxima": (
        "true",
        [
            ("red", 11, 128, -45, 3, 2, 0),
            ("green", 1, 128, -45, 3, 1, 0),
            ("blue", 1, 360, 0, 3, 1, 0),
        ],
    ),
    "marker_circle_counts": (
        "true",
        [(1, 1, 12, 11, 1, 0, 1.0), (2, 1, 1, 1, 0, 0, 0.5)],
    ),
    "sky_image_normalised": (
        "x != 131",
        [(130, 47, 255, 255, 0), (130, 48, 23, 0, 0), (130, 49, 23, 0, 0)],
    ),
    "clipped_image_cells": ("true", [(360, 0, 363, 93, 0, 1)]),
}


@pytest.fixture(scope="module")
def small_sky(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("by_hand")
    tables = {"photons": PHOTONS, "pointing_history": POINTING, "sky_markers": MARKERS}
    for name, rows in {**tables, "archived_counts": ARCHIVED_COUNTS}.items():
        awkward_tables.write_table(tables_dir, name, rows)
    return str(tables_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, small_sky, name):
    predicate, expected_rows = EXPECTED[name]
    assert_same_rows(
        queries.get_query_registry()[name](spark, small_sky).filter(predicate),
        expected_rows,
    )
