"""Synthetic sky model with known sources, used to check that a fit recovers them."""

from typing import NamedTuple

import numpy as np

from tests import awkward_tables
from tests.awkward_tables import NAN, week_start


class Source(NamedTuple):
    ra: float
    dec: float
    n_photons: int
    width: float
    index: float


STEADY_SOURCE = Source(40.3, 20.2, 3000, 0.15, 1.6)
BLENDED_SOURCES = (
    Source(100.0, -30.0, 2000, 0.2, 2.2),
    Source(100.0, -29.2, 1000, 0.2, 1.5),
)
RA_WRAPAROUND_SOURCE = Source(359.95, 50.0, 800, 0.1, 2.0)
BACKGROUND_GRADIENT_SOURCE = Source(204.4, 4.0, 1200, 0.15, 1.8)
WIDE_SOURCE = Source(70.5, -10.3, 20_000, 1.0, 2.0)
CLOSE_SOURCES = (
    Source(100.0, 0.0, 3000, 0.05, 2.0),
    Source(100.4, 0.3, 3000, 0.05, 1.7),
)
UNMARKED_CLOSE_SOURCES = (
    Source(10.1, -60.1, 2000, 0.05, 2.0),
    Source(10.1, -59.7, 1000, 0.05, 1.7),
)
UNTIMED_SOURCE = Source(280.0, 40.0, 1500, 0.1, 2.0)
SOURCES = (
    STEADY_SOURCE,
    *BLENDED_SOURCES,
    RA_WRAPAROUND_SOURCE,
    BACKGROUND_GRADIENT_SOURCE,
    WIDE_SOURCE,
    *CLOSE_SOURCES,
    *UNMARKED_CLOSE_SOURCES,
    UNTIMED_SOURCE,
)

# As wide as the background zones it overlaps, so its fit is less well constrained than the others.
VERY_WIDE_SOURCE = Source(320.0, 61.0, 20_000, 1.5, 1.7)

# Markers are slightly offset from their sources. Markers 4 and 5 have no source; 5 lies on the background gradient.
MARKERS = [
    (1, 40.2, 20.3),
    (2, 100.1, -30.1),
    (3, 99.9, -29.1),
    (4, 300.0, -10.0),
    (5, 199.4, 1.4),
]
MARKERS += [(6, 70.6, -10.2), (7, 100.0, 0.0), (8, 100.45, 0.35)]


def _apply_tangent_offsets(ra, dec, dx, dy):
    """Convert tangent-plane offsets around (ra, dec) to sky coordinates. All values are in degrees."""
    dec = np.radians(dec)
    dx = np.radians(dx)
    dy = np.radians(dy)
    radial = np.cos(dec) - dy * np.sin(dec)
    z = np.sin(dec) + dy * np.cos(dec)
    return ra + np.degrees(np.arctan2(dx, radial)), np.degrees(
        np.arctan2(z, np.hypot(dx, radial))
    )


def photons():
    rng = np.random.default_rng(9)
    batches = []

    def add_photons(ra, dec, spectral_index, start_time=week_start(860)):
        energy = 200 * rng.random(len(ra)) ** (1 / (1 - spectral_index))
        batches.append(
            np.column_stack(
                [start_time + rng.uniform(0, 2000, len(ra)), ra % 360, dec, energy]
            )
        )

    for source in (*SOURCES, VERY_WIDE_SOURCE):
        dx, dy = rng.normal(0, source.width, (2, source.n_photons))
        start_time = NAN if source is UNTIMED_SOURCE else week_start(860)
        add_photons(
            *_apply_tangent_offsets(source.ra, source.dec, dx, dy),
            source.index,
            start_time,
        )
    add_photons(
        rng.uniform(0, 360, 20_000),
        np.degrees(np.arcsin(rng.uniform(-1, 1, 20_000))),
        2.4,
    )
    add_photons(rng.normal(202, 12, 120_000), rng.laplace(0, 4, 120_000), 2.4)
    edge_case_rows = [
        (None, 40.3, 20.2, 500.0),
        (1.0, NAN, 0.0, 500.0),
        (1.0, -999.0, 0.0, 500.0),
        (1.0, 5.0, 5.0, None),
    ]
    return [(860, *row) for row in np.concatenate(batches).tolist() + edge_case_rows]


def write(output_dir):
    """Write the photon, pointing history and marker tables, and return the directory path.

    The detector points at the steady source's tile, with 800 s of livetime in the first half of the observation.
    """
    interval = (860, week_start(860), week_start(860) + 1000, 800.0, 45.0, 25.0, 1)
    awkward_tables.write_table(output_dir, "photons", photons())
    awkward_tables.write_table(output_dir, "pointing_history", [interval, interval])
    awkward_tables.write_table(
        output_dir,
        "sky_markers",
        [(marker_id, None, ra, dec, 0.5, None) for marker_id, ra, dec in MARKERS],
    )
    return str(output_dir)
