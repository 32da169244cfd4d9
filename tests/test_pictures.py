"""Test rasterisation, PNG tiles and HEALPix pixels against reference arrays built cell by cell."""

import random
from collections import Counter

import numpy as np
import pytest

from skytally.functions.equal_area import healpix_pixel
from skytally.operators.raster import Canvas, paint_opaque
from skytally.queries import counts, pictures, pictures_sql
from tests.helpers import make_df, read_png, run_sql, collect_tuples, read_valid_photons

POSITION_SCHEMA = "ra_deg double, dec_deg double"


def healpix_centres(n_side):
    """Yield the (ra, dec) centre of each HEALPix pixel in RING order, starting at the north pole."""
    for ring in range(1, 4 * n_side):
        pole_dist = min(ring, 4 * n_side - ring)
        if pole_dist < n_side:
            z = np.sign(2 * n_side - ring) * (1 - (pole_dist / n_side) ** 2 / 3)
            n_per_quadrant = pole_dist
            shift = 0.5
        else:
            z = (4 - 2 * ring / n_side) / 3
            n_per_quadrant = n_side
            shift = (ring - n_side + 1) % 2 / 2
        for idx in range(4 * n_per_quadrant):
            yield 90 * (idx + shift) / n_per_quadrant, np.degrees(np.arcsin(z))


@pytest.mark.parametrize("offset, radius", [(3, 1), (0, 2)])
def test_later_cells_overwrite_earlier_cells(spark, offset, radius):
    rng = random.Random(10)
    positions = sorted(
        {
            (rng.choice((-90, -89, 0, 1, 86, 87, 90)), rng.randrange(-5, 6) % 361)
            for _ in range(50)
        }
    )
    cells = [(ra, dec, *rng.choices(range(256), k=3)) for dec, ra in positions]
    expected = np.full((360, 180, 4), (0, 0, 0, 255))
    for ra, dec, *colour in cells:
        x, y = ra + offset, dec + 90 + offset
        expected[
            max(x - radius, 0) : x + radius, max(y - radius, 0) : y + radius, :3
        ] = colour

    shuffled = make_df(
        spark,
        rng.sample(cells, len(cells)),
        "cell_ra int, cell_dec int, red int, green int, blue int",
    )
    pixels = np.array(
        sorted(
            collect_tuples(paint_opaque(shuffled, Canvas(offset=offset, radius=radius)))
        )
    )
    np.testing.assert_array_equal(pixels[:, 2:].reshape(360, 180, 4), expected)


def test_stitched_png_tiles_match_fine_grid_image(spark, awkward_dir):
    pixels = np.array(
        collect_tuples(run_sql(awkward_dir, pictures_sql.SKY_IMAGE_FINE_GRID))
    )
    expected, image = np.zeros((2, 3600, 1800, 3), np.uint8)
    expected[pixels[:, 0], pixels[:, 1]] = pixels[:, 2:]
    tiles = collect_tuples(pictures.sky_image_tiles(spark, awkward_dir))
    for x, y, _, png in tiles:
        image[512 * x : 512 * (x + 1), 512 * y : 512 * (y + 1)] = read_png(png)[..., :3]
    assert np.array_equal(image, expected) and sum(tile[2] for tile in tiles) == len(
        pixels
    )


@pytest.mark.parametrize("n_side", [1, 2, 64])
def test_healpix_pixels_use_ring_ordering(spark, n_side):
    rows = collect_tuples(
        make_df(spark, list(healpix_centres(n_side)), POSITION_SCHEMA).select(
            healpix_pixel(n_side)
        )
    )
    assert rows == [(pixel_no,) for pixel_no in range(12 * n_side**2)]


def test_healpix_pixels_have_equal_areas(spark):
    fibonacci_sphere = spark.range(192_000).selectExpr(
        "id * 137.50776405D % 360 AS ra_deg",
        "degrees(asin((id + 0.5D) / 96000 - 1)) AS dec_deg",
    )
    counts_by_pixel = dict(
        collect_tuples(fibonacci_sphere.groupBy(healpix_pixel(4)).count())
    )
    assert counts_by_pixel == pytest.approx(dict.fromkeys(range(192), 1000), rel=0.02)


def test_equal_area_counts_preserve_all_photons_including_at_poles(spark, data_dir):
    bin_counts = Counter()
    for pixel_no, bin_no, n_photons in collect_tuples(
        counts.equal_area_counts(spark, data_dir)
    ):
        assert 0 <= pixel_no < 12 * 64**2
        bin_counts[bin_no] += n_photons
    assert bin_counts == Counter(
        read_valid_photons(data_dir).query("0 <= energy_mev < 400000").energy_mev
        // 10_000
    )
