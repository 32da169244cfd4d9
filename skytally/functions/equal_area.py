"""Equal-area sky projections. Unlike degree grid cells, their pixels do not shrink toward the poles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def healpix_pixel(n_side: int, ra: str = "ra_deg", dec: str = "dec_deg") -> Column:
    """Return a position's index among the ``12 * n_side**2`` HEALPix pixels, in RING order (Gorski et al., 2005).

    Pixel boundaries form two intersecting families of curves. Counting the curves that precede a position gives
    its iso-latitude ring and its offset within that ring.
    """
    if n_side < 1:
        raise ValueError(f"n_side must be positive, not {n_side}")
    z = F.sin(F.radians(dec))
    ra_quadrants = F.col(ra) % 360 / 90

    ascending_edge, descending_edge = (
        F.floor(n_side * (0.5 + ra_quadrants + slope * z)) for slope in (-0.75, 0.75)
    )
    belt_ring = n_side + ascending_edge - descending_edge
    belt_offset = F.floor(
        (ascending_edge + descending_edge - n_side + 1 + belt_ring % 2) / 2
    ) % (4 * n_side)
    belt_pixel = 2 * n_side * (n_side - 1) + 4 * n_side * belt_ring + belt_offset

    pole_distance = n_side * F.sqrt(3 * (1 - F.abs(z)))
    cap_ring = (
        F.floor(ra_quadrants % 1 * pole_distance)
        + F.floor((1 - ra_quadrants % 1) * pole_distance)
        + 1
    )
    cap_offset = F.floor(ra_quadrants * cap_ring)
    north_cap_pixel = 2 * cap_ring * (cap_ring - 1) + cap_offset
    south_cap_pixel = 12 * n_side**2 - 2 * cap_ring * (cap_ring + 1) + cap_offset

    return (
        F.when(z > 2 / 3, north_cap_pixel)
        .when(z < -2 / 3, south_cap_pixel)
        .otherwise(belt_pixel)
    )


def hammer_pixel(
    longitude: Column, latitude: Column, width: int, height: int
) -> dict[str, Column]:
    """Return a position's ``x`` and ``y`` pixel coordinates in a Hammer-Aitoff projection that fills the image.

    Longitude is 0 at the centre and increases toward smaller ``x``, as seen from inside the celestial sphere.
    """
    half_lon = F.radians((longitude + 180) % 360 - 180) / 2
    lat = F.radians(latitude)
    denominator = F.sqrt(1 + F.cos(lat) * F.cos(half_lon))
    axes = {
        "x": (-F.cos(lat) * F.sin(half_lon) / denominator, width),
        "y": (F.sin(lat) / denominator, height),
    }
    return {
        name: F.greatest(
            F.least(F.floor((1 + offset) / 2 * extent), F.lit(extent - 1)), F.lit(0)
        ).cast("int")
        for name, (offset, extent) in axes.items()
    }
