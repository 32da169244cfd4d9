"""Geometry on the celestial sphere.

Distances come from the chord between unit vectors. Unlike the law of cosines, that stays accurate at tiny
angles, and comparing squared chords takes no trigonometry per pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The galactic frame in J2000 degrees: its north pole, and the longitude of the north celestial pole.
GALACTIC_POLE_RA = 192.85948
GALACTIC_POLE_DEC = 27.12825
CELESTIAL_POLE_LONGITUDE = 122.93192


class Vector(NamedTuple):
    """Three columns holding a direction in space."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def toward(
        cls, ra: Column | str = "ra_deg", dec: Column | str = "dec_deg"
    ) -> Vector:
        """The unit vector of a position given in degrees."""
        ra, dec = F.radians(ra), F.radians(dec)
        return cls(F.cos(dec) * F.cos(ra), F.cos(dec) * F.sin(ra), F.sin(dec))

    @classmethod
    def named(cls, prefix: str) -> Vector:
        """The vector that ``columns`` stored under ``prefix``."""
        return cls(*(F.col(f"{prefix}_{axis}") for axis in cls._fields))

    def columns(self, prefix: str) -> dict[str, Column]:
        return {f"{prefix}_{axis}": part for axis, part in zip(self._fields, self)}

    def dot(self, other: Sequence[Column | float]) -> Column:
        return self.x * other[0] + self.y * other[1] + self.z * other[2]

    def normalised(self) -> Vector:
        """The same direction at unit length; null for the zero vector."""
        return Vector(*(F.try_divide(part, F.sqrt(self.dot(self))) for part in self))

    def squared_chord(self, other: Vector) -> Column:
        gap = Vector(self.x - other.x, self.y - other.y, self.z - other.z)
        return gap.dot(gap)

    def longitude(self) -> Column:
        """Degrees around the z axis, in [0, 360)."""
        return (F.degrees(F.atan2(self.y, self.x)) + 360.0) % 360.0

    def latitude(self) -> Column:
        """Degrees above the x-y plane. The vector need not have unit length."""
        return F.degrees(F.atan2(self.z, F.sqrt(self.x * self.x + self.y * self.y)))


def degrees_to_squared_chord(degrees: Column) -> Column:
    """The squared chord of an angle. From 180 degrees on it is infinite, so that it reaches every point."""
    chord = 2 * F.sin(F.radians(degrees) / 2)
    return F.when(degrees < 180, chord * chord).otherwise(math.inf)


def squared_chord_to_degrees(squared_chord: Column) -> Column:
    """The great-circle distance that a squared chord spans."""
    return F.degrees(2 * F.asin(F.least(F.sqrt(squared_chord) / 2, F.lit(1.0))))


def to_galactic(ra: Column, dec: Column) -> tuple[Column, Column]:
    """Galactic longitude in [0, 360) and latitude, in degrees, of an equatorial position."""
    sin_pole = math.sin(math.radians(GALACTIC_POLE_DEC))
    cos_pole = math.cos(math.radians(GALACTIC_POLE_DEC))
    turned = Vector.toward(ra - GALACTIC_POLE_RA, dec)
    tilted = Vector(
        turned.z * cos_pole - turned.x * sin_pole,
        turned.y,
        turned.z * sin_pole + turned.x * cos_pole,
    )
    longitude = (
        CELESTIAL_POLE_LONGITUDE + 360.0 - F.degrees(F.atan2(tilted.y, tilted.x))
    ) % 360.0
    return longitude, tilted.latitude()
