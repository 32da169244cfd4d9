"""Data quality checks for measurements. Every predicate returns null or false for nulls, and false for NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parquet row group pruning orders -0.0 below 0.0, so a pushed-down range filter must start at -0.0.
NEGATIVE_ZERO = -0.0
MAX_MISSION_TIME_S = 1e10


def is_finite(value: Column) -> Column:
    return (value > -math.inf) & (value < math.inf)


def is_on_sky(ra: str = "ra_deg", dec: str = "dec_deg") -> Column:
    """Check that right ascension is in [0, 360] and declination is in [-90, 90]."""
    return F.col(ra).between(NEGATIVE_ZERO, 360.0) & F.col(dec).between(-90.0, 90.0)


def is_mission_time(time_col: str = "time_met") -> Column:
    return F.col(time_col).between(NEGATIVE_ZERO, MAX_MISSION_TIME_S)


def is_valid_photon() -> Column:
    """Check that a photon has valid sky coordinates and a finite energy."""
    return is_on_sky() & is_finite(F.col("energy_mev"))


def is_valid_timed_photon() -> Column:
    """Check that a photon is valid and has a valid detection time."""
    return is_valid_photon() & is_mission_time()


def defect() -> Column:
    """Return the rejection reason: ``missing`` (null or non-finite value), else ``off_sky``; null if valid."""
    all_finite = (
        is_finite(F.col("ra_deg"))
        & is_finite(F.col("dec_deg"))
        & is_finite(F.col("energy_mev"))
    )
    return F.when(all_finite, F.when(~is_on_sky(), "off_sky")).otherwise("missing")
