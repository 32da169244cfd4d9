"""Partitioned photon storage that supports week lookups and cone searches without a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.quality import is_valid_photon
from skytally.functions.sphere import Vector
from skytally.operators.circles import half_width_in_ra, max_squared_chord
from skytally.sources.tables import (
    MEASURES_SCHEMA,
    SCHEMAS,
    read_or_empty,
    read_parquet,
    write_table,
)
from skytally.storage.folders import week_folder

BAND_DEG = 10

# Pad the search bounds so that rounding errors do not exclude matching photons.
_TOLERANCE_DEG = 1e-6


def write_by_week(photons: DataFrame, folder: str) -> DataFrame:
    """Write a new table partitioned by ``week_no`` and read it back.

    Photons are stored in arrival order, so each task covers few weeks and no shuffle is needed.
    """
    return write_table(photons, folder, by=["week_no"])


def read_week(spark: SparkSession, folder: str, week: int) -> DataFrame:
    """Read the four measures for one week without listing other partitions. A missing week returns no rows."""
    return read_or_empty(spark, f"{folder}/{week_folder(week)}", MEASURES_SCHEMA)


def write_by_position(photons: DataFrame, folder: str) -> DataFrame:
    """Write valid photons partitioned by declination band and sorted by right ascension, then read them back.

    The sort key includes time to avoid skew when many photons share a position.
    """
    sort_keys = ("dec_band", "ra_deg", "time_met")
    banded_photons = photons.filter(is_valid_photon()).withColumn(
        "dec_band", F.floor(F.col("dec_deg") / BAND_DEG).cast("int")
    )
    sorted_photons = banded_photons.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return write_table(sorted_photons, folder, by=["dec_band"]).drop("dec_band")


def cone_search(
    spark: SparkSession, folder: str, ra: float, dec: float, radius: float
) -> DataFrame:
    """Find photons within a cone (in degrees) in ``write_by_position`` output, reading only overlapping row groups."""
    ra, dec, padded_radius = float(ra), float(dec), radius + _TOLERANCE_DEG
    half_width = half_width_in_ra(F.lit(dec), F.lit(padded_radius))
    in_west_wrap, in_ra_range, in_east_wrap = (
        F.col("ra_deg").between(centre - half_width, centre + half_width)
        for centre in (ra - 360, ra, ra + 360)
    )
    in_bands = F.col("dec_band").between(
        int((dec - padded_radius) // BAND_DEG), int((dec + padded_radius) // BAND_DEG)
    )
    in_cone = Vector.toward().squared_chord(
        Vector.toward(F.lit(ra), F.lit(dec))
    ) <= max_squared_chord(F.lit(float(radius)))
    photons = read_parquet(spark, folder, f"{SCHEMAS['photons']}, dec_band int")
    return photons.filter(
        in_bands & (in_west_wrap | in_ra_range | in_east_wrap) & in_cone
    ).drop("dec_band")
