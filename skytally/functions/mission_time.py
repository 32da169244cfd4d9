"""Mission elapsed time (MET) conversions. MET is seconds since 2001-01-01 00:00 UTC, without leap seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
START_OF_WEEK_ZERO = 233_712_000


def period_number(period_seconds: int, time_col: str = "time_met") -> Column:
    """Return the number of complete periods of ``period_seconds`` elapsed at a mission time."""
    return F.floor(F.col(time_col) / period_seconds).try_cast("int")


def day_number(time_col: str = "time_met") -> Column:
    return period_number(DAY, time_col)


def week_start(week_col: str = "week_no") -> Column:
    """Return the mission time at which a mission week starts."""
    return F.col(week_col).cast("long") * WEEK + START_OF_WEEK_ZERO


def week_number(time_col: str = "time_met") -> Column:
    """Return the mission week of an event time. A late-arriving photon's file may belong to a later week."""
    return F.floor((F.col(time_col) - START_OF_WEEK_ZERO) / WEEK).try_cast("int")
