"""Predefined analytical queries over the mission tables.

Each query takes a Spark session and the folder containing the tables, and returns a DataFrame. Queries that
write output use a new folder under ``spark.checkpoint.dir``; to control the location, call the underlying plan or
stream directly. Each ``<topic>_sql`` module defines the equivalent DuckDB SQL, which the tests compare against.

Unless a query documents otherwise:

* only valid photons are counted: those with a position on the sky and a finite energy. Rows are not deduplicated;
* a cell is the position rounded half to even, and ra 360 and ra 0 are distinct cells except on maps with neighbours;
* there are forty 10 GeV energy bins, each with an inclusive lower bound and an exclusive upper bound;
* a row's week comes from its source file, and its day from the detection time;
* a stored count that is missing, negative, fractional or implausibly large is treated as 0.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytally.queries import (
    counts,
    estimates,
    intake,
    listings,
    maps,
    markers,
    pictures,
    streams,
    totals,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions keyed by name, in topic module order."""
    return {
        name: query
        for module in (
            intake,
            counts,
            listings,
            totals,
            pictures,
            maps,
            markers,
            estimates,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
