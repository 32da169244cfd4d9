"""Event list exports per marker circle, for single-source analysis tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.mission_time import HOUR, period_number
from skytally.operators.circles import join_photons_to_circles, filter_usable_markers
from skytally.operators.exposure import filter_good_intervals, with_good_time
from skytally.operators.ordering import with_prefix_sum
from skytally.sources.tables import MEASURE_HEADERS, MEASURE_COLUMNS, write_csv
from skytally.storage.workspace import checkpointed, written


def export_event_lists(
    photons: DataFrame, markers: DataFrame, pointing: DataFrame, folder: str
) -> DataFrame:
    """Write each circle's good-time photons as CSV to ``<folder>/marker_id=<id>`` and return them with ``event_no``.

    Events are sorted by time, position and energy, and the order holds across files read in name order. Numbering
    is partitioned by hour to spread a bright circle over many tasks and avoid skew.
    """
    good_photons = with_good_time(photons, filter_good_intervals(pointing)).filter(
        "is_good"
    )
    matched = written(
        join_photons_to_circles(good_photons, filter_usable_markers(markers)).select(
            "marker_id", *MEASURE_COLUMNS
        )
    )
    ordered = with_prefix_sum(
        matched,
        F.lit(1),
        period_number(HOUR),
        MEASURE_COLUMNS,
        by=["marker_id"],
        sort=True,
    )
    events = checkpointed(
        ordered.selectExpr(
            "marker_id", "total_before + 1 AS event_no", *MEASURE_COLUMNS
        )
    )
    event_lists = events.sortWithinPartitions("marker_id", "event_no").drop("event_no")
    write_csv(
        event_lists.withColumnsRenamed(dict(zip(MEASURE_COLUMNS, MEASURE_HEADERS))),
        folder,
        by=["marker_id"],
    )
    return events
