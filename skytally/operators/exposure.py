"""Good time intervals and detector exposure across the sky.

Good intervals are merged into non-overlapping spans and binned by hour. Photons are then range-joined with the
hour as the join key. Each matches at most one span, so the join creates no duplicates and needs no photon id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.grid import (
    TILE_COLUMNS,
    TILE_DEGREES,
    N_RA_TILES,
    N_DEC_TILES,
    build_tile_grid,
    tile,
)
from skytally.functions.mission_time import HOUR, day_number, period_number, week_number
from skytally.functions.quality import (
    is_finite,
    is_mission_time,
    is_on_sky,
    is_valid_photon,
    is_valid_timed_photon,
)
from skytally.functions.sphere import Vector
from skytally.operators.circles import join_photons_to_circles, filter_usable_markers
from skytally.operators.counts import sum_by_key
from skytally.operators.joins import join_lookup
from skytally.storage.workspace import checkpointed

GOOD_QUALITY = 1
MIN_EXPOSURE_S = 1.0
_INTERVALS_PER_PRODUCT = 128
_MARKERS_PER_BLOCK = 64


def filter_good_intervals(pointing: DataFrame) -> DataFrame:
    """Return distinct pointing rows with good quality, positive live time and a valid start before their stop."""
    has_livetime = is_finite(F.col("livetime_s")) & (F.col("livetime_s") > 0)
    has_valid_range = (
        is_mission_time("start_met")
        & is_mission_time("stop_met")
        & (F.col("start_met") < F.col("stop_met"))
    )
    return pointing.filter(
        (F.col("data_quality") == GOOD_QUALITY) & has_livetime & has_valid_range
    ).distinct()


def filter_pointed_intervals(pointing: DataFrame) -> DataFrame:
    """Return the good intervals that have valid detector axis coordinates."""
    return filter_good_intervals(pointing).filter(
        is_on_sky("axis_ra_deg", "axis_dec_deg")
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals into non-overlapping spans [``start_met``, ``stop_met``) that cover the same time.

    Intervals are merged per start day, then trimmed where they overlap spans from earlier days.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    with_day = intervals.select(
        "start_met", "stop_met", day_number("start_met").alias("day_no")
    )
    day_window = Window.partitionBy("day_no").orderBy("start_met", "stop_met")
    is_after_gap = F.col("start_met") > F.max("stop_met").over(
        day_window.rowsBetween(*preceding_frame)
    )
    spans = (
        with_day.withColumn("after_gap", is_after_gap)
        .withColumn("span_no", F.count_if("after_gap").over(day_window))
        .groupBy("day_no", "span_no")
        .agg(F.min("start_met").alias("start_met"), F.max("stop_met").alias("stop_met"))
    )
    preceding_days_window = Window.orderBy("day_no").rowsBetween(*preceding_frame)
    prior_coverage = with_day.groupBy("day_no").agg(
        F.max(F.max("stop_met")).over(preceding_days_window).alias("covered_until")
    )
    trimmed = spans.join(prior_coverage, "day_no").selectExpr(
        "greatest(start_met, covered_until) AS start_met", "stop_met"
    )
    return trimmed.filter(F.col("start_met") < F.col("stop_met"))


def with_good_time(
    photons: DataFrame, intervals: DataFrame, keep_untimed: bool = False
) -> DataFrame:
    """Return valid, timestamped photons with an ``is_good`` flag for those that fall within any interval.

    With ``keep_untimed``, valid photons without a valid timestamp are also kept, with ``is_good`` false.
    """
    hours = F.sequence(
        period_number(HOUR, "start_met"), period_number(HOUR, "stop_met")
    )
    spans = checkpointed(
        merge_intervals(intervals).withColumn("hour", F.explode(hours))
    )
    valid_photons = photons.filter(
        is_valid_photon() if keep_untimed else is_valid_timed_photon()
    )
    valid_photons = valid_photons.withColumn(
        "hour", F.when(is_mission_time(), period_number(HOUR))
    )
    is_in_span = (F.col("start_met") <= F.col("time_met")) & (
        F.col("time_met") < F.col("stop_met")
    )
    joined = join_lookup(
        valid_photons, spans, "hour", spans.count(), "left", where=is_in_span
    )
    return joined.select(*photons.columns, F.isnotnull("start_met").alias("is_good"))


def compute_daily_rates(photons: DataFrame, pointing: DataFrame) -> DataFrame:
    """Return daily total and good-time photon counts, live time (by interval start day) and count rate."""
    intervals = filter_good_intervals(pointing)
    photons_with_day = with_good_time(photons, intervals).withColumn(
        "day_no", day_number()
    )
    intervals_with_day = intervals.withColumn("day_no", day_number("start_met"))
    daily_totals = sum_by_key(
        photons_with_day.selectExpr(
            "day_no", "1L AS n_photons", "bigint(is_good) AS n_good", "0D AS livetime_s"
        ),
        intervals_with_day.selectExpr(
            "day_no", "0L AS n_photons", "0L AS n_good", "livetime_s"
        ),
        keys=["day_no"],
    )
    return daily_totals.withColumn("rate_hz", F.try_divide("n_good", "livetime_s"))


def compute_tile_exposure(intervals: DataFrame) -> DataFrame:
    """Compute ``exposure_s`` for every ten-degree tile: live time weighted by the cosine of the off-axis angle."""
    zero_exposure = build_tile_grid(intervals.sparkSession).withColumn(
        "exposure_s", F.lit(0.0)
    )
    partial_sums = intervals.select(_weighted_axis()).mapInArrow(
        _sum_exposure, zero_exposure.schema.simpleString()
    )
    return sum_by_key(partial_sums, zero_exposure, keys=TILE_COLUMNS)


def compute_marker_exposure(
    circles: DataFrame, intervals: DataFrame, period: Column
) -> DataFrame:
    """Compute ``exposure_s`` at each marker's position, for every ``period`` in which an interval starts."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                (
                    np.repeat(ids, len(periods)),
                    np.tile(periods, len(ids)),
                    exposure.ravel(),
                )
                for ids, periods, exposure in iter_block_exposures(batch)
            ]
            yield pa.record_batch(
                list(map(np.concatenate, zip(*chunks))),
                ["marker_id", "period", "exposure_s"],
            )

    blocks = join_blocks_to_pointing(*assign_blocks(circles), intervals, period)
    partial_sums = blocks.mapInArrow(
        compute_partial_sums, "marker_id bigint, period int, exposure_s double"
    )
    return sum_by_key(partial_sums, keys=["marker_id", "period"])


def assign_blocks(circles: DataFrame) -> tuple[DataFrame, int]:
    """Hash each circle into a ``block`` of a few dozen, and return the circles and the number of blocks."""
    n_blocks = circles.count() // _MARKERS_PER_BLOCK + 1
    return circles.withColumn("block", F.pmod(F.hash("marker_id"), n_blocks)), n_blocks


def join_blocks_to_pointing(
    circles_with_block: DataFrame, n_blocks: int, intervals: DataFrame, period: Column
) -> DataFrame:
    """Return one row per ``block`` of ``markers`` and day of the pointing log, with that day's detector ``axes``.

    Every interval exposes half the sky, so exposure is computed as a block matrix product, one block pair per row.
    """
    direction = (
        component.alias(name)
        for name, component in zip(Vector._fields, Vector.toward())
    )
    markers = circles_with_block.groupBy("block").agg(
        F.collect_list(F.struct("marker_id", *direction)).alias("markers")
    )
    axes = F.sort_array(
        F.collect_list(F.struct(period.alias("period"), *_weighted_axis()))
    ).alias("axes")
    daily_axes = intervals.groupBy(day_number("start_met")).agg(axes)
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    return markers.join(daily_axes.select("axes", block_ids), "block")


def iter_block_exposures(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield marker ids, distinct periods and their exposure matrix in seconds per ``join_blocks_to_pointing`` row."""
    for markers, axes in zip(batch["markers"].drop_null(), batch["axes"].drop_null()):
        (ids, *directions), (periods, *weighted_axes) = (
            map(np.asarray, rows.values.flatten()) for rows in (markers, axes)
        )
        distinct_periods, offsets = np.unique(periods, return_index=True)
        yield ids, distinct_periods, np.add.reduceat(
            np.maximum(np.column_stack(directions) @ weighted_axes, 0), offsets, axis=1
        )


def exposure_corrected_rate(count_column: str) -> Column:
    """Divide ``count_column`` by ``exposure_s``; null where the exposure is below ``MIN_EXPOSURE_S``."""
    return F.when(
        F.col("exposure_s") >= MIN_EXPOSURE_S, F.col(count_column) / F.col("exposure_s")
    )


def compute_tile_rates(photons: DataFrame, pointing: DataFrame) -> DataFrame:
    """Return the good-time photon count ``n_good``, ``exposure_s`` and their ratio ``rate_hz`` per ten-degree tile."""
    intervals = filter_pointed_intervals(pointing)
    good_photons = (
        with_good_time(photons, intervals).filter("is_good").withColumns(tile())
    )
    tile_totals = sum_by_key(
        good_photons.selectExpr(*TILE_COLUMNS, "1L AS n_good", "0D AS exposure_s"),
        compute_tile_exposure(intervals).selectExpr(
            *TILE_COLUMNS, "0L AS n_good", "exposure_s"
        ),
        keys=TILE_COLUMNS,
    )
    return tile_totals.withColumn("rate_hz", exposure_corrected_rate("n_good"))


def compute_weekly_marker_rates(
    photons: DataFrame, markers: DataFrame, pointing: DataFrame
) -> DataFrame:
    """Return ``n_good``, ``exposure_s`` at the marker's centre and ``rate_hz`` per marker and detection week."""
    intervals = checkpointed(filter_pointed_intervals(pointing))
    circles = filter_usable_markers(markers)
    good_photons = (
        with_good_time(photons, intervals)
        .filter("is_good")
        .withColumn("week_no", week_number())
    )
    exposure = compute_marker_exposure(circles, intervals, week_number("start_met"))
    weekly_totals = sum_by_key(
        join_photons_to_circles(good_photons, circles).selectExpr(
            "marker_id", "week_no", "1L AS n_good", "0D AS exposure_s"
        ),
        exposure.selectExpr(
            "marker_id", "period AS week_no", "0L AS n_good", "exposure_s"
        ),
        keys=["marker_id", "week_no"],
    )
    return weekly_totals.withColumn("rate_hz", exposure_corrected_rate("n_good"))


def _weighted_axis() -> list[Column]:
    axis = Vector.toward("axis_ra_deg", "axis_dec_deg")
    return [
        (component * F.col("livetime_s")).alias(name)
        for name, component in zip(Vector._fields, axis)
    ]


def _sum_exposure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the exposure per tile within one partition."""
    tile_dec, tile_ra = (
        np.mgrid[-N_DEC_TILES // 2 : N_DEC_TILES // 2, :N_RA_TILES]
        .reshape(2, -1)
        .astype(np.int32)
    )
    ra = np.radians((tile_ra + 0.5) * TILE_DEGREES)
    dec = np.radians((tile_dec + 0.5) * TILE_DEGREES)
    centres = np.array(
        [np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)]
    )
    exposure = np.zeros(len(ra))
    for batch in batches:
        axes = np.column_stack(batch.columns)
        for offset in range(0, len(axes), _INTERVALS_PER_PRODUCT):
            exposure += np.maximum(
                axes[offset : offset + _INTERVALS_PER_PRODUCT] @ centres, 0
            ).sum(axis=0)
    yield pa.record_batch(
        {"tile_ra": tile_ra, "tile_dec": tile_dec, "exposure_s": exposure}
    )
