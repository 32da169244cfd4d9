"""Detect periodic brightness per marker using a Fourier transform of photon counts in ten-minute bins.

Every trial period divides the span of ``N_TIME_BINS`` bins, so later bins are folded modulo that span. Each
marker's time series therefore has a fixed length, regardless of mission duration or source brightness.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.mission_time import period_number
from skytally.operators import exposure
from skytally.operators.circles import join_photons_to_circles, filter_usable_markers
from skytally.storage.workspace import checkpointed

TIME_BIN_S = 600
N_TIME_BINS = 32_768
SCHEMA = "marker_id bigint, n_photons bigint, top_power double, period_s double"


def find_dominant_periods(
    photons: DataFrame, markers: DataFrame, pointing: DataFrame, min_photons: int = 10
) -> DataFrame:
    """Return each marker's good-time ``n_photons``, its peak power (``top_power``) and that peak's ``period_s``.

    Power is computed on the counts minus their exposure-weighted expected values. It averages 2 for a steady source.
    """
    intervals = checkpointed(exposure.filter_pointed_intervals(pointing))
    circles, n_blocks = exposure.assign_blocks(filter_usable_markers(markers))
    matched_photons = join_photons_to_circles(
        exposure.with_good_time(photons, intervals).filter("is_good"), circles
    )
    binned_counts = matched_photons.groupBy(
        "block", "marker_id", _time_bin("time_met").alias("slot")
    ).count()
    counts = binned_counts.groupBy("block", "marker_id").agg(
        F.collect_list(F.struct("slot", "count")).alias("counts")
    )
    counts_and_pointing = counts.unionByName(
        exposure.join_blocks_to_pointing(
            circles, n_blocks, intervals, _time_bin("start_met")
        ),
        True,
    )

    def search_periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_marker, exposure_by_marker = (
            defaultdict(lambda: np.zeros(N_TIME_BINS)) for _ in range(2)
        )
        for batch in batches:
            for marker_id, sparse_counts in zip(
                batch["marker_id"].drop_null().to_pylist(), batch["counts"].drop_null()
            ):
                counts_by_marker[marker_id][sparse_counts.values.field("slot")] = (
                    sparse_counts.values.field("count")
                )
            for marker_ids, time_bins, exposures_s in exposure.iter_block_exposures(
                batch
            ):
                for marker_id, marker_exposure_s in zip(
                    marker_ids.tolist(), exposures_s
                ):
                    exposure_by_marker[marker_id][time_bins] += marker_exposure_s
        for marker_id, series in counts_by_marker.items():
            n_photons = series.sum()
            weights = exposure_by_marker[marker_id]
            if n_photons >= min_photons and weights.sum() >= exposure.MIN_EXPOSURE_S:
                powers = (
                    2
                    * np.abs(
                        np.fft.rfft(series - n_photons * weights / weights.sum())[1:]
                    )
                    ** 2
                    / n_photons
                )
                peak = {
                    "top_power": [powers.max()],
                    "period_s": [TIME_BIN_S * N_TIME_BINS / (powers.argmax() + 1)],
                }
                yield pa.record_batch(
                    {"marker_id": [marker_id], "n_photons": [int(n_photons)], **peak}
                )

    return (
        counts_and_pointing.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(search_periods, SCHEMA)
    )


def _time_bin(time_col: str) -> Column:
    return period_number(TIME_BIN_S, time_col) % N_TIME_BINS
