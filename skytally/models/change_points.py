"""Change point detection on daily photon counts using Bayesian blocks (Scargle et al., 2013)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.ordering import collect_distinct_periods
from skytally.storage.workspace import checkpointed

BLOCKS_SCHEMA = "marker_id bigint, n_photons bigint, score double, block_starts array<int>, block_photons array<bigint>"


def fit_bayesian_blocks(daily_counts: DataFrame, penalty: float = 6.0) -> DataFrame:
    """Find the optimal segmentation of the observed days for each marker from ``circles.count_daily_photons``.

    Each marker's group has at most one row per day, regardless of its photon count.
    """
    daily_counts = checkpointed(daily_counts)
    days = np.array(collect_distinct_periods(daily_counts, "day_no"), np.int32)

    def segment_light_curve(light_curve: pa.Table) -> pa.Table:
        counts = np.zeros(len(days), np.int64)
        counts[np.searchsorted(days, light_curve["day_no"].to_numpy())] = light_curve[
            "n_photons"
        ].to_numpy()
        score, starts = find_optimal_segmentation(counts, penalty)
        return pa.table(
            {
                "marker_id": light_curve["marker_id"][:1],
                "n_photons": [counts.sum()],
                "score": [score],
                "block_starts": [days[starts]],
                "block_photons": [np.add.reduceat(counts, starts)],
            }
        )

    # Each marker has little data but is CPU-heavy, so set the partition count explicitly rather than by input size.
    n_partitions = daily_counts.sparkSession.sparkContext.defaultParallelism
    light_curves = daily_counts.filter(F.isnotnull("marker_id")).repartition(
        n_partitions, "marker_id"
    )
    return light_curves.groupBy("marker_id").applyInArrow(
        segment_light_curve, BLOCKS_SCHEMA
    )


def find_optimal_segmentation(
    counts: np.ndarray, penalty: float
) -> tuple[float, list[int]]:
    """Maximise the sum of ``n * ln(n / days) - penalty`` over contiguous blocks; return the score and start indices."""
    n_days = len(counts)
    prefix_sums = np.append(0.0, np.cumsum(counts))
    block_lengths = np.arange(n_days, 0, -1.0)
    best_scores = np.zeros(n_days + 1)
    last_start = np.zeros(n_days + 1, int)
    for end in range(1, n_days + 1):
        block_counts = prefix_sums[end] - prefix_sums[:end]
        scores = best_scores[:end] + block_counts * np.log(
            np.maximum(block_counts, 1) / block_lengths[-end:]
        )
        last_start[end] = start = scores.argmax()
        best_scores[end] = scores[start] - penalty
    starts = [last_start[n_days]]
    while starts[-1] > 0:
        starts.append(last_start[starts[-1]])
    return best_scores[n_days], starts[::-1]
