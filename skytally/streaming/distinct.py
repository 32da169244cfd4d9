"""Streaming deduplication of photons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.mission_time import day_number
from skytally.functions.quality import is_valid_timed_photon
from skytally.operators.joins import fits_broadcast
from skytally.operators.ordering import count_rows_per_period
from skytally.sources.tables import MEASURE_COLUMNS, MEASURES_SCHEMA
from skytally.storage.store import Table
from skytally.streaming.job import StreamJob


class DistinctPhotonStream(StreamJob):
    """Maintain an append-only table of deduplicated photons, partitioned by detection day.

    Duplicates have the same event time regardless of when they arrive. A batch is therefore compared only with
    the day partitions it overlaps, and the table itself serves as the deduplication state.
    If few of its photons fall in those partitions, their times are broadcast to filter the stored rows without
    a shuffle. Duplicates are combined map-side, and new rows are then rebalanced into a few files per day.
    """

    PHOTONS = Table("photons", f"{MEASURES_SCHEMA}, day_no int", ("day_no",))

    def update(self, batch: DataFrame) -> None:
        # Adding zero normalizes -0.0 to 0.0.
        photons = batch.filter(is_valid_timed_photon()).select(
            [(F.col(name) + 0.0).alias(name) for name in MEASURE_COLUMNS]
        )
        day = day_number().alias("day_no")
        rows_per_day = count_rows_per_period(photons, day)
        overlapping_days = sorted(
            self.store.partitions(self.PHOTONS).intersection(rows_per_day)
        )
        stored = self.store.read(self.PHOTONS, overlapping_days)
        if overlapping_days and fits_broadcast(
            self.store.spark, sum(map(rows_per_day.get, overlapping_days))
        ):
            event_times = photons.filter(day.isin(overlapping_days)).select("time_met")
            stored = stored.join(F.broadcast(event_times), "time_met", "left_semi")
        combined = photons.withColumn("is_new", F.lit(True)).union(
            stored.select(*MEASURE_COLUMNS, F.lit(False))
        )
        new_photons = (
            combined.groupBy(*MEASURE_COLUMNS)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
        )
        self.store.append(self.PHOTONS, new_photons.select(*MEASURE_COLUMNS, day))
        self.store.compact(self.PHOTONS, self.batches_per_compaction)

    def result(self) -> DataFrame:
        return self.store.read(self.PHOTONS).select(*MEASURE_COLUMNS)
