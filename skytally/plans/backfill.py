"""Resumable, idempotent backfill of weekly counts.

Counts are stored per week and totals are recomputed from them rather than incremented, so an interrupted run
or a reprocessed week neither loses nor duplicates counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS
from skytally.operators.counts import count_by_bin
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.storage.store import Store, Table

WEEKLY = Table(
    "weekly",
    "week_no int, cell_ra int, cell_dec int, bin_no int, n_photons bigint",
    ("week_no",),
)
TOTALS = Table(
    "totals",
    "cell_ra int, cell_dec int, bin_no int, n_photons bigint, n_weeks int, last_week int",
)


class Backfill:
    """Weekly counts and their totals for one combination of settings, stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.settings = settings
        self.store = Store(spark, settings.folder(root))

    @property
    def weeks_done(self) -> set[int]:
        return set(self.store.notes.get("weeks_done", []))

    def resume(
        self, photons: DataFrame, weeks: Sequence[int], weeks_per_commit: int = 26
    ) -> list[int]:
        """Process and return the weeks that are still pending. An interruption loses at most one commit's work."""
        pending_weeks = sorted(set(weeks) - self.weeks_done)
        for week_batch in batched(pending_weeks, weeks_per_commit):
            self.recount(photons, week_batch)
        return pending_weeks

    def recount(self, photons: DataFrame, weeks: Sequence[int]) -> None:
        """Recompute the counts for the given weeks in one job and overwrite their partitions."""
        counts = count_by_bin(
            photons.filter(F.col("week_no").isin(list(weeks))),
            self.settings,
            by=["week_no"],
        )
        with self.store.commit(weeks_done=sorted(self.weeks_done.union(weeks))):
            self.store.replace(WEEKLY, counts, weeks)

    def publish_totals(self) -> DataFrame:
        """Write and return totals over the completed weeks, each with its week count and last contributing week."""
        totals = self.store.read(WEEKLY).groupBy(*CELL_COLUMNS, "bin_no")
        totals = totals.agg(
            F.sum("n_photons").alias("n_photons"),
            F.count("*").cast("int").alias("n_weeks"),
            F.max("week_no").alias("last_week"),
        )
        with self.store.commit():
            self.store.replace(TOTALS, totals)
        return self.store.read(TOTALS)
