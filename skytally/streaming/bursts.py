"""Burst detection: sessionize each sky cell's photons into runs, which late data may extend or merge.

Only the time bounds and aggregates of a run are stored, not its photons, and runs are split at four-week period
boundaries. A batch therefore rewrites only the periods it has photons for, and each sessionization window is
limited to one period of one cell. Runs near a boundary are stored separately and then merged across periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS, DEGREE_GRID, Grid
from skytally.functions.mission_time import WEEK, period_number
from skytally.functions.quality import is_mission_time
from skytally.operators.ordering import collect_distinct_periods
from skytally.storage.store import Table
from skytally.storage.workspace import checkpointed
from skytally.streaming.job import StreamJob

PERIOD = 4 * WEEK
RUN_SCHEMA = "cell_ra int, cell_dec int, first_second bigint, last_second bigint, n_photons bigint, top_energy_mev double"

# Sentinel partition for bursts that may span a period boundary.
CROSS_PERIOD_PARTITION = -1


def merge_runs(
    runs: DataFrame, max_gap: int, by: Sequence[str] = CELL_COLUMNS
) -> DataFrame:
    """Merge the runs in each group that overlap or are at most ``max_gap`` seconds apart."""
    window = Window.partitionBy(*by).orderBy("first_second", "last_second")
    gap = F.col("first_second") - F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = runs.withColumn("is_start", gap > max_gap).withColumn(
        "run_no", F.count_if("is_start").over(window)
    )
    return numbered.groupBy(*by, "run_no").agg(*_run_aggregations()).drop("run_no")


def _run_aggregations() -> list[Column]:
    return [
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        F.sum("n_photons").alias("n_photons"),
        F.max("top_energy_mev").alias("top_energy_mev"),
    ]


class BurstStream(StreamJob):
    """Detect runs of at least ``min_photons`` photons with gaps of at most ``max_gap`` whole seconds."""

    RUNS = Table(
        "runs", f"{RUN_SCHEMA}, period int, at_edge int", ("period", "at_edge")
    )
    BURSTS = Table("bursts", f"{RUN_SCHEMA}, period int", ("period",))

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: int = 600,
        min_photons: int = 3,
        grid: Grid = DEGREE_GRID,
    ) -> None:
        super().__init__(
            spark, folder, max_gap=max_gap, min_photons=min_photons, grid=grid
        )
        self.max_gap = max_gap
        self.min_photons = min_photons
        self.grid = grid

    def update(self, batch: DataFrame) -> None:
        partial_runs = checkpointed(self._pieces(batch))
        periods = collect_distinct_periods(partial_runs, "period")
        partitions = [(period, at_edge) for period in periods for at_edge in (0, 1)]
        stored_runs = self.store.read(self.RUNS, partitions).drop("at_edge")
        runs = merge_runs(
            partial_runs.unionByName(stored_runs),
            self.max_gap,
            by=["period", *CELL_COLUMNS],
        )
        boundary_gap = F.least(
            F.col("first_second") % PERIOD, PERIOD - 1 - F.col("last_second") % PERIOD
        )
        self.store.replace(
            self.RUNS,
            runs.withColumn("at_edge", (boundary_gap < self.max_gap).cast("int")),
            partitions,
        )

        interior_runs = self.store.read(
            self.RUNS, [(period, 0) for period in periods]
        ).drop("at_edge")
        boundary_runs = self.store.read(
            self.RUNS, [(period, 1) for period, _ in self.store.partitions(self.RUNS)]
        )
        merged_runs = interior_runs.unionByName(
            merge_runs(boundary_runs, self.max_gap).withColumn(
                "period", F.lit(CROSS_PERIOD_PARTITION)
            )
        )
        self.store.replace(
            self.BURSTS,
            merged_runs.filter(F.col("n_photons") >= self.min_photons),
            [*periods, CROSS_PERIOD_PARTITION],
        )

    def result(self) -> DataFrame:
        return self.store.read(self.BURSTS).drop("period")

    def _pieces(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate by time bucket to reduce the shuffle. A cell's photons within ``max_gap`` share a run."""
        second = F.floor("time_met")
        photon_runs = self.grid.place(batch.filter(is_mission_time())).withColumns(
            {
                "first_second": second,
                "last_second": second,
                "n_photons": F.lit(1),
                "top_energy_mev": F.col("energy_mev"),
            }
        )
        time_bucket = F.floor(second / (self.max_gap + 1)).alias("slot")
        return (
            photon_runs.groupBy(
                period_number(PERIOD).alias("period"), *CELL_COLUMNS, time_bucket
            )
            .agg(*_run_aggregations())
            .drop("slot")
        )
