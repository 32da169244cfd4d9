"""Incremental sky coverage estimates. A small sketch is stored per week, so earlier photons are never rescanned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.grid import CellRule, Grid
from skytally.operators.sketches import build_coverage_sketches, estimate_coverage
from skytally.settings import Settings
from skytally.storage.store import Store, Table
from skytally.storage.workspace import checkpointed

SKETCHES = Table("sketches", "week_no int, n_photons bigint, sketch binary")
HUNDREDTH_DEGREE_GRID = Grid(2, CellRule.SCALE_THEN_ROUND)


class CoverageSketchStore:
    """Weekly coverage sketches for one grid, stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, grid: Grid = HUNDREDTH_DEGREE_GRID
    ) -> None:
        self.grid = grid
        self.store = Store(spark, Settings(grid).folder(root))

    def merge_photons(self, photons: DataFrame) -> None:
        """Upsert a sketch for each week in ``photons``, which must contain all photons to date for those weeks."""
        new_sketches = checkpointed(build_coverage_sketches(photons, self.grid))
        unchanged_sketches = self.store.read(SKETCHES).join(
            new_sketches, "week_no", "left_anti"
        )
        with self.store.commit():
            self.store.replace(SKETCHES, new_sketches.unionByName(unchanged_sketches))

    def estimates(self) -> DataFrame:
        """Estimate weekly and cumulative coverage from the sketches, without reading photons."""
        return estimate_coverage(self.store.read(SKETCHES))
