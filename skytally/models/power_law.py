"""Maximum-likelihood power-law fits. The photon count and the sum of log energies are sufficient statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS, DEGREE_GRID, Grid

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class PowerLaw:
    """A truncated power law on ``[min_mev, max_mev)`` with density proportional to ``energy ** -index``."""

    min_mev: float = 200.0
    max_mev: float = 400_000.0
    min_index: float = 1.01
    max_index: float = 6.0

    @property
    def log_span(self) -> float:
        return math.log(self.max_mev / self.min_mev)

    def covers(self) -> Column:
        return (F.col("energy_mev") >= self.min_mev) & (
            F.col("energy_mev") < self.max_mev
        )

    def log_energy(self) -> Column:
        """Return ``log(energy_mev / min_mev)``, or null outside the energy range."""
        return F.when(self.covers(), F.log(F.col("energy_mev") / self.min_mev))

    def best_index(self, mean_log_energy: Column) -> Column:
        """Find the maximum-likelihood index by bisection, matching the expected and observed mean log energy."""

        def residual(index: Column) -> Column:
            return (
                1 / (index - 1)
                - self.log_span / F.expm1((index - 1) * self.log_span)
                - mean_log_energy
            )

        span = self.max_index - self.min_index
        steps = F.expr(
            f"array({', '.join(f'{span / 2**k!r}D' for k in range(2, _BISECTION_STEPS + 2))})"
        )
        root = F.aggregate(
            steps,
            F.lit(self.min_index + span / 2),
            lambda acc, step: acc + F.signum(residual(acc)) * step,
        )
        return (
            F.when(residual(F.lit(self.min_index)) <= 0, self.min_index)
            .when(residual(F.lit(self.max_index)) >= 0, self.max_index)
            .otherwise(root)
        )

    def mean_log_density(self, index: Column, mean_log_energy: Column) -> Column:
        peak_density = (index - 1) / (
            self.min_mev * -F.expm1((1 - index) * self.log_span)
        )
        return F.log(peak_density) - index * mean_log_energy


DEFAULT_POWER_LAW = PowerLaw()


def fit_cells(
    photons: DataFrame,
    power_law: PowerLaw = DEFAULT_POWER_LAW,
    grid: Grid = DEGREE_GRID,
    min_photons: int = 5,
) -> DataFrame:
    """Return ``spectral_index`` and ``log_likelihood`` for each cell with at least ``min_photons`` in the fit range."""
    cells = (
        grid.place(photons.filter(power_law.covers()))
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("*").alias("n_photons"),
            F.avg(power_law.log_energy()).alias("mean_log"),
        )
        .filter(F.col("n_photons") >= min_photons)
        .withColumn("spectral_index", power_law.best_index(F.col("mean_log")))
    )
    log_likelihood = F.col("n_photons") * power_law.mean_log_density(
        F.col("spectral_index"), F.col("mean_log")
    )
    return cells.withColumn("log_likelihood", log_likelihood).drop("mean_log")
