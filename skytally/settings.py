"""Settings that define a counts table and determine its storage path."""

from __future__ import annotations

from dataclasses import dataclass

from skytally.functions.energy import DEFAULT_BINS, EnergyBins
from skytally.functions.grid import DEGREE_GRID, Grid

SETTING_COLUMNS = ("grid_precision", "bin_width_mev", "max_energy_mev")


@dataclass(frozen=True)
class Settings:
    """A sky grid and a set of energy bins. Counts computed with different settings never share a folder."""

    grid: Grid = DEGREE_GRID
    bins: EnergyBins = DEFAULT_BINS

    def folder(self, root: str) -> str:
        """Return the Hive-style partition path for these settings under ``root``.

        A grid with non-default rounding or wrapping adds a leading ``cell_rule`` partition level.
        """
        partition_spec = dict(
            zip(
                SETTING_COLUMNS,
                (self.grid.precision, self.bins.width, self.bins.maximum),
            )
        )
        if self.grid != Grid(self.grid.precision):
            partition_spec = {
                "cell_rule": self.grid.rule.value + "_wrapped" * self.grid.wrap,
                **partition_spec,
            }
        return "/".join(
            [root, *(f"{name}={value}" for name, value in partition_spec.items())]
        )


DEFAULT_SETTINGS = Settings()
