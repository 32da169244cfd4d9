"""Gamma-ray photon analytics on Spark: sky grids, energy bins, running totals and sky images."""

import sys

from pyspark import cloudpickle

from skytally.functions.energy import Bands, EnergyBins
from skytally.functions.grid import CellRule, Grid
from skytally.settings import Settings

__all__ = ["Bands", "CellRule", "EnergyBins", "Grid", "Settings"]

# Pickle the few executor-side functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
