"""Sky grids that map positions to cells and tiles.

Cells are keyed by ``cell_ra`` and ``cell_dec``, integer indices measured in grid steps. At precision 0 a step is
one degree, at precision 1 a tenth of a degree, and so on. Integers make exact join and grouping keys;
``Grid.in_degrees`` converts them back to degrees for display.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.quality import is_valid_photon

CELL_COLUMNS = ("cell_ra", "cell_dec")
CELL_SORT_COLUMNS = ("cell_dec", "cell_ra")
MAX_PRECISION = 6

TILE_COLUMNS = ("tile_ra", "tile_dec")
TILE_DEGREES = 10
N_RA_TILES = 360 // TILE_DEGREES
N_DEC_TILES = 180 // TILE_DEGREES


class CellRule(Enum):
    """Rounding mode used to map a coordinate to a cell."""

    ROUND = "round"
    """Round the exact binary value half to even, like Python's ``round(x, precision)``."""

    SCALE_THEN_ROUND = "scale_then_round"
    """Round the floating-point product half to even, like ``round(x * 10**precision)``."""

    TRUNCATE = "truncate"
    """Truncate toward zero, which makes the row of cells on the equator twice as tall as the others."""

    EXACT = "exact"
    """No rounding: each distinct position is its own cell, keyed in degrees."""


def round_exactly(value: Column, scale: Column | int) -> Column:
    """Round the exact product ``value * scale`` to the nearest integer, with ties to even.

    The floating-point product can be a tie when the exact product is not, so the multiplication's rounding error
    breaks ties. It is recovered by splitting ``value`` into high and low parts whose products are both exact.
    """
    product = value * scale
    rounded = F.rint(product)
    high = value.cast("float").cast("double")
    error = (high * scale - product) + (value - high) * scale
    return F.when(
        F.abs(product - rounded) == 0.5, F.rint(product + F.signum(error) * 0.25)
    ).otherwise(rounded)


@dataclass(frozen=True)
class Grid:
    """A sky grid with cells of ``10**-precision`` degrees. With ``wrap``, right ascension 360 wraps to 0."""

    precision: int = 0
    rule: CellRule = CellRule.ROUND
    wrap: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.precision <= MAX_PRECISION:
            raise ValueError(
                f"grid precision must be between 0 and {MAX_PRECISION}, not {self.precision}"
            )
        if self.wrap and self.rule is CellRule.EXACT:
            raise ValueError("exact positions have no grid to wrap")

    @property
    def scale(self) -> int:
        """Number of grid steps per degree."""
        return 10**self.precision

    @property
    def full_circle(self) -> int:
        """Number of grid steps in 360 degrees."""
        return 360 * self.scale

    @property
    def pole(self) -> int:
        """Number of grid steps from the equator to a pole."""
        return 90 * self.scale

    @property
    def n_columns(self) -> int:
        return self.full_circle if self.wrap else self.full_circle + 1

    @property
    def n_cells(self) -> int:
        """Maximum number of distinct cells on this grid, regardless of the photon count."""
        return self.n_columns * (2 * self.pole + 1)

    @property
    def whole_degrees(self) -> bool:
        return self.precision == 0 and self.rule is not CellRule.EXACT

    def step(self, degrees: Column) -> Column:
        """Convert a coordinate in degrees to a grid index."""
        if self.rule is CellRule.EXACT:
            return degrees + 0.0
        scaled = degrees * self.scale if self.precision else degrees
        if self.rule is CellRule.TRUNCATE:
            return scaled.try_cast("int")
        if self.rule is CellRule.ROUND and self.precision:
            return round_exactly(degrees, self.scale).try_cast("int")
        return F.rint(scaled).try_cast("int")

    def cell(self) -> dict[str, Column]:
        """Return the ``cell_ra`` and ``cell_dec`` expressions for ``ra_deg`` and ``dec_deg``."""
        ra, dec = (
            self.step(F.col(name).cast("double")) for name in ("ra_deg", "dec_deg")
        )
        return {"cell_ra": ra % self.full_circle if self.wrap else ra, "cell_dec": dec}

    def place(self, photons: DataFrame) -> DataFrame:
        """Filter to valid photons and add their cell columns."""
        return photons.filter(is_valid_photon()).withColumns(self.cell())

    def degrees(self, index: Column) -> Column:
        """Convert a grid index to degrees."""
        return (
            index
            if self.precision == 0 or self.rule is CellRule.EXACT
            else index / self.scale
        )

    def in_degrees(self, cells: DataFrame) -> DataFrame:
        """Convert the cell columns from grid indices to degrees."""
        return cells.withColumns(
            {name: self.degrees(F.col(name)) for name in CELL_COLUMNS}
        )

    def cell_id(self) -> Column:
        """Return a row-major cell id, ordered by declination and then right ascension."""
        return (F.col("cell_dec").cast("long") + self.pole) * self.n_columns + F.col(
            "cell_ra"
        )

    def cell_of_id(
        self, id_col: str, output_cols: tuple[str, str] = CELL_COLUMNS
    ) -> list[Column]:
        """Decode a cell id column into right ascension and declination grid indices."""
        return [
            F.expr(f"int({id_col} % {self.n_columns}) AS {output_cols[0]}"),
            F.expr(
                f"int({id_col} div {self.n_columns} - {self.pole}) AS {output_cols[1]}"
            ),
        ]

    def all_cells(self, spark: SparkSession) -> DataFrame:
        """Return one row per grid cell, including cells with no photons."""
        return spark.range(self.n_cells).select(self.cell_of_id("id"))


DEGREE_GRID = Grid()
TRUNCATED_DEGREE_GRID = Grid(rule=CellRule.TRUNCATE)
WRAPPED_DEGREE_GRID = Grid(wrap=True)
TENTH_DEGREE_GRID = Grid(1, CellRule.SCALE_THEN_ROUND)
WRAPPED_TENTH_DEGREE_GRID = Grid(1, CellRule.SCALE_THEN_ROUND, wrap=True)
EXACT_POSITIONS = Grid(rule=CellRule.EXACT)

# Reports rename tenth-degree index columns so that they are not mistaken for degrees.
TENTH_DEGREE_NAMES = {
    "cell_ra": "ra10",
    "cell_dec": "dec10",
    "peak_ra": "peak_ra10",
    "peak_dec": "peak_dec10",
}


def tile(size_deg: int = TILE_DEGREES) -> dict[str, Column]:
    """Return a position's ``tile_ra`` and ``tile_dec``. RA 360 wraps to 0; the north pole is clamped to the top row."""
    return {
        "tile_ra": (F.floor(F.col("ra_deg") / size_deg) % (360 // size_deg)).try_cast(
            "int"
        ),
        "tile_dec": F.least(
            F.floor(F.col("dec_deg") / size_deg), F.lit(90 // size_deg - 1)
        ).try_cast("int"),
    }


def build_tile_grid(spark: SparkSession) -> DataFrame:
    """Return one row for each of the 648 ten-degree tiles."""
    return spark.range(N_RA_TILES * N_DEC_TILES, numPartitions=1).selectExpr(
        f"int(id % {N_RA_TILES}) AS tile_ra",
        f"int(id div {N_RA_TILES} - {N_DEC_TILES // 2}) AS tile_dec",
    )
