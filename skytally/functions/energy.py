"""Energy bins and the colour bands that group them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.quality import NEGATIVE_ZERO

COLOURS = ("red", "green", "blue")
MEV_PER_GEV = 1000


@dataclass(frozen=True)
class EnergyBins:
    """Half-open bins of ``width`` MeV starting at zero. The last bin is full width and may extend past ``maximum``."""

    width: int = 10_000
    maximum: int = 400_000

    def __post_init__(self) -> None:
        if self.width <= 0 or self.maximum <= 0:
            raise ValueError(
                f"bin width and maximum energy must be positive: {self.width}, {self.maximum}"
            )

    @property
    def count(self) -> int:
        return -(-self.maximum // self.width)

    @property
    def columns(self) -> list[str]:
        """Bin column names for a wide-format table."""
        return [f"bin_{k}" for k in range(self.count)]

    @property
    def labels(self) -> list[str]:
        """Column headers for exports, such as ``0.0-10.0 GeV``."""
        edges = [k * self.width / MEV_PER_GEV for k in range(self.count + 1)]
        return [f"{start}-{end} GeV" for start, end in zip(edges, edges[1:])]

    def first(self, count: int) -> EnergyBins:
        """Return a copy limited to the lowest ``count`` bins."""
        return EnergyBins(self.width, min(self.maximum, count * self.width))

    def covers(self, bin_range: range | None = None) -> Column:
        """Check whether ``energy_mev`` falls in a bin in ``bin_range`` (default: all bins)."""
        start, stop = (
            (0, self.count)
            if bin_range is None
            else (bin_range.start, min(bin_range.stop, self.count))
        )
        energy = F.col("energy_mev")
        return (energy >= (float(start * self.width) or NEGATIVE_ZERO)) & (
            energy < float(stop * self.width)
        )

    def number(self) -> Column:
        """Return the bin index of ``energy_mev``, or null if it is out of range."""
        return F.when(self.covers(), (F.col("energy_mev") / self.width).cast("int"))

    def bounds(self) -> dict[str, Column]:
        """Return the ``bin_start_mev`` and ``bin_end_mev`` expressions for ``bin_no``."""
        start = F.col("bin_no") * self.width
        return {"bin_start_mev": start, "bin_end_mev": start + self.width}

    def label(self) -> Column:
        """Return the energy range label for ``bin_no``."""
        start, end = (
            (edge / MEV_PER_GEV).cast("string") for edge in self.bounds().values()
        )
        return F.concat(start, F.lit("-"), end, F.lit(" GeV"))

    def every_number(self) -> Column:
        """Explode to one row per bin, with the index in ``bin_no``."""
        return F.explode(F.sequence(F.lit(0), F.lit(self.count - 1))).alias("bin_no")


@dataclass(frozen=True)
class Bands:
    """The range of bin indices summed into each colour channel."""

    red: range
    green: range
    blue: range

    @classmethod
    def of_size(cls, n_bins: int) -> Bands:
        """Create three contiguous bands of ``n_bins`` bins each."""
        return cls(*(range(k * n_bins, (k + 1) * n_bins) for k in range(len(COLOURS))))

    def items(self) -> list[tuple[str, range]]:
        return list(zip(COLOURS, (self.red, self.green, self.blue)))


DEFAULT_BINS = EnergyBins()

# Images use the lowest 18 bins, either as three equal bands or as soft (red) and hard (green) bands with no blue.
IMAGE_BIN_COUNT = 18
EQUAL_BANDS = Bands.of_size(IMAGE_BIN_COUNT // 3)
SOFT_AND_HARD_BANDS = Bands(red=range(0, 1), green=range(1, 7), blue=range(0))
