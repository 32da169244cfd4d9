"""Render a cumulative counts export as a sky image, stored as a pixel table and as PNG files."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.energy import (
    COLOURS,
    IMAGE_BIN_COUNT,
    SOFT_AND_HARD_BANDS,
    Bands,
)
from skytally.operators.colours import scale_channels, normalised, sum_bands
from skytally.operators.raster import (
    Canvas,
    MarkedCircle,
    draw_circle_outline,
    paint_opaque,
)
from skytally.operators.wide import to_integer_counts
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.sources.png import png_tiles, write_tiles
from skytally.sources.tables import write_table
from skytally.sources.wide_csv import read_float_counts
from skytally.storage.folders import FileSystem

# Totals can far exceed any single stored count. At this limit, the sum of a band's bins still fits in a bigint.
MAX_VALID_TOTAL = 1e18


@dataclass(frozen=True)
class Style:
    """Rendering options for a sky image.

    Only the lowest ``n_bins`` bins are read. With ``equal_bands``, each colour channel sums a third of them;
    otherwise red is the first bin and green the next six. Counts are multiplied by ``magnify`` and clipped or, if it
    is None, normalised to each channel's maximum. ``radius`` and ``curved`` are passed to ``Canvas``, and ``mark`` is
    drawn in white.
    """

    n_bins: int = IMAGE_BIN_COUNT
    equal_bands: bool = False
    magnify: float | None = 1
    radius: int | tuple[int, int, int] = 1
    curved: bool = False
    mark: MarkedCircle | None = None

    @property
    def name(self) -> str:
        """A folder name that uniquely identifies this style."""
        parts = [f"bins_{self.n_bins}", "equal" if self.equal_bands else "soft_hard"]
        parts += [
            "normalised" if self.magnify is None else f"times_{float(self.magnify)}"
        ]
        parts += [
            "radii_{}_{}_{}".format(*Canvas(radius=self.radius).radii),
            *["curved"] * self.curved,
        ]
        if self.mark:
            parts.append("mark_{}_{}_{}".format(*map(float, astuple(self.mark))))
        return "style=" + "-".join(parts)


DEFAULT_STYLE = Style()


class Picture(NamedTuple):
    """A rendered image's stored RGBA ``pixels`` and the output folder for its settings and style."""

    pixels: DataFrame
    canvas: Canvas
    folder: str

    def save_png(self) -> str:
        """Write PNG tiles next to the pixel table and return their folder. One degree per pixel yields one tile."""
        write_tiles(
            png_tiles(self.pixels, self.canvas.width, self.canvas.height),
            f"{self.folder}/png",
        )
        return f"{self.folder}/png"


def draw_export(
    spark: SparkSession,
    export: str,
    root: str,
    settings: Settings = DEFAULT_SETTINGS,
    style: Style = DEFAULT_STYLE,
) -> Picture:
    """Render ``export`` (CSV with a header) under ``root``. Only the positions and the rendered bins are parsed."""
    if not FileSystem(spark, export).exists(export):
        raise FileNotFoundError(f"no export to draw at {export}")
    image_settings = replace(settings, bins=settings.bins.first(style.n_bins))
    bands = (
        Bands.of_size(image_settings.bins.count // len(COLOURS))
        if style.equal_bands
        else SOFT_AND_HARD_BANDS
    )
    counts = read_float_counts(spark, export, settings.bins, header=True)
    cells = sum_bands(
        to_integer_counts(counts, image_settings, largest=MAX_VALID_TOTAL),
        bands,
        image_settings.bins,
    )
    canvas = Canvas(settings.grid, radius=style.radius, curved=style.curved)
    pixels = paint_opaque(
        (
            normalised(cells)
            if style.magnify is None
            else scale_channels(cells, style.magnify)
        ),
        canvas,
    )
    if style.mark:
        pixels = draw_circle_outline(pixels, style.mark, canvas)
    folder = f"{settings.folder(root)}/{style.name}"
    return Picture(write_table(pixels, f"{folder}/pixels"), canvas, folder)
