"""Rasterize coloured cells into the pixels of a sky image."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.energy import COLOURS
from skytally.functions.grid import CELL_COLUMNS, DEGREE_GRID, Grid
from skytally.operators.colours import MAX_CHANNEL_VALUE


@dataclass(frozen=True)
class Canvas:
    """An image with one pixel per grid step.

    Each cell is shifted by ``offset`` pixels and drawn as a square extending ``radius`` pixels in each direction.
    The radius can be set separately for red, green and blue. ``curved`` scales right ascension by the cosine of
    the declination.
    """

    grid: Grid = DEGREE_GRID
    offset: int = 3
    radius: int | tuple[int, int, int] = 1
    curved: bool = False

    def __post_init__(self) -> None:
        if len(self.radii) != len(COLOURS) or min(self.radii) < 1:
            raise ValueError(
                f"give one radius or three, each of at least one pixel, not {self.radius}"
            )

    @property
    def radii(self) -> tuple[int, ...]:
        return (
            (self.radius,) * len(COLOURS)
            if isinstance(self.radius, int)
            else self.radius
        )

    @property
    def width(self) -> int:
        return self.grid.full_circle

    @property
    def height(self) -> int:
        return 2 * self.grid.pole

    def landing_pixel(self) -> dict[str, Column]:
        """Return expressions for a cell's pixel coordinates ``px`` and ``py``."""
        x = F.col("cell_ra")
        if self.curved:
            dec = F.col("cell_dec") / self.grid.scale
            # Use exactly 0.5 at 60 degrees: every other product is an integer, so float error could shift the pixel.
            cos_dec = F.when(F.abs(dec) == 60, 0.5).otherwise(F.cos(F.radians(dec)))
            x = F.floor(x * cos_dec).cast("int")
        return {
            "px": x + self.offset,
            "py": F.col("cell_dec") + (self.grid.pole + self.offset),
        }


@dataclass(frozen=True)
class MarkedCircle:
    """A circle in the image plane, given in degrees. By default it surrounds the brightest source."""

    ra: float = 128
    dec: float = -45
    radius: float = 9

    def holds_cell(self, grid: Grid = DEGREE_GRID) -> Column:
        """Return whether a cell lies inside the circle or on its boundary."""
        dx = F.col("cell_ra") - float(self.ra * grid.scale)
        dy = F.col("cell_dec") - float(self.dec * grid.scale)
        return dx * dx + dy * dy <= (self.radius * grid.scale) ** 2


DEFAULT_CANVAS = Canvas()
DEFAULT_MARK = MarkedCircle()


def paint(
    cells: DataFrame, canvas: Canvas = DEFAULT_CANVAS, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``x``, ``y`` and the channels of each drawn pixel. Overlaps resolve to the last cell in sky order."""
    return _resolve_overlaps(_explode_to_pixels(cells, canvas, by), canvas, by)


def paint_opaque(cells: DataFrame, canvas: Canvas = DEFAULT_CANVAS) -> DataFrame:
    """Rasterize like ``paint`` onto a black background, returning every canvas pixel with an ``alpha`` channel."""
    background = cells.sparkSession.range(canvas.width * canvas.height).selectExpr(
        f"int(id % {canvas.width}) AS x", f"int(id div {canvas.width}) AS y"
    )
    background = background.selectExpr("*", "0 AS reach", "-1L AS coat", "0 AS rgb")
    return _resolve_overlaps(
        _explode_to_pixels(cells, canvas).unionByName(background), canvas
    ).withColumn("alpha", F.lit(MAX_CHANNEL_VALUE))


def _explode_to_pixels(
    cells: DataFrame, canvas: Canvas, by: Sequence[str] = ()
) -> DataFrame:
    offsets = product(range(-max(canvas.radii), max(canvas.radii)), repeat=2)
    offsets_sql = ", ".join(
        f"({dx} AS dx, {dy} AS dy, {max(-dx, dx + 1, -dy, dy + 1)} AS reach)"
        for dx, dy in offsets
    )
    # Pack the channels into one integer so that resolving overlaps remains a hash aggregation.
    rgb = F.expr("shiftleft(red, 16) | shiftleft(green, 8) | blue")
    projected = cells.withColumns(
        {**canvas.landing_pixel(), "coat": canvas.grid.cell_id(), "rgb": rgb}
    )
    fragments = projected.selectExpr("*", f"inline(array({offsets_sql}))").selectExpr(
        *by, "px + dx AS x", "py + dy AS y", "reach", "coat", "rgb"
    )
    return fragments.filter(
        F.col("x").between(0, canvas.width - 1)
        & F.col("y").between(0, canvas.height - 1)
    )


def _resolve_overlaps(
    fragments: DataFrame, canvas: Canvas, by: Sequence[str] = ()
) -> DataFrame:
    """Select the topmost value for each pixel and channel. Channels with the same radius share one aggregate."""
    top_colours = (
        F.expr(f"max_by(rgb, if(reach <= {r}, coat, NULL)) AS within_{r}")
        for r in set(canvas.radii)
    )
    channels = (
        f"shiftright(nvl(within_{radius}, 0), {shift}) & 255 AS {colour}"
        for colour, radius, shift in zip(COLOURS, canvas.radii, (16, 8, 0))
    )
    return (
        fragments.groupBy(*by, "x", "y")
        .agg(*top_colours)
        .selectExpr(*by, "x", "y", *channels)
    )


def draw_circle_outline(
    pixels: DataFrame,
    circle: MarkedCircle = DEFAULT_MARK,
    canvas: Canvas = DEFAULT_CANVAS,
) -> DataFrame:
    """Draw the outline of ``circle`` in white on an opaque image.

    For a radius of ``r`` pixels, the outline covers pixels whose squared distance from the centre is above
    ``r**2 - r`` and at most ``r**2 + r/2``. This gives a closed line one pixel wide.
    """
    scale = canvas.grid.scale
    centre = {
        "cell_ra": F.lit(round(circle.ra * scale)),
        "cell_dec": F.lit(round(circle.dec * scale)),
    }
    radius = circle.radius * scale
    residual = (
        (F.col("x") - F.col("px")) ** 2 + (F.col("y") - F.col("py")) ** 2 - radius**2
    )
    is_outline = (residual > -radius) & (residual <= radius / 2)
    channels = {
        colour: F.when(is_outline, MAX_CHANNEL_VALUE).otherwise(F.col(colour))
        for colour in COLOURS
    }
    return (
        pixels.withColumns(centre)
        .withColumns(canvas.landing_pixel())
        .withColumns(channels)
        .select(pixels.columns)
    )


def find_clipped_cells(cells: DataFrame, canvas: Canvas = DEFAULT_CANVAS) -> DataFrame:
    """Return cells whose square is partly or fully outside the canvas, with their visible ``n_pixels``."""
    radius = max(canvas.radii)

    def visible_length(coord_col: str, extent: int) -> Column:
        start = F.greatest(F.col(coord_col) - radius, F.lit(0))
        end = F.least(F.col(coord_col) + radius, F.lit(extent))
        return F.greatest(end - start, F.lit(0))

    n_pixels = visible_length("px", canvas.width) * visible_length("py", canvas.height)
    projected = cells.withColumns(canvas.landing_pixel()).withColumn(
        "n_pixels", n_pixels
    )
    measures = [name for name in cells.columns if name not in CELL_COLUMNS]
    return projected.filter(n_pixels < (2 * radius) ** 2).select(
        *CELL_COLUMNS, "px", "py", "n_pixels", *measures
    )


def compute_circle_totals(
    cells: DataFrame,
    circle: MarkedCircle = DEFAULT_MARK,
    grid: Grid = DEGREE_GRID,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the cell and band counts within ``circle`` (boundary included) and its ``sky_share`` of all photons."""
    is_inside = circle.holds_cell(grid)
    totals = {
        name: F.sum(F.when(is_inside, F.col(name)).otherwise(0))
        for name in ("n_photons", *COLOURS)
    }
    return cells.groupBy(*by).agg(
        F.count_if(is_inside).alias("n_cells"),
        *(total.alias(name) for name, total in totals.items()),
        (totals["n_photons"] / F.sum("n_photons")).alias("sky_share"),
    )
