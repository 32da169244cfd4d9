"""Queries for sky images and their underlying energy band statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.energy import COLOURS, SOFT_AND_HARD_BANDS
from skytally.functions.grid import CELL_COLUMNS, TENTH_DEGREE_GRID, TENTH_DEGREE_NAMES
from skytally.operators import colours, raster
from skytally.operators.counts import count_by_cell, build_wide_counts
from skytally.operators.ordering import sample_evenly, sort_in_sky_order
from skytally.operators.variability import accumulate_by_week
from skytally.operators.wide import to_integer_counts
from skytally.plans.picture import Picture, Style, draw_export
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.sources.png import png_tiles
from skytally.sources.tables import read_photons, read_table, write_table
from skytally.sources.wide_csv import export
from skytally.storage.workspace import new_scratch_path

FINE_SETTINGS = Settings(TENTH_DEGREE_GRID)
FINE_CANVAS = raster.Canvas(TENTH_DEGREE_GRID)


def sky_image_from_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all 360 by 180 RGBA pixels from the cumulative CSV export of the stored totals.

    Red is the lowest bin and green the next six, both clamped to 255. Each cell covers two by two pixels, offset
    three pixels from its position. Later cells in sky order overwrite earlier ones.
    """
    return _draw_stored_totals(spark, data_dir, Style()).pixels


def sky_image_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render ``sky_image_from_totals`` with a white circle around the brightest source, and save it as a PNG.

    The circle is centred on (128, -45) with a nine-pixel radius. Only its outline is drawn, so the source stays visible.
    """
    picture = _draw_stored_totals(spark, data_dir, Style(mark=raster.DEFAULT_MARK))
    picture.save_png()
    return picture.pixels


def sky_image_bands_and_radii(
    spark: SparkSession,
    data_dir: str,
    bin_counts: Sequence[int] = (9, 18, 40),
    radii: tuple[int, int, int] = (1, 2, 3),
) -> DataFrame:
    """Render one image per value in ``bin_counts``, splitting that many of the lowest bins into three equal bands.

    Each image is saved under its own settings. Harder photons are rarer, so the default radii grow from red to blue.
    """
    folder = new_scratch_path(spark, "sky-images")
    export(
        build_wide_counts(read_photons(spark, data_dir)),
        f"{folder}/cumulative_counts",
        DEFAULT_SETTINGS,
    )

    def render_image(n_bins: int) -> DataFrame:
        style = Style(n_bins, equal_bands=True, radius=radii)
        pixels = draw_export(
            spark, f"{folder}/cumulative_counts", folder, style=style
        ).pixels
        return pixels.select(F.lit(n_bins).alias("n_bins"), "x", "y", *COLOURS)

    return reduce(DataFrame.unionByName, map(render_image, bin_counts))


def sky_image_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render three equal energy bands, each normalised to its brightest cell.

    Hard photons are rare, so green and blue would be invisible without per-channel scaling.
    """
    return raster.paint(
        colours.normalised(colours.count_bands(read_photons(spark, data_dir)))
    )


def sky_image_fine_grid(
    spark: SparkSession, data_dir: str, magnify: int = 100
) -> DataFrame:
    """Render the brightness-scaled 3600 by 1800 image and write its pixels as a table.

    Tenth-degree cells contain few photons, so counts are multiplied by ``magnify`` to make them visible.
    """
    return write_table(
        _paint_fine_pixels(spark, data_dir, magnify),
        FINE_SETTINGS.folder(new_scratch_path(spark, "sky-image")),
    )


def sky_image_tiles(
    spark: SparkSession, data_dir: str, magnify: int = 100
) -> DataFrame:
    """Render the brightness-scaled 3600 by 1800 image as PNG tiles for a viewer.

    Each tile is encoded by its own task, so the full image does not need to fit on one machine.
    """
    return png_tiles(
        _paint_fine_pixels(spark, data_dir, magnify),
        FINE_CANVAS.width,
        FINE_CANVAS.height,
    )


def sky_image_curved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the sky image in a sinusoidal projection.

    Right ascension is scaled by the cosine of the declination to correct the equirectangular distortion. Cells that
    map to the same pixel overwrite each other rather than being summed.
    """
    cells = colours.count_bands(read_photons(spark, data_dir))
    return raster.paint(colours.scale_channels(cells), raster.Canvas(curved=True))


def sky_image_galactic(
    spark: SparkSession, data_dir: str, width: int = 720
) -> DataFrame:
    """Return the non-empty pixels of a histogram-equalised, equal-area image in galactic coordinates.

    This is the standard view of the gamma-ray sky. Photons are binned directly into pixels, so none are lost to
    overwriting or clipping.
    """
    pixels = colours.count_bands_in_galactic_image(read_photons(spark, data_dir), width)
    return colours.equalise_channels(pixels).select("x", "y", *COLOURS)


def weekly_image_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the cumulative counts after each archived week as time-lapse frames, partitioned by week.

    The frames show sources emerging from the noise as counts accumulate. Colours match ``sky_image_from_totals``.
    """
    wide_counts = to_integer_counts(
        read_table(spark, data_dir, "archived_counts"), by=["week_no"]
    )
    cumulative_counts = accumulate_by_week(
        colours.sum_bands(wide_counts, SOFT_AND_HARD_BANDS, by=["week_no"]), COLOURS
    )
    frames = raster.paint(colours.scale_channels(cumulative_counts), by=["week_no"])
    return write_table(
        frames.hint("rebalance", "week_no"),
        new_scratch_path(spark, "frames"),
        by=["week_no"],
    )


def equalised_cell_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour tenth-degree cells by histogram equalisation, so one bright source does not dominate the scale.

    Each channel is 255 times the fraction of its non-zero cells with an equal or lower count. Zero counts stay 0.
    """
    cells = colours.equalise_channels(
        colours.count_bands(read_photons(spark, data_dir), settings=FINE_SETTINGS)
    )
    return cells.select(*CELL_COLUMNS, *COLOURS).withColumnsRenamed(TENTH_DEGREE_NAMES)


def band_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute colour band totals and the hardness ratio for each cell in the archived counts.

    ``hardness`` ranges from -1 (only photons below 10 GeV) to 1 (only photons from 10 to 70 GeV). It is null for
    cells with no photons in either band.
    """
    return colours.summarise_bands(
        to_integer_counts(read_table(spark, data_dir, "archived_counts"))
    )


def band_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each colour band's brightest cell and count the cells that would saturate.

    Use these statistics to choose an image's brightness multiplier or scaling.
    """
    return colours.find_brightest_per_band(
        colours.count_bands(read_photons(spark, data_dir))
    )


def clipped_image_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells that are partly or fully clipped because of the image offset.

    Rendering silently drops out-of-bounds pixels. This reports the affected photon counts and how many of each
    cell's four pixels remain.
    """
    return raster.find_clipped_cells(count_by_cell(read_photons(spark, data_dir)))


def marker_circle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly counts inside the circle marked on the image.

    The circle is defined in the image plane, with a nine-pixel radius around (128, -45). ``sky_share`` reveals flares
    of that source regardless of detector livetime.
    """
    return raster.compute_circle_totals(
        colours.count_bands(read_photons(spark, data_dir), by=["week_no"]),
        by=["week_no"],
    )


def every_nth_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about ten tenth-degree cells, evenly spaced in sky order, with their pixel positions and colours.

    Useful for spot-checking a table that is too large to inspect in full.
    """
    cells = colours.scale_channels(
        colours.count_bands(
            read_photons(spark, data_dir), SOFT_AND_HARD_BANDS, FINE_SETTINGS
        )
    )
    sampled_cells = sample_evenly(cells, TENTH_DEGREE_GRID).withColumns(
        FINE_CANVAS.landing_pixel()
    )
    return sampled_cells.select(
        "row_no", *CELL_COLUMNS, "px", "py", "red", "green"
    ).withColumnsRenamed(TENTH_DEGREE_NAMES)


def _draw_stored_totals(spark: SparkSession, data_dir: str, style: Style) -> Picture:
    folder = new_scratch_path(spark, "sky-image")
    totals = to_integer_counts(read_table(spark, data_dir, "stored_totals"))
    export(sort_in_sky_order(totals), f"{folder}/cumulative_counts", DEFAULT_SETTINGS)
    return draw_export(spark, f"{folder}/cumulative_counts", folder, style=style)


def _paint_fine_pixels(spark: SparkSession, data_dir: str, magnify: int) -> DataFrame:
    cells = colours.count_bands(read_photons(spark, data_dir), settings=FINE_SETTINGS)
    return raster.paint(colours.scale_channels(cells, magnify), FINE_CANVAS)
