"""Energy band counts per cell, and three ways to scale them to RGB channel values from 0 to 255."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.energy import (
    COLOURS,
    DEFAULT_BINS,
    EQUAL_BANDS,
    IMAGE_BIN_COUNT,
    SOFT_AND_HARD_BANDS,
    Bands,
    EnergyBins,
)
from skytally.functions.equal_area import hammer_pixel
from skytally.functions.grid import CELL_COLUMNS, CELL_SORT_COLUMNS
from skytally.functions.quality import is_valid_photon
from skytally.functions.sphere import to_galactic
from skytally.operators.joins import join_lookup
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.storage.workspace import checkpointed

MAX_CHANNEL_VALUE = 255


def band_count_aggregates(
    bands: Bands = EQUAL_BANDS, bins: EnergyBins = DEFAULT_BINS
) -> list[Column]:
    """Return aggregate expressions for ``n_photons`` (all energies) and the ``red``, ``green`` and ``blue`` counts."""
    band_counts = [
        F.count_if(bins.covers(bin_range)).alias(colour)
        for colour, bin_range in bands.items()
    ]
    return [F.count("*").alias("n_photons"), *band_counts]


def count_bands(
    photons: DataFrame,
    bands: Bands = EQUAL_BANDS,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count photons per band for every non-empty cell."""
    return (
        settings.grid.place(photons)
        .groupBy(*by, *CELL_COLUMNS)
        .agg(*band_count_aggregates(bands, settings.bins))
    )


def count_bands_in_galactic_image(
    photons: DataFrame, width: int, bands: Bands = EQUAL_BANDS
) -> DataFrame:
    """Return band counts per pixel (``x``, ``y``) of a 2:1 Hammer equal-area projection in galactic coordinates."""
    longitude, latitude = to_galactic(F.col("ra_deg"), F.col("dec_deg"))
    galactic_photons = photons.filter(is_valid_photon()).withColumns(
        {"longitude": longitude, "latitude": latitude}
    )
    pixel = hammer_pixel(F.col("longitude"), F.col("latitude"), width, width // 2)
    return (
        galactic_photons.withColumns(pixel)
        .groupBy(*pixel)
        .agg(*band_count_aggregates(bands))
    )


def sum_bands(
    wide_counts: DataFrame,
    bands: Bands = EQUAL_BANDS,
    bins: EnergyBins = DEFAULT_BINS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum wide-format bin counts into bands for each row. Only the bin columns used by the bands are read."""
    return wide_counts.select(
        *by,
        *CELL_COLUMNS,
        *(_sum_bins(bin_range, bins).alias(c) for c, bin_range in bands.items()),
    )


def summarise_bands(
    wide_counts: DataFrame, bins: EnergyBins = DEFAULT_BINS
) -> DataFrame:
    """Return the totals, equal-band counts, soft and hard counts, and hardness ratio for each wide-format row."""
    soft = _sum_bins(SOFT_AND_HARD_BANDS.red, bins)
    hard = _sum_bins(SOFT_AND_HARD_BANDS.green, bins)
    return wide_counts.select(
        *CELL_COLUMNS,
        _sum_bins(range(bins.count), bins).alias("n_all"),
        _sum_bins(range(IMAGE_BIN_COUNT), bins).alias(f"n_first{IMAGE_BIN_COUNT}"),
        *(
            _sum_bins(bin_range, bins).alias(colour)
            for colour, bin_range in EQUAL_BANDS.items()
        ),
        soft.alias("n_soft"),
        hard.alias("n_hard"),
        F.try_divide(hard - soft, hard + soft).alias("hardness"),
    )


def _sum_bins(bin_range: range, bins: EnergyBins) -> Column:
    return F.expr(" + ".join(bins.columns[bin_range.start : bin_range.stop]) or "0L")


def unpivot_bands(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot band counts into three rows per cell, with ``band`` and ``n_photons`` columns."""
    return cells.unpivot([*by, *CELL_COLUMNS], list(COLOURS), "band", "n_photons")


def find_brightest_per_band(cells: DataFrame) -> DataFrame:
    """Return each band's brightest cell (ties broken by cell order) and its total, non-zero and saturated cell counts."""
    count = F.col("n_photons")
    band_stats = (
        unpivot_bands(cells)
        .groupBy("band")
        .agg(
            F.max(count).alias("max_count"),
            F.min(F.struct(-count, *CELL_SORT_COLUMNS)).alias("best"),
            F.count("*").alias("n_cells"),
            F.count_if(count > 0).alias("n_lit"),
            F.count_if(count > MAX_CHANNEL_VALUE).alias("n_saturated"),
        )
    )
    return band_stats.select(
        "band",
        "max_count",
        "best.cell_ra",
        "best.cell_dec",
        "n_cells",
        "n_lit",
        "n_saturated",
    )


def scale_channels(cells: DataFrame, factor: float = 1) -> DataFrame:
    """Convert counts to channel values by multiplying by ``factor`` and clipping at 255."""
    return cells.withColumns(
        {
            c: F.least(F.col(c) * factor, F.lit(MAX_CHANNEL_VALUE)).cast("int")
            for c in COLOURS
        }
    )


def normalised(cells: DataFrame) -> DataFrame:
    """Scale each channel linearly so that its maximum count maps to 255."""
    cells = checkpointed(cells)
    max_counts = cells.agg(*(F.max(colour).alias(colour) for colour in COLOURS)).first()
    return cells.withColumns(
        {
            c: F.expr(f"int({MAX_CHANNEL_VALUE} * {c} div {max_counts[c] or 1})")
            for c in COLOURS
        }
    )


def equalise_channels(cells: DataFrame) -> DataFrame:
    """Apply histogram equalisation, scaling each channel by the cell's rank among that channel's non-zero cells.

    Ranks come from a histogram of the counts, which avoids sorting the cells. N photons produce at most
    sqrt(2N) distinct counts, so the histogram stays small.
    """
    cells = checkpointed(cells)
    counts = cells.unpivot([], list(COLOURS), "band", "n_photons")
    histogram = (
        counts.filter(F.col("n_photons") > 0).groupBy("band", "n_photons").count()
    )
    band_window = Window.partitionBy("band")
    ranked = histogram.withColumns(
        {
            "n_at_most": F.sum("count").over(band_window.orderBy("n_photons")),
            "n_lit": F.sum("count").over(band_window),
        }
    )
    levels = checkpointed(
        ranked.selectExpr(
            "band",
            "n_photons",
            f"int({MAX_CHANNEL_VALUE} * n_at_most div n_lit) AS level",
        )
    )
    n_levels = levels.count()
    for colour in COLOURS:
        lookup = levels.filter(F.col("band") == colour).select(
            F.col("n_photons").alias(colour), "level"
        )
        cells = join_lookup(cells, lookup, colour, n_levels, "left").withColumn(
            colour, F.zeroifnull("level")
        )
        cells = cells.drop("level")
    return cells
