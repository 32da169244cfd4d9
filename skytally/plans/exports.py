"""Weekly CSV exports computed directly from photons.

Each export type has its own folder under ``root``, with a subfolder per combination of settings. Existing output
is never overwritten. Each job reads its export back and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS
from skytally.operators.counts import build_wide_counts, build_wide_position_counts
from skytally.operators.listings import build_wide_listing
from skytally.operators.ordering import with_sky_row_number
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.sources.tables import write_csv
from skytally.sources.wide_csv import export, export_weeks, read_export
from skytally.storage.folders import publish_if_absent
from skytally.storage.workspace import written

BY_WEEK = ("week_no",)


def layout_folder(page_size: int | None) -> str:
    """Return the path segment that separates listings by page size."""
    return f"page_size={page_size or 'none'}"


def export_counts(
    photons: DataFrame, root: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export counts per cell across all weeks to ``counts``."""
    folder = settings.folder(f"{root}/counts")
    export(build_wide_counts(photons, settings), folder, settings)
    return read_export(photons.sparkSession, folder, settings)


def export_weekly_counts(
    photons: DataFrame, root: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export weekly counts per cell to ``weekly_counts``."""
    folder = export_weeks(
        build_wide_counts(photons, settings, BY_WEEK), f"{root}/weekly_counts", settings
    )
    return read_export(photons.sparkSession, folder, settings, by=BY_WEEK)


def export_weekly_position_counts(
    photons: DataFrame, root: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export weekly counts per exact position to ``position_counts``. Rows are labelled by cell, so cells repeat."""
    folder = export_weeks(
        build_wide_position_counts(photons, settings, BY_WEEK),
        f"{root}/position_counts",
        settings,
    )
    return read_export(photons.sparkSession, folder, settings, by=BY_WEEK)


def export_weekly_listing(
    photons: DataFrame, root: str, settings: Settings, page_size: int | None = None
) -> DataFrame:
    """Export weekly energies to ``energy_listings``: one row per cell, or per cell and page if ``page_size`` is set."""
    listing = build_wide_listing(photons, settings, BY_WEEK, page_size)
    folder = export_weeks(
        listing, f"{root}/energy_listings/{layout_folder(page_size)}", settings
    )
    return read_export(
        photons.sparkSession,
        folder,
        settings,
        "string",
        BY_WEEK,
        paged=page_size is not None,
    )


def export_numbered_cells(
    photons: DataFrame, root: str, settings: Settings
) -> DataFrame:
    """Export each cell with its sky-order ``row_no`` and its ``n_photons`` across all bins to ``numbered_cells``."""
    grid = settings.grid
    folder = settings.folder(f"{root}/numbered_cells")
    cells = written(
        grid.place(photons)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count_if(settings.bins.covers()).alias("n_photons"))
    )
    numbered_cells = grid.in_degrees(with_sky_row_number(cells, grid))
    publish_if_absent(
        photons.sparkSession, folder, lambda path: write_csv(numbered_cells, path)
    )
    return photons.sparkSession.read.csv(
        folder, numbered_cells.schema, header=True, mode="FAILFAST"
    )
