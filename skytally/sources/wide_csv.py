"""Wide CSV: a position and one column per energy bin, with the header ``RA,DEC,0.0-10.0 GeV,...``.

An export is a folder of part files that preserve the input row order when read in name order, so a table
sorted by declination and right ascension stays sorted without being coalesced to a single partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.energy import DEFAULT_BINS, EnergyBins
from skytally.functions.grid import CELL_COLUMNS
from skytally.settings import Settings
from skytally.sources.tables import bin_schema, read_or_empty, write_csv
from skytally.storage.folders import publish_if_absent, publish_weeks, week_folder

POSITION_HEADERS = ("RA", "DEC")
PAGE_HEADER = "PAGE"


def format_for_export(
    wide_df: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Convert cell coordinates to degrees and apply the export headers. ``page_no``, if present, follows the bins."""
    page_columns = {"page_no": PAGE_HEADER} if "page_no" in wide_df.columns else {}
    export_df = settings.grid.in_degrees(wide_df).selectExpr(
        *CELL_COLUMNS, *settings.bins.columns, *page_columns, *by
    )
    return export_df.toDF(
        *POSITION_HEADERS, *settings.bins.labels, *page_columns.values(), *by
    )


def write_weeks(
    df: DataFrame, target: str, week_folder_fn: Callable[[int], str] = week_folder
) -> None:
    """Publish CSV with a header, partitioned by week. Weeks already in ``target`` are not overwritten."""
    publish_weeks(
        df.sparkSession,
        target,
        lambda path: write_csv(df, path, by=["week_no"]),
        week_folder_fn,
    )


def export(wide_df: DataFrame, target: str, settings: Settings) -> None:
    """Publish a wide table as CSV with a header, unless ``target`` exists."""
    publish_if_absent(
        wide_df.sparkSession,
        target,
        lambda path: write_csv(format_for_export(wide_df, settings), path),
    )


def export_weeks(wide_df: DataFrame, root: str, settings: Settings) -> str:
    """Publish each week of a wide table to the settings' folder under ``root``, and return that folder."""
    write_weeks(
        format_for_export(wide_df, settings, by=["week_no"]), settings.folder(root)
    )
    return settings.folder(root)


def read_export(
    spark: SparkSession,
    path: str,
    settings: Settings,
    value_type: str = "bigint",
    by: Sequence[str] = (),
    paged: bool = False,
) -> DataFrame:
    """Read an export with cell coordinates in degrees. ``by`` lists its partition columns, such as ``week_no``."""
    position_type = "int" if settings.grid.whole_degrees else "double"
    page_columns = {"page_no": PAGE_HEADER} if paged else {}
    fields = [
        *(f"{name} {position_type}" for name in POSITION_HEADERS),
        *(f"`{label}` {value_type}" for label in settings.bins.labels),
        *(f"{name} int" for name in (*page_columns.values(), *by)),
    ]
    wide_df = spark.read.csv(path, ", ".join(fields), header=True, mode="FAILFAST")
    wide_df = wide_df.toDF(
        *CELL_COLUMNS, *settings.bins.columns, *page_columns, *by
    ).selectExpr(*by, *CELL_COLUMNS, *page_columns, *settings.bins.columns)
    return wide_df.fillna("") if value_type == "string" else wide_df


def read_float_counts(
    spark: SparkSession,
    path: str,
    bins: EnergyBins = DEFAULT_BINS,
    header: bool = False,
) -> DataFrame:
    """Read counts from any tool's wide CSV as ``ra_deg``, ``dec_deg`` and one double column per bin.

    Only the columns that a job uses are parsed. Short rows are padded with nulls, and a missing path returns no rows.
    """
    schema = f"ra_deg double, dec_deg double, {bin_schema('double', bins)}"
    return read_or_empty(spark, path, schema, "csv", header=str(header))
