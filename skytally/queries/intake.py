"""Photon ingestion: event files, CSV lines, validation and storage partitioned by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS
from skytally.functions.quality import is_valid_photon
from skytally.operators.counts import sum_by_key
from skytally.operators.deliveries import build_delivery_report, earliest_per_name
from skytally.operators.ordering import preview
from skytally.operators.validation import build_quality_report
from skytally.operators.wide import unpivot_bins
from skytally.plans.exports import export_weekly_counts
from skytally.plans.ingest import EventArchive
from skytally.plans.redelivery import CurrentCounts
from skytally.plans.screening import quarantine_lines, screen_lines, screen_photons
from skytally.sources.event_files import read_deliveries, extract_week
from skytally.sources.fits_source import read_fits_events
from skytally.sources.photon_csv import (
    extract_valid_photons,
    read_lines,
    restore_weekly_files,
)
from skytally.sources.photon_store import read_week, write_by_week
from skytally.sources.tables import read_photons, read_table
from skytally.storage.workspace import new_scratch_path


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file name's earliest delivery from a landing directory and publish the events as weekly CSV.

    Downloads can repeat, so files are deduplicated by name, even if the first delivery is invalid. Invalid files
    are recorded with their status and skipped. Events are not filtered: the CSV is a faithful copy for tools that
    cannot read FITS.
    """
    scratch_dir = new_scratch_path(spark, "ingest")
    archive = EventArchive(spark, f"{scratch_dir}/events")
    archive.take_in(
        read_deliveries(spark, data_dir).restored_to(f"{scratch_dir}/landing")
    )
    return archive.events()


def event_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's status, contents and number of earlier deliveries with the same file name.

    Identifies the downloads to retry. ``status`` is ``unreadable``, ``no_events``, ``missing_column`` or ``ok``,
    and only ``ok`` files have event counts and a time range.
    """
    return build_delivery_report(read_deliveries(spark, data_dir))


def delivered_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes and events per week across all readable deliveries.

    Includes redeliveries and files without events, and is used to size the landing directory before ingestion.
    Reads through the ``fits_events`` data source, which splits large files across tasks.
    """
    landing_dir = new_scratch_path(spark, "landing")
    read_deliveries(spark, data_dir).write_to(landing_dir)
    aggregations = {
        "n_files": F.count("n_bytes"),
        "n_bytes": F.sum("n_bytes"),
        "n_events": F.count("row_no"),
        "n_usable": F.count_if(is_valid_photon()),
    }
    fits_rows = read_fits_events(spark, landing_dir, mark_files=True)
    file_stats = fits_rows.groupBy("path").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    week = extract_week(F.substring_index("path", "/", -1)).alias("week_no")
    return sum_by_key(file_stats.select(week, *aggregations), keys=["week_no"])


def upsert_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weekly counts from each file name's first delivery, then upsert the redeliveries in a second run.

    A repaired or recalibrated file replaces the previous file with the same name, while an invalid one replaces
    nothing. Only the affected weeks are rewritten.
    """
    counts_dir = new_scratch_path(spark, "current-counts")
    deliveries = read_deliveries(spark, data_dir)
    CurrentCounts(spark, counts_dir).apply(
        deliveries._replace(log=earliest_per_name(deliveries.log))
    )
    second_run = CurrentCounts(spark, counts_dir)
    second_run.apply(deliveries)
    return second_run.read()


def load_photon_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines into a typed photon table partitioned by week, quarantining invalid lines.

    A photon requires a valid position and a finite energy; its time may be null. Each row keeps ``file_id`` and
    ``line_no``, so it can be traced back to its source line.
    """
    return screen_lines(
        read_table(spark, data_dir, "photon_lines"),
        new_scratch_path(spark, "loaded-lines"),
    ).accepted


def weekly_counts_from_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photons per week, cell and bin from a flat directory of CSV files with the week in their names.

    Legacy tools wrote this layout. Lines without a valid photon and files with non-matching names are skipped.
    The counts are exported by week in sky order, then read back and returned.
    """
    scratch_dir = new_scratch_path(spark, "csv-counts")
    restore_weekly_files(
        read_table(spark, data_dir, "photon_lines"), f"{scratch_dir}/photon_csv"
    )
    wide_counts = export_weekly_counts(
        extract_valid_photons(read_lines(spark, f"{scratch_dir}/photon_csv")),
        scratch_dir,
    )
    return unpivot_bins(
        wide_counts, "n_photons", keys=["week_no", *CELL_COLUMNS]
    ).filter(F.col("n_photons") > 0)


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines with their rejection reason and raw text, for later repair.

    ``reason`` is ``field_count``, ``not_a_number`` or ``off_sky``. Headers, blank lines and the placeholder line
    in files without events are not treated as errors.
    """
    return quarantine_lines(
        read_table(spark, data_dir, "photon_lines"),
        new_scratch_path(spark, "quarantine"),
    )


def validate_photons(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Each week's quality figures, after storing usable and unusable photons apart.

    ``n_missing``, ``n_off_sky`` and ``n_usable`` add up to ``n_rows``. Photons outside all bins, late ones and
    copies are counted as warning signs but stay usable. With ``strict``, an unusable row fails the job.
    """
    photons = read_photons(spark, data_dir)
    screen_photons(photons, new_scratch_path(spark, "screened-photons"), strict)
    return build_quality_report(photons)


def photons_for_week(spark: SparkSession, data_dir: str, week: int = 865) -> DataFrame:
    """Write the photons partitioned by week and read back a single week.

    Only that week's partition is read, so a weekly run avoids scanning the whole mission. Rows are returned
    unfiltered.
    """
    store_dir = new_scratch_path(spark, "photons-by-week")
    write_by_week(read_photons(spark, data_dir), store_dir)
    return read_week(spark, store_dir, week)


def preview_photons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten photon rows and the total row count, for inspection before a run.

    Rows are sorted by all columns, with NaN after numbers and nulls last, so the result is deterministic.
    """
    return preview(read_photons(spark, data_dir))
