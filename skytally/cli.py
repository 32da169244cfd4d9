"""The command line. Each command starts one job; ``skytally <command> --help`` lists its options."""

from __future__ import annotations

import argparse
import inspect
import logging
import tempfile
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skytally import queries
from skytally.functions.energy import DEFAULT_BINS, IMAGE_BIN_COUNT, EnergyBins
from skytally.functions.grid import Grid
from skytally.operators.listings import DEFAULT_PAGE_SIZE
from skytally.operators.ordering import collect_distinct_periods
from skytally.operators.raster import MarkedCircle
from skytally.operators.validation import build_quality_report
from skytally.plans.backfill import Backfill
from skytally.plans.exports import export_weekly_counts
from skytally.plans.picture import Style, draw_export
from skytally.plans.redelivery import CurrentCounts
from skytally.plans.run_requests import RequestedTotals
from skytally.plans.running_totals import RunningTotals
from skytally.plans.screening import screen_lines, screen_photons
from skytally.plans.weekly_run import run_weeks
from skytally.reporting import logger
from skytally.session import build_session
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.sources.event_files import Deliveries
from skytally.sources.photon_csv import (
    extract_valid_photons,
    read_lines,
    read_numbered_lines,
    read_photon_csv,
    write_photon_csv,
)
from skytally.sources.photon_store import cone_search, write_by_position
from skytally.sources.tables import SCHEMAS, read_parquet
from skytally.sources.wide_csv import read_float_counts
from skytally.storage.folders import FileSystem
from skytally.storage.workspace import set_default_local_folder
from skytally.streaming.bursts import BurstStream
from skytally.streaming.counts import (
    AlertStream,
    DailyBandsStream,
    SkyImageStream,
    TotalsStream,
)
from skytally.streaming.distinct import DistinctPhotonStream
from skytally.streaming.job import DEFAULT_LIMIT, BatchLimit, StreamJob
from skytally.streaming.spectra import DownloadSpectrumStream

Command = Callable[[SparkSession, argparse.Namespace], None]

STREAM_FACTORIES: dict[str, Callable[[SparkSession, argparse.Namespace], StreamJob]] = {
    "totals": lambda spark, args: TotalsStream(
        spark, args.state, _build_settings(args)
    ),
    "image": lambda spark, args: SkyImageStream(
        spark, args.state, _build_settings(args)
    ),
    "spectra": lambda spark, args: DownloadSpectrumStream(
        spark, args.state, _build_settings(args).bins
    ),
    "bursts": lambda spark, args: BurstStream(
        spark, args.state, grid=_build_settings(args).grid
    ),
    "daily-bands": lambda spark, args: DailyBandsStream(spark, args.state),
    "distinct": lambda spark, args: DistinctPhotonStream(spark, args.state),
    "alerts": lambda spark, args: AlertStream(
        spark, args.state, spark.read.parquet(args.markers)
    ),
}

# The settings that each stream follows. The others have fixed cells and bins, or none.
STREAM_SETTINGS = {
    "totals": ("grid", "bins"),
    "image": ("grid", "bins"),
    "spectra": ("bins",),
    "bursts": ("grid",),
}
SETTING_OPTIONS = {"grid": "--precision", "bins": "--bin-width or --max-energy"}

CSV_FOLDER_HELP = "folder of files like photon_events_data_865.txt, or with a subfolder week_no=<week> for each week"
ALLOW_FEWER_HELP = "let a week replace one that the totals hold with more photons"


def weekly_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn downloaded event files into weekly exports and add them to the running totals."""
    result = run_weeks(
        Deliveries.from_folder(spark, args.landing),
        args.output,
        args.totals,
        args.weeks,
        _build_settings(args),
        overwrite=args.overwrite,
        allow_fewer=args.allow_fewer,
        listing=args.listing,
        listing_page_size=args.page_size or None,
        average=args.average,
        by_position=args.by_position,
    )
    _report_errors(result.skipped_files, "files gave no events")
    print(result.cumulative_export)


def adopt_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start the running totals from wide CSV counts that earlier runs left behind."""
    settings = _build_settings(args)
    totals = RunningTotals(spark, args.totals, settings)
    if not FileSystem(spark, args.csv).exists(args.csv):
        raise SystemExit(f"{args.csv} does not exist")
    if totals.store.version:
        raise SystemExit(f"{args.totals} already holds totals for these settings")
    totals.adopt(read_float_counts(spark, args.csv, settings.bins, args.header))


def add_photons(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the running totals in line with the weeks of a photon table, and export them."""
    totals = RunningTotals(spark, args.totals, _build_settings(args))
    photons = (
        read_photon_csv(spark, args.csv)
        if args.csv
        else read_parquet(spark, args.photons, SCHEMAS["photons"])
    )
    print("changed weeks:", totals.merge_photons(photons, args.allow_fewer))
    print(totals.export(f"{args.output}/cumulative_counts"))


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of the running totals that the current version no longer needs."""
    for folder in RunningTotals(
        spark, args.totals, _build_settings(args)
    ).store.superseded():
        print(folder)


def picture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Draw a cumulative export as a pixel table and as PNG files."""
    style = Style(
        n_bins=args.bins,
        equal_bands=args.equal_bands,
        magnify=None if args.normalise else args.magnify,
        radius=args.radius[0] if len(args.radius) == 1 else tuple(args.radius),
        curved=args.curved,
        mark=MarkedCircle(*args.mark) if args.mark else None,
    )
    print(
        draw_export(
            spark, args.export, args.output, _build_settings(args), style
        ).save_png()
    )


def count_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each week's counts from a folder of photon CSV files."""
    export_weekly_counts(
        extract_valid_photons(read_lines(spark, args.csv, args.weeks)),
        args.output,
        _build_settings(args),
    )


def load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load photon CSV files into a Parquet table kept by week, and set the bad lines aside."""
    _report_errors(
        screen_lines(read_numbered_lines(spark, args.csv), args.output).rejected,
        "lines were rejected",
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store usable and unusable photons apart, and show each week's quality."""
    photons = read_parquet(spark, args.photons, SCHEMAS["photons"])
    screen_photons(photons, args.output, args.strict)
    build_quality_report(photons).orderBy("week_no").show(
        len(collect_distinct_periods(photons))
    )


def index_photons(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the usable photons of a Parquet table by their position on the sky."""
    write_by_position(read_parquet(spark, args.photons, SCHEMAS["photons"]), args.store)


def circle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one circle's photons as CSV by week, reading only its part of the store."""
    write_photon_csv(cone_search(spark, args.store, *args.at), args.output)


def redeliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring weekly counts in line with event files that are new, or were downloaded again since the last run."""
    counts = CurrentCounts(spark, args.state, _build_settings(args))
    print("changed weeks:", counts.apply(Deliveries.from_folder(spark, args.landing)))
    _write_optional_output(counts.read(), args)


def run_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry out the new entries of a log of requested runs, with separate totals for each of their settings."""
    totals = RequestedTotals(spark, args.state)
    requests = read_parquet(spark, args.requests, SCHEMAS["run_requests"])
    totals.carry_out(requests, read_parquet(spark, args.photons, SCHEMAS["photons"]))
    _report_errors(totals.refused(), "requests were refused")
    _write_optional_output(totals.totals(), args)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count every week of a Parquet photon table that is not done yet, and publish the totals."""
    photons = read_parquet(spark, args.photons, SCHEMAS["photons"])
    job = Backfill(spark, args.state, _build_settings(args))
    print("counted weeks:", job.resume(photons, collect_distinct_periods(photons)))
    _write_optional_output(job.publish_totals(), args)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current as files land in a folder."""
    job = STREAM_FACTORIES[args.table](spark, args)
    trigger = {"availableNow": True} if args.once else {}
    job.start(
        args.landing, BatchLimit(args.max_bytes, args.max_files), **trigger
    ).awaitTermination()
    _write_optional_output(job.result(), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made analyses, and show its result or write it as Parquet."""
    result = queries.get_query_registry()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv``, or else the process's own arguments, name."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if complaint := _get_argument_error(args):
        parser.error(complaint)
    logging.basicConfig()
    logger.setLevel(logging.INFO)
    with tempfile.TemporaryDirectory(prefix="skytally-") as scratch:
        set_default_local_folder(scratch)
        args.command(build_session(), args)


def _get_argument_error(args: argparse.Namespace) -> str | None:
    if args.command is add_photons and bool(args.photons) == bool(args.csv):
        return "give either --photons or --csv"
    if args.command is follow:
        for name, options in SETTING_OPTIONS.items():
            is_set = getattr(_build_settings(args), name) != getattr(
                DEFAULT_SETTINGS, name
            )
            if is_set and name not in STREAM_SETTINGS.get(args.table, ()):
                return f"{options} has no meaning for {args.table}"
        if args.table == "alerts" and not args.markers:
            return "alerts need --markers"
    return None


def _report_errors(faults: DataFrame, what_happened: str) -> None:
    if n_faults := faults.count():
        print(f"{n_faults} {what_happened}:")
        faults.show(truncate=80)


def _write_optional_output(table: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        table.write.parquet(args.output)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(Grid(args.precision), EnergyBins(args.bin_width, args.max_energy))


def _build_parser() -> argparse.ArgumentParser:
    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument(
        "--precision", type=int, default=0, help="decimals of a sky cell"
    )
    settings.add_argument(
        "--bin-width", type=int, default=DEFAULT_BINS.width, help="in MeV"
    )
    settings.add_argument(
        "--max-energy", type=int, default=DEFAULT_BINS.maximum, help="in MeV"
    )
    copy_out = argparse.ArgumentParser(add_help=False)
    copy_out.add_argument(
        "--output",
        help="new folder for a plain Parquet copy of the table, made at the end",
    )
    parser = argparse.ArgumentParser(
        prog="skytally", description="Gamma-ray photon analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *parents: argparse.ArgumentParser, **options: object
    ) -> Callable[..., argparse.Action]:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents, **options
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    option = add(weekly_run, settings)
    option(
        "--landing",
        required=True,
        help="folder of *.fits files with names like photons_w865_v1.fits",
    )
    option("--output", required=True, help="folder for photon CSV and exports")
    option("--totals", required=True, help="folder of the running totals")
    option("--weeks", type=int, nargs="+", help="by default, all that were delivered")
    option(
        "--overwrite",
        action="store_true",
        help="replace the running totals instead of adding to them",
    )
    option("--allow-fewer", action="store_true", help=ALLOW_FEWER_HELP)
    option(
        "--page-size",
        type=int,
        default=DEFAULT_PAGE_SIZE,
        help="energies per bin in a row, or 0 for whole lists",
    )
    option(
        "--no-listing",
        dest="listing",
        action="store_false",
        help="skip the energy listings",
    )
    option(
        "--average", action="store_true", help="also export each cell's average energy"
    )
    option(
        "--by-position",
        action="store_true",
        help="export a row per exact position instead of per cell",
    )

    option = add(adopt_totals, settings)
    option(
        "--csv",
        required=True,
        help="file or folder with a position and one count per bin in each row",
    )
    option("--header", action="store_true", help="the CSV starts with a header")
    option("--totals", required=True, help="folder of the running totals")

    option = add(add_photons, settings)
    option("--photons", help="Parquet table with all photons so far of its weeks")
    option("--csv", help="instead, the photon CSV that weekly-run publishes")
    option("--allow-fewer", action="store_true", help=ALLOW_FEWER_HELP)
    option("--output", required=True, help="folder for exports")
    option("--totals", required=True, help="folder of the running totals")

    option = add(superseded, settings)
    option("--totals", required=True, help="folder of the running totals")

    option = add(picture, settings)
    option(
        "--export", required=True, help="the cumulative export that weekly-run printed"
    )
    option(
        "--output",
        required=True,
        help="folder for the pixel tables and PNG files of all styles",
    )
    option(
        "--bins",
        type=int,
        default=IMAGE_BIN_COUNT,
        help="how many of the lowest bins to read",
    )
    option(
        "--equal-bands",
        action="store_true",
        help="three equal bands instead of soft in red and hard in green",
    )
    option("--magnify", type=float, default=1, help="factor from counts to channels")
    option(
        "--normalise",
        action="store_true",
        help="scale each colour to its brightest cell instead",
    )
    option(
        "--radius",
        type=int,
        nargs="+",
        default=[1],
        help="how far a cell's square reaches: once, or per colour",
    )
    option(
        "--curved", action="store_true", help="narrow right ascension toward the poles"
    )
    option(
        "--mark",
        type=float,
        nargs=3,
        metavar=("RA", "DEC", "RADIUS"),
        help="draw a white circle, in degrees",
    )

    option = add(count_csv, settings)
    option("--csv", required=True, help=CSV_FOLDER_HELP)
    option("--output", required=True, help="folder for exports")
    option("--weeks", type=int, nargs="+", help="by default, all that have files")

    option = add(load_csv)
    option("--csv", required=True, help=CSV_FOLDER_HELP)
    option(
        "--output",
        required=True,
        help="new folder for outcome=accepted and outcome=rejected",
    )

    option = add(validate)
    option("--photons", required=True, help="Parquet table of photons")
    option(
        "--output",
        required=True,
        help="new folder for outcome=accepted and outcome=rejected",
    )
    option("--strict", action="store_true", help="fail on an unusable photon")

    option = add(index_photons)
    option("--photons", required=True, help="Parquet table of photons")
    option("--store", required=True, help="new folder for the photons by position")

    option = add(circle)
    option("--store", required=True, help="the folder that index-photons wrote")
    option(
        "--at",
        required=True,
        type=float,
        nargs=3,
        metavar=("RA", "DEC", "RADIUS"),
        help="in degrees",
    )
    option("--output", required=True, help="new folder for the CSV files")

    option = add(redeliver, settings, copy_out)
    option(
        "--landing",
        required=True,
        help="folder of *.fits files with names like photons_w865_v1.fits",
    )
    option(
        "--state",
        required=True,
        help="folder for the counts and what each file added to them",
    )

    option = add(run_requests, copy_out)
    option("--requests", required=True, help="Parquet table of requested runs")
    option("--photons", required=True, help="Parquet table of photons")
    option(
        "--state", required=True, help="folder for the requests seen and their totals"
    )

    option = add(backfill, settings, copy_out)
    option("--photons", required=True, help="Parquet table of photons")
    option("--state", required=True, help="folder for weekly counts and totals")

    option = add(follow, settings, copy_out)
    option("table", choices=STREAM_FACTORIES)
    option(
        "--landing",
        required=True,
        help="folder of Parquet photon files or, for spectra, of *.fits files",
    )
    option(
        "--state", required=True, help="folder for the table and the stream's progress"
    )
    option("--markers", help="Parquet table of watched circles, for alerts")
    option("--max-bytes", type=int, default=DEFAULT_LIMIT.bytes, help="per batch")
    option("--max-files", type=int, help="per batch, instead")
    option("--once", action="store_true", help="stop after the files that have landed")

    analyses = "\n".join(
        f"  {name:28}{inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.get_query_registry().items()
    )
    option = add(
        query,
        epilog=f"analyses:\n{analyses}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    option("name", choices=queries.get_query_registry(), metavar="analysis")
    option(
        "--tables",
        required=True,
        help="folder holding photons.parquet and the other mission tables",
    )
    option("--output", help="new folder for the result")
    return parser
