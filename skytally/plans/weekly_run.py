"""End-to-end weekly pipeline: ingest delivered event files, write exports and update the running totals.

Output folder layout::

    events/photon_csv/week_no=<week>/batch_no=<batch>/                         the photons
    energy_listings/page_size=<size>/<settings>/week_no=<week>/revision=<n>/   if ``listing``
    average_energy/<settings>/week_no=<week>/revision=<n>/                     if ``average``
    weekly_counts/<settings>/week_no=<week>/revision=<n>/
    cumulative_counts/<settings>/version=<name>/

With ``by_position``, the listings and counts go to ``position_listings`` and ``position_counts`` instead.

Late-arriving files create a new revision of their week's exports; the highest revision is complete. Every
step skips existing output, so the run is idempotent and can be restarted after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from skytally.functions.grid import EXACT_POSITIONS, TRUNCATED_DEGREE_GRID, Grid
from skytally.operators.counts import average_energy, build_wide_position_counts
from skytally.operators.listings import DEFAULT_PAGE_SIZE, build_wide_listing
from skytally.operators.ordering import sort_in_sky_order
from skytally.operators.wide import pivot_bins
from skytally.plans.exports import BY_WEEK, layout_folder
from skytally.plans.ingest import EventArchive
from skytally.plans.running_totals import RunningTotals, weekly_counts
from skytally.session import run_concurrently
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.sources.event_files import Deliveries
from skytally.sources.wide_csv import format_for_export, write_weeks
from skytally.storage.folders import FileSystem, week_folder


class RunResult(NamedTuple):
    """A run's updated totals, the skipped deliveries, and the cumulative export folder."""

    totals: DataFrame
    skipped_files: DataFrame
    cumulative_export: str


def run_weeks(
    deliveries: Deliveries,
    output_folder: str,
    totals: str | RunningTotals,
    weeks: Collection[int] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    overwrite: bool = False,
    allow_fewer: bool = False,
    listing: bool = True,
    average: bool = False,
    by_position: bool = False,
    listing_page_size: int | None = DEFAULT_PAGE_SIZE,
) -> RunResult:
    """Process the given weeks, or all delivered weeks by default. ``totals`` is a ``RunningTotals`` or its root folder.

    * ``overwrite`` replaces the running totals with these weeks instead of merging into them.
    * ``allow_fewer`` allows a merged week to be replaced even if its photon count decreases.
    * ``listing`` and ``average`` enable those exports. At precision 0 they use truncated cells, while counts
      use rounded ones.
    * ``by_position`` groups the weekly listings and counts by exact position instead of by cell.
    * ``listing_page_size`` paginates listings: each row is a numbered page of up to that many energies per bin,
      which bounds the row size for bright cells. With None, each row is a whole cell and has no page number.
    """
    spark = deliveries.log.sparkSession
    totals = (
        RunningTotals(spark, totals, settings) if isinstance(totals, str) else totals
    )
    if totals.settings != settings:
        raise ValueError(f"the totals are kept under other settings: {totals.settings}")
    archive = EventArchive(spark, f"{output_folder}/events")
    archive.take_in(deliveries, weeks)
    run = _Run(archive, output_folder, weeks, settings)

    steps = [partial(run.count, totals, overwrite, allow_fewer, export=not by_position)]
    if by_position:
        steps.append(partial(run.export, "position_counts", _build_position_counts))
    if listing:
        name, grid = (
            ("position_listings", EXACT_POSITIONS)
            if by_position
            else ("energy_listings", _resolve_grid(settings))
        )
        build_listings = partial(
            _build_listings, grid=grid, page_size=listing_page_size
        )
        steps.append(
            partial(
                run.export, f"{name}/{layout_folder(listing_page_size)}", build_listings
            )
        )
    if average:
        steps.append(partial(run.export, "average_energy", _build_averages))
    run_concurrently(spark, steps)
    return RunResult(
        totals.read(),
        archive.skipped(),
        totals.export(f"{output_folder}/cumulative_counts"),
    )


class _Run:
    """Post-ingestion steps. Each step scans the events of its pending weeks once."""

    def __init__(
        self,
        archive: EventArchive,
        folder: str,
        weeks: Collection[int] | None,
        settings: Settings,
    ) -> None:
        self.archive = archive
        self.folder = folder
        self.settings = settings
        self.last_batch = {
            week: batch
            for week, batch in sorted(archive.batches)
            if weeks is None or week in weeks
        }

    def export(
        self, name: str, transform: Callable[[DataFrame, Settings], DataFrame]
    ) -> None:
        if unexported_weeks := self._unexported(name):
            self._write(name, transform(self._events(unexported_weeks), self.settings))

    def count(
        self, totals: RunningTotals, overwrite: bool, allow_fewer: bool, export: bool
    ) -> None:
        """Compute counts once and reuse them for both the weekly export and the totals."""
        origins = {
            week: f"{self.archive.id}/{batch}"
            for week, batch in self.last_batch.items()
        }
        merged = {
            week
            for week, stored in totals.weeks.items()
            if stored.origin == origins.get(week) and not overwrite
        }
        unexported_weeks = self._unexported("weekly_counts") if export else set()
        counts = weekly_counts(
            self._events(origins.keys() - merged | unexported_weeks), self.settings
        )
        update_totals = (
            totals.overwrite
            if overwrite
            else partial(totals.merge, allow_fewer=allow_fewer)
        )
        steps = [partial(update_totals, counts, origins)]
        if unexported_weeks:
            wide_counts = pivot_bins(
                counts.filter(counts.week_no.isin(unexported_weeks)),
                self.settings,
                BY_WEEK,
            )
            steps.append(
                partial(
                    self._write,
                    "weekly_counts",
                    format_for_export(wide_counts, self.settings, BY_WEEK),
                )
            )
        run_concurrently(counts.sparkSession, steps)

    def _events(self, weeks: Collection[int]) -> DataFrame:
        return self.archive.events(
            {(week, batch) for week, batch in self.archive.batches if week in weeks}
        )

    def _unexported(self, name: str) -> set[int]:
        """Return the weeks with no export revision for their latest batch."""
        fs = FileSystem(self.archive.store.spark, self.folder)
        return {
            week
            for week in self.last_batch
            if not fs.exists(f"{self._target(name)}/{self._revision(week)}")
        }

    def _write(self, name: str, df: DataFrame) -> None:
        write_weeks(df, self._target(name), self._revision)

    def _target(self, name: str) -> str:
        return self.settings.folder(f"{self.folder}/{name}")

    def _revision(self, week: int) -> str:
        return f"{week_folder(week)}/revision={self.last_batch[week]}"


def _resolve_grid(settings: Settings) -> Grid:
    return settings.grid if settings.grid.precision else TRUNCATED_DEGREE_GRID


def _build_position_counts(photons: DataFrame, settings: Settings) -> DataFrame:
    return format_for_export(
        build_wide_position_counts(photons, settings, BY_WEEK), settings, BY_WEEK
    )


def _build_listings(
    photons: DataFrame, settings: Settings, grid: Grid, page_size: int | None
) -> DataFrame:
    grid_settings = replace(settings, grid=grid)
    return format_for_export(
        build_wide_listing(photons, grid_settings, BY_WEEK, page_size),
        grid_settings,
        BY_WEEK,
    )


def _build_averages(photons: DataFrame, settings: Settings) -> DataFrame:
    grid = _resolve_grid(settings)
    return grid.in_degrees(
        sort_in_sky_order(average_energy(photons, grid, BY_WEEK), grid, BY_WEEK)
    )
