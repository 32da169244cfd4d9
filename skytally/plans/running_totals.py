"""Running totals: wide-format counts over all weeks to date, stored as headerless CSV in sky order."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS
from skytally.operators.counts import count_by_bin
from skytally.operators.ordering import sort_in_sky_order
from skytally.operators.wide import add_counts, as_wide_rows, to_integer_counts
from skytally.reporting import logger
from skytally.session import run_concurrently
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.sources.tables import bin_schema
from skytally.sources.wide_csv import export
from skytally.storage.store import Store, Table
from skytally.storage.workspace import checkpointed

WEEKLY = Table(
    "weekly",
    "week_no int, cell_ra int, cell_dec int, bin_no int, n_photons bigint",
    ("week_no",),
)


class Contribution(NamedTuple):
    """Metadata for a merged week: its valid photon count, a checksum of its counts, and their most recent source."""

    n_photons: int
    digest: int
    origin: str | None = None


class IncompleteWeeksError(ValueError):
    """Raised when incoming weeks have fewer photons than previously merged, which suggests incomplete input."""


def weekly_counts(
    photons: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the long-format weekly counts that feed the totals, checkpointed to avoid recomputation."""
    return checkpointed(
        count_by_bin(photons, settings, ["week_no"], keep_unbinned=True)
    )


class RunningTotals:
    """Running totals for one combination of settings, stored under ``root``. A missing folder is treated as empty.

    Each week's contribution is stored with the totals, so merges are idempotent: an unchanged week adds nothing and
    a changed week replaces its previous contribution. Every change writes a new version alongside the old one, so a
    failed write leaves the previous totals readable.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.settings = settings
        self.store = Store(spark, settings.folder(root))
        position_type = "int" if settings.grid.whole_degrees else "double"
        schema = f"cell_ra {position_type}, cell_dec {position_type}, {bin_schema('bigint', settings.bins)}"
        self.table = Table("totals", schema, format="csv")

    @property
    def weeks(self) -> dict[int, Contribution]:
        """The contribution of each merged week, keyed by week number."""
        return {
            week: Contribution(*fields)
            for week, fields in self.store.notes.get("weeks", [])
        }

    def read(self) -> DataFrame:
        """Return the current totals, with cell coordinates in grid steps."""
        stored = self.store.read(self.table)
        grid = self.settings.grid
        if grid.whole_degrees:
            return stored
        return stored.withColumns(
            {
                name: F.rint(F.col(name) * grid.scale).cast("int")
                for name in CELL_COLUMNS
            }
        )

    def contributions(self) -> DataFrame:
        """Return the ``weekly_counts`` included in the totals."""
        return self.store.read(WEEKLY)

    def adopt(self, float_counts: DataFrame) -> None:
        """Seed the store with totals from an external tool. No-op if the store is already initialised."""
        if self.store.version == 0:
            with self.store.commit():
                self._write(
                    sort_in_sky_order(
                        to_integer_counts(float_counts, self.settings),
                        self.settings.grid,
                    )
                )

    def merge_photons(self, photons: DataFrame, allow_fewer: bool = False) -> list[int]:
        """Count and ``merge`` the weeks in ``photons``, which must contain all photons to date for those weeks."""
        return self.merge(
            weekly_counts(photons, self.settings), allow_fewer=allow_fewer
        )

    def merge(
        self,
        counts: DataFrame,
        origins: Mapping[int, str] | None = None,
        allow_fewer: bool = False,
    ) -> list[int]:
        """Upsert ``weekly_counts`` into the totals by week and return the weeks that changed.

        Raises ``IncompleteWeeksError`` if a week's photon count decreases, unless ``allow_fewer`` is set. A cell that
        loses all its photons is retained with zero counts. ``origins`` are recorded in ``weeks`` so later runs can
        skip weeks that are up to date.
        """
        stored = self.weeks
        incoming = _compute_contributions(counts, origins)
        changed = sorted(
            week
            for week in incoming
            if week not in stored or stored[week][:2] != incoming[week][:2]
        )
        replaced = {
            week: (stored[week].n_photons, incoming[week].n_photons)
            for week in changed
            if week in stored
        }
        if not allow_fewer and (
            incomplete := {
                week: sizes for week, sizes in replaced.items() if sizes[1] < sizes[0]
            }
        ):
            raise IncompleteWeeksError(
                f"weeks would lose photons (held, given): {incomplete}; allow fewer to go on"
            )
        if changed:
            retractions = self.store.read(WEEKLY, replaced).withColumn(
                "n_photons", -F.col("n_photons")
            )
            added = counts.filter(F.col("week_no").isin(changed))
            self._commit(
                stored | incoming,
                added,
                changed,
                self.read(),
                self._as_wide(added.unionByName(retractions)),
            )
        elif stored | incoming != stored:
            with self.store.commit(weeks=sorted((stored | incoming).items())):
                pass
        if replaced:
            logger.info("replaced weeks (photons before, after): %s", replaced)
        return changed

    def overwrite(
        self, counts: DataFrame, origins: Mapping[int, str] | None = None
    ) -> None:
        """Like ``merge``, but discard all existing totals and contributions."""
        self._commit(
            _compute_contributions(counts, origins), counts, None, self._as_wide(counts)
        )

    def export(self, root: str) -> str:
        """Export the current totals under ``root`` as CSV with a header, and return the output folder.

        The folder is named after the stored version, whose name is unique across all stores.
        """
        (version_path,) = self.store.paths(self.table) or ["version=none"]
        target = f"{self.settings.folder(root)}/{posixpath.basename(version_path)}"
        export(
            sort_in_sky_order(self.read(), self.settings.grid), target, self.settings
        )
        return target

    def _as_wide(self, counts: DataFrame) -> DataFrame:
        bin_totals = counts.groupBy(*CELL_COLUMNS, "bin_no").agg(
            F.sum("n_photons").alias("n_photons")
        )
        return as_wide_rows(bin_totals, self.settings.bins)

    def _commit(
        self,
        weeks: Mapping[int, Contribution],
        counts: DataFrame,
        partitions: list[int] | None,
        *subtotals: DataFrame,
    ) -> None:
        totals = add_counts(*subtotals, settings=self.settings)
        writes = [
            partial(self.store.replace, WEEKLY, counts, partitions),
            partial(self._write, totals),
        ]
        with self.store.commit(weeks=sorted(weeks.items())):
            run_concurrently(self.store.spark, writes)

    def _write(self, totals: DataFrame) -> None:
        self.store.replace(self.table, self.settings.grid.in_degrees(totals))


def _compute_contributions(
    counts: DataFrame, origins: Mapping[int, str] | None
) -> dict[int, Contribution]:
    digest = F.bit_xor(
        F.xxhash64(*CELL_COLUMNS, F.coalesce("bin_no", F.lit(-1)), "n_photons")
    )
    weekly_stats = counts.groupBy("week_no").agg(F.sum("n_photons"), digest).collect()
    return {
        week: Contribution(*stats, (origins or {}).get(week))
        for week, *stats in weekly_stats
    }
