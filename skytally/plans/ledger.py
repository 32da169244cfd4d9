"""Successive weekly runs over a growing landing folder, with an audit log of what each run added to the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.counts import sum_by_key
from skytally.operators.deliveries import earliest_per_name
from skytally.plans.running_totals import RunningTotals
from skytally.plans.weekly_run import RunResult, run_weeks
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.sources.event_files import Deliveries
from skytally.sources.wide_csv import read_export
from skytally.storage.store import Store, Table

ENTRIES = Table(
    "entries",
    "run_no int, week_no int, n_files bigint, n_photons bigint, n_added bigint, n_exported bigint",
)


class RunLedger:
    """Manages the ``totals``, the ``ledger`` and the per-run output folders in ``runs``, all under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.root, self.settings = root, settings
        self.totals = RunningTotals(spark, f"{root}/totals", settings)
        self.store = Store(spark, settings.folder(f"{root}/ledger"))

    def run(self, deliveries: Deliveries) -> RunResult:
        """Update the totals from all landed files, record the run, and expire the versions this ledger superseded."""
        run_no = self.store.version
        output_folder = f"{self.settings.folder(f'{self.root}/runs')}/run_no={run_no}"
        result = run_weeks(
            deliveries,
            output_folder,
            self.totals,
            settings=self.settings,
            listing=False,
        )

        landed_files = earliest_per_name(deliveries.log).filter(F.isnotnull("week_no"))
        binned_counts = self.totals.contributions().filter(F.isnotnull("bin_no"))
        weekly_stats = sum_by_key(
            landed_files.selectExpr(
                "week_no", "1L AS n_files", "0L AS n_photons", "0L AS n_added"
            ),
            binned_counts.selectExpr(
                "week_no", "0L AS n_files", "n_photons", "n_photons AS n_added"
            ),
            self.entries().selectExpr(
                "week_no", "0L AS n_files", "0L AS n_photons", "-n_added AS n_added"
            ),
            keys=["week_no"],
        )
        exported = read_export(
            self.store.spark, result.cumulative_export, self.settings
        )
        n_exported = exported.agg(
            F.zeroifnull(F.sum(F.expr(" + ".join(self.settings.bins.columns))))
        ).scalar()
        with self.store.commit():
            self.store.append(
                ENTRIES,
                weekly_stats.withColumns(
                    {"run_no": F.lit(run_no), "n_exported": n_exported}
                ),
            )
        self.totals.store.expire(keep_previous=False)
        return result

    def entries(self) -> DataFrame:
        """Return, per run and week, the files and binned photons to date, photons added, and the run's export total."""
        return self.store.read(ENTRIES)
