"""Queries for multi-week totals: merging, overwriting, backfilling and rebuilding from archived exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.energy import DEFAULT_BINS
from skytally.functions.grid import CELL_COLUMNS
from skytally.operators.counts import sum_by_key, count_by_bin, pivot_counts_by_origin
from skytally.operators.deliveries import earliest_per_name, with_instalment
from skytally.operators.joins import join_lookup
from skytally.operators.ordering import collect_distinct_periods
from skytally.operators.wide import to_integer_long_counts
from skytally.plans.backfill import Backfill
from skytally.plans.exports import export_weekly_counts
from skytally.plans.ledger import RunLedger
from skytally.plans.run_requests import RequestedTotals
from skytally.plans.running_totals import RunningTotals, weekly_counts
from skytally.plans.weekly_run import run_weeks
from skytally.sources.event_files import Deliveries, read_deliveries
from skytally.sources.photon_csv import extract_valid_photons, read_lines, restore_lines
from skytally.sources.tables import read_photons, read_table, write_table
from skytally.storage.workspace import checkpointed, new_scratch_path


def weekly_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly pipeline on all delivered event files and return the stored totals.

    The pipeline decodes each file name once, publishes photon CSV, exports weekly listings and counts, and merges
    and exports the totals. See ``plans.weekly_run`` for its directory layout and options.
    """
    folder = new_scratch_path(spark, "weekly-run")
    _init_running_totals(spark, data_dir, folder)
    deliveries = read_deliveries(spark, data_dir).restored_to(f"{folder}/landing")
    return run_weeks(deliveries, f"{folder}/output", f"{folder}/totals").totals


def totals_run_ledger(spark: SparkSession, data_dir: str, n_runs: int = 3) -> DataFrame:
    """Load each week's files across ``n_runs`` incremental runs and return the run ledger.

    Files arrive late, so a run must update weeks already in the totals. Per run and week, ``n_files`` and
    ``n_photons`` are cumulative, and ``n_added`` is the run's increment. ``n_exported`` is read back from the run's
    cumulative export and must equal its photon count across all weeks.
    """
    folder = new_scratch_path(spark, "ledger")
    deliveries = read_deliveries(spark, data_dir)
    ledger = RunLedger(spark, folder)
    schedule = checkpointed(with_instalment(earliest_per_name(deliveries.log), n_runs))
    n_files = schedule.count()
    for run_no in range(n_runs):
        delivery_ids = schedule.filter(F.col("instalment") == run_no).select(
            "delivery_id"
        )
        batch_contents = join_lookup(
            deliveries.contents, delivery_ids, "delivery_id", n_files, "left_semi"
        )
        deliveries._replace(contents=batch_contents).write_to(f"{folder}/landing")
        ledger.run(Deliveries.from_folder(spark, f"{folder}/landing"))
    return ledger.entries()


def merge_into_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all weeks of photons into the stored totals, write the cumulative export and return the totals.

    Legacy totals are 32-bit floats, which lose integer precision above 2**24. They are converted to integers so that
    counts in bright cells stay exact.
    """
    folder = new_scratch_path(spark, "merged-totals")
    totals = _init_running_totals(spark, data_dir, folder)
    totals.merge_photons(read_photons(spark, data_dir))
    totals.export(f"{folder}/cumulative_counts")
    return totals.read()


def overwrite_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored totals with the latest week, write the weekly and cumulative exports and return the totals.

    This resets the totals, for example after a calibration change. All previous cells and counts are discarded.
    """
    folder = new_scratch_path(spark, "overwritten-totals")
    totals = _init_running_totals(spark, data_dir, folder)
    photons = read_photons(spark, data_dir)
    latest_week = collect_distinct_periods(photons)[-1:]
    photons = photons.filter(F.col("week_no").isin(latest_week))
    totals.overwrite(weekly_counts(photons))
    export_weekly_counts(photons, folder)
    totals.export(f"{folder}/cumulative_counts")
    return totals.read()


def first_totals_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial totals from a directory of photon CSV files and write the cumulative export.

    Missing totals are treated as empty. Existing totals that cannot be read fail the job, because continuing would
    lose data.
    """
    folder = new_scratch_path(spark, "first-totals")
    restore_lines(read_table(spark, data_dir, "photon_lines"), f"{folder}/photon_csv")
    totals = RunningTotals(spark, f"{folder}/totals")
    totals.merge_photons(
        extract_valid_photons(read_lines(spark, f"{folder}/photon_csv"))
    )
    totals.export(f"{folder}/cumulative_counts")
    return totals.read()


def backfill_weeks_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all weeks with a restart halfway through, reprocess the last week and return the totals.

    Multi-year backfills are likely to be interrupted. The restart relies only on persisted state, skips completed
    weeks and produces the same totals as an uninterrupted run.
    """
    folder = new_scratch_path(spark, "backfill")
    photons = read_photons(spark, data_dir)
    weeks = collect_distinct_periods(photons)
    Backfill(spark, folder).resume(photons, weeks[: len(weeks) // 2])
    restarted_backfill = Backfill(spark, folder)
    restarted_backfill.resume(photons, weeks)
    restarted_backfill.recount(photons, weeks[-1:])
    return restarted_backfill.publish_totals()


def replay_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the run request log and return the totals for each combination of settings.

    Requests with invalid settings are rejected and recorded. ``n_photons`` counts each week once and ``n_added``
    once per request, so the difference is the overcount that non-idempotent reruns would cause.
    """
    totals = RequestedTotals(spark, new_scratch_path(spark, "requested-totals"))
    totals.carry_out(
        read_table(spark, data_dir, "run_requests"), read_photons(spark, data_dir)
    )
    return totals.totals()


def sum_archived_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the running totals from the archived weekly count exports, to recover from loss of the store.

    Identical rows represent different photons, so they are not deduplicated.
    """
    totals = RunningTotals(spark, new_scratch_path(spark, "rebuilt-totals"))
    totals.adopt(read_table(spark, data_dir, "archived_counts"))
    return totals.read()


def unpivot_archived_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the archived wide float exports into a long table of integer counts, partitioned by week.

    The exports are sparse, so dropping zeros gives a small table that can be joined to new counts.
    """
    keys = ["week_no", *CELL_COLUMNS, "bin_no"]
    counts = sum_by_key(
        to_integer_long_counts(
            read_table(spark, data_dir, "archived_counts"), by=["week_no"]
        ),
        keys=keys,
    )
    labelled_counts = counts.hint("rebalance", "week_no").select(
        *keys, DEFAULT_BINS.label().alias("bin_label"), "n_photons"
    )
    return write_table(
        labelled_counts, new_scratch_path(spark, "long-counts"), by=["week_no"]
    )


def mission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine stored totals, archived exports and recent photons into one counts cube, broken down by origin.

    The three inputs cover different weeks, so ``n_total`` gives the most complete map available.
    """
    return pivot_counts_by_origin(
        {
            "n_stored": to_integer_long_counts(
                read_table(spark, data_dir, "stored_totals")
            ),
            "n_archived": to_integer_long_counts(
                read_table(spark, data_dir, "archived_counts")
            ),
            "n_recent": count_by_bin(read_photons(spark, data_dir)),
        }
    )


def _init_running_totals(
    spark: SparkSession, data_dir: str, folder: str
) -> RunningTotals:
    totals = RunningTotals(spark, f"{folder}/totals")
    totals.adopt(read_table(spark, data_dir, "stored_totals"))
    return totals
