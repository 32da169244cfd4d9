"""Tests for atomicity, idempotency and multi-file sort order of stores, totals and exports."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skytally import EnergyBins, Grid, Settings
from skytally.cli import main
from skytally.functions.grid import EXACT_POSITIONS, TRUNCATED_DEGREE_GRID
from skytally.operators.counts import count_by_bin, build_wide_counts
from skytally.plans import backfill, exports
from skytally.plans.coverage import CoverageSketchStore
from skytally.plans.run_requests import TOTALS, RequestedTotals
from skytally.plans.running_totals import RunningTotals, IncompleteWeeksError
from skytally.plans.screening import screen_lines, screen_photons
from skytally.queries import totals_sql
from skytally.settings import DEFAULT_SETTINGS
from skytally.sources.photon_csv import read_numbered_lines, read_photon_csv
from skytally.sources.photon_store import read_week, write_by_week
from skytally.sources.tables import read_or_empty, read_photons, read_table
from skytally.storage import workspace
from skytally.storage.folders import publish_if_absent
from skytally.storage.store import Store, Table
from tests.awkward_tables import WEEKS
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    get_file_mtimes,
    make_df,
    run_sql,
    collect_tuples,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)
HEADER = ("RA", "DEC", *(f"{10.0 * k}-{10.0 * k + 10} GeV" for k in range(40)))


@pytest.fixture
def photons(spark, awkward_dir):
    return read_photons(spark, awkward_dir)


def with_read_failure(photons, week):
    """Return the photons with an injected error that is raised when the given week's energies are evaluated."""
    failing_energy = F.when(
        F.col("week_no") == week, F.raise_error("made-up failure")
    ).otherwise(F.col("energy_mev"))
    return photons.withColumn("energy_mev", failing_energy)


def assert_in_sky_order(csv_dir, header=None):
    positions = [
        (float(row[1]), float(row[0])) for row in read_csv_rows(csv_dir, header)
    ]
    assert positions and positions == sorted(positions)


def test_store_commit_is_atomic_across_tables(spark, tmp_path):
    first_table = Table("first", "id bigint")
    second_table = Table("second", "id bigint")
    store = Store(spark, str(tmp_path))
    with store.commit(step=1):
        store.append(first_table, spark.range(3))
    with pytest.raises(SPARK_ERRORS), store.commit(step=2):
        store.replace(first_table, spark.range(9))
        store.append(
            second_table,
            spark.range(1).select(
                F.raise_error("made-up failure").cast("long").alias("id")
            ),
        )
    for reader in (store, Store(spark, str(tmp_path))):
        assert (
            reader.read(first_table).count(),
            reader.read(second_table).count(),
            reader.notes,
        ) == (3, 0, {"step": 1})


def test_store_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.commit(writer="one"):
        pass
    with pytest.raises(RuntimeError, match="another writer"), second_writer.commit(
        writer="other"
    ):
        pass
    assert Store(spark, str(tmp_path)).notes == {"writer": "one"}


def test_publish_is_atomic_and_never_overwrites(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        publish_if_absent(spark, f"{tmp_path}/table", write_then_fail)
    assert not list(tmp_path.iterdir())
    assert publish_if_absent(spark, f"{tmp_path}/table", spark.range(2).write.parquet)
    assert not publish_if_absent(
        spark, f"{tmp_path}/table", spark.range(5).write.parquet
    )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2


def test_read_or_empty_allows_missing_path_but_raises_on_corrupt_file(spark, tmp_path):
    assert read_or_empty(spark, f"{tmp_path}/missing", "id int").isEmpty()
    (tmp_path / "damaged.parquet").write_text("made-up damage")
    with pytest.raises(SPARK_ERRORS):
        read_or_empty(spark, f"{tmp_path}/damaged.parquet", "id int").collect()


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    for materialize in (workspace.checkpointed, workspace.written):
        mtimes_before = get_file_mtimes(checkpoint_dir)
        assert materialize(spark.range(5)).count() == 5
        assert len(get_file_mtimes(checkpoint_dir)) > len(mtimes_before)


def test_totals_merge_is_idempotent_and_independent_of_batching(
    spark, photons, tmp_path, many_tasks
):
    totals = RunningTotals(spark, f"{tmp_path}/totals")
    assert totals.merge_photons(photons.filter("week_no IN (860, 865)")) == [860, 865]
    assert totals.merge_photons(photons) == [858, 859, 863, 864, 871]
    assert RunningTotals(spark, f"{tmp_path}/totals").merge_photons(photons) == []
    assert_same_rows(totals.read(), build_wide_counts(photons))
    assert_in_sky_order(*totals.store.paths(totals.table))
    assert_in_sky_order(totals.export(f"{tmp_path}/export"), HEADER)


def test_merge_adds_late_rows_and_detects_incomplete_weeks(spark, photons, tmp_path):
    totals = RunningTotals(spark, str(tmp_path))
    subset_df = photons.filter("energy_mev < 1000")
    totals.merge_photons(subset_df)
    assert totals.merge_photons(photons) == [*WEEKS, 871]
    with pytest.raises(IncompleteWeeksError, match="865"):
        totals.merge_photons(subset_df.filter("week_no = 865"))
    assert_same_rows(totals.read(), build_wide_counts(photons))
    assert totals.merge_photons(subset_df, allow_fewer=True) == list(WEEKS)
    assert_same_rows(
        totals.read().filter("bin_0 + bin_1 > 0"),
        build_wide_counts(subset_df).filter("bin_0 > 0"),
    )


def test_rebuilt_totals_do_not_reuse_stale_export(spark, tmp_path):
    photon_rows = [(865, 1.0, 10.0, 5.0, 100.0), (865, 2.0, 20.0, 5.0, 100.0)]
    for name, n_cells in (("first", 1), ("rebuilt", 2)):
        totals = RunningTotals(spark, f"{tmp_path}/{name}")
        totals.merge_photons(make_df(spark, photon_rows[:n_cells]))
        assert (
            len(read_csv_rows(totals.export(f"{tmp_path}/export"), HEADER)) == n_cells
        )


def test_store_expires_only_its_own_superseded_partitions(spark, tmp_path):
    table = Table("parts", "id bigint, part int", ("part",))

    def overwrite_partitions(store, *partitions):
        with store.commit():
            store.replace(
                table,
                make_df(
                    spark, [(store.version, part) for part in partitions], table.schema
                ),
                partitions,
            )

    def list_partition_versions():
        return sorted(
            f"{int(path.parent.name[8:16])}/{path.name}"
            for path in tmp_path.glob("parts/*/part=*")
        )

    overwrite_partitions(Store(spark, str(tmp_path)), 1)
    store = Store(spark, str(tmp_path))
    for partitions in ((1, 2), (1,), (1,)):
        overwrite_partitions(store, *partitions)
    store.expire()
    assert list_partition_versions() == ["1/part=1", "2/part=2", "3/part=1", "4/part=1"]
    store.expire(keep_previous=False)
    assert list_partition_versions() == ["1/part=1", "2/part=2", "4/part=1"]
    reopened = Store(spark, str(tmp_path))
    assert sorted(collect_tuples(reopened.read(table))) == [(1, 2), (3, 1)]
    assert reopened.superseded() == list(
        map(str, tmp_path.glob("parts/version=00000001-*"))
    )


def test_exports_use_separate_paths_per_grid_and_layout(spark, tmp_path):
    photons = make_df(
        spark, [(865, 1.0, 10.25, 5.0, 100.0), (865, 2.0, 10.125, 5.0, 200.0)]
    )
    root = str(tmp_path)
    truncated, exact = (
        Settings(grid, EnergyBins(1000, 1000))
        for grid in (TRUNCATED_DEGREE_GRID, EXACT_POSITIONS)
    )
    assert collect_tuples(exports.export_weekly_listing(photons, root, truncated)) == [
        (865, 10, 5, "100.0;200.0")
    ]
    assert (865, 10.25, 5.0, "100.0") in collect_tuples(
        exports.export_weekly_listing(photons, root, exact)
    )
    assert (865, 10, 5, 1, "200.0") in collect_tuples(
        exports.export_weekly_listing(photons, root, truncated, page_size=1)
    )
    assert collect_tuples(exports.export_weekly_counts(photons, root, truncated)) == [
        (865, 10, 5, 2)
    ]
    assert (
        collect_tuples(exports.export_weekly_position_counts(photons, root, truncated))
        == [(865, 10, 5, 1)] * 2
    )


def test_failed_merge_preserves_existing_totals(spark, photons, tmp_path):
    totals = RunningTotals(spark, str(tmp_path))
    totals.merge_photons(photons.filter("week_no = 858"))
    rows_before = collect_tuples(totals.read())
    with pytest.raises(SPARK_ERRORS):
        totals.merge_photons(with_read_failure(photons, 864))
    reopened = RunningTotals(spark, str(tmp_path))
    assert (collect_tuples(reopened.read()), list(reopened.weeks)) == (
        rows_before,
        [858],
    )


def test_merge_raises_on_corrupt_totals(spark, photons, tmp_path):
    totals = RunningTotals(spark, str(tmp_path))
    totals.merge_photons(photons.filter("week_no = 858"))
    Path(*totals.store.paths(totals.table), "part-damaged.csv").write_text(
        "1,2,made-up damage\n"
    )
    with pytest.raises(SPARK_ERRORS):
        totals.merge_photons(photons)


def test_backfill_resumes_after_failure_without_reprocessing_weeks(
    spark, photons, awkward_dir, tmp_path, capsys
):
    with pytest.raises(SPARK_ERRORS):
        backfill.Backfill(spark, str(tmp_path)).resume(
            with_read_failure(photons, 863), WEEKS, weeks_per_commit=2
        )
    interrupted = backfill.Backfill(spark, str(tmp_path))
    assert interrupted.weeks_done == {858, 859}
    partial_totals_df = interrupted.publish_totals().drop("n_weeks", "last_week")
    assert_same_rows(partial_totals_df, count_by_bin(photons.filter("week_no < 860")))
    main(
        [
            "backfill",
            "--photons",
            f"{awkward_dir}/photons.parquet",
            "--state",
            str(tmp_path),
        ]
    )
    assert "[860, 863, 864, 865, 870, 871]" in capsys.readouterr().out
    final_totals_df = backfill.Backfill(spark, str(tmp_path)).store.read(
        backfill.TOTALS
    )
    assert_same_rows(
        final_totals_df, run_sql(awkward_dir, totals_sql.BACKFILL_WEEKS_WITH_RESTART)
    )


def test_later_requests_rewrite_only_affected_partitions(
    spark, photons, awkward_dir, tmp_path
):
    requests_df = read_table(spark, awkward_dir, "run_requests")
    totals = RequestedTotals(spark, str(tmp_path))
    totals.carry_out(requests_df.filter("request_id != 2"), photons)
    unaffected_partitions = [
        key for key in totals.store.partitions(TOTALS) if key != (0, 10_000, 400_000)
    ]
    paths_before = totals.store.paths(TOTALS, unaffected_partitions)
    totals.carry_out(requests_df, photons)
    assert sorted(totals.store.paths(TOTALS, unaffected_partitions)) == sorted(
        paths_before
    )
    assert_same_rows(
        totals.totals(), run_sql(awkward_dir, totals_sql.REPLAY_RUN_REQUESTS)
    )
    expected_reasons = {
        5: "no_week",
        11: "bad_precision",
        12: "bad_precision",
        13: "bad_bin_width",
        14: "bad_max_energy",
    }
    assert (
        dict(collect_tuples(totals.refused().select("request_id", "refusal")))
        == expected_reasons
    )


def test_incremental_coverage_matches_full_load(spark, photons, tmp_path):
    full_load, incremental = (
        CoverageSketchStore(spark, f"{tmp_path}/{name}")
        for name in ("at_once", "in_turn")
    )
    full_load.merge_photons(photons)
    incremental.merge_photons(
        photons.filter("week_no < 863 OR week_no = 863 AND ra_deg < 100")
    )
    incremental.merge_photons(photons.filter("week_no >= 860"))
    assert_same_rows(incremental.estimates(), full_load.estimates())


@pytest.mark.parametrize(
    "export, settings",
    [
        (exports.export_weekly_counts, DEFAULT_SETTINGS),
        (exports.export_weekly_position_counts, DEFAULT_SETTINGS),
        (exports.export_weekly_listing, Settings(TRUNCATED_DEGREE_GRID)),
        (exports.export_weekly_listing, Settings(EXACT_POSITIONS)),
    ],
)
def test_weekly_exports_are_sorted_by_position_across_files(
    photons, tmp_path, many_tasks, export, settings
):
    export(photons, str(tmp_path), settings)
    (export_dir,) = tmp_path.rglob(
        "grid_precision=0/bin_width_mev=10000/max_energy_mev=400000"
    )
    assert (
        len(list(export_dir.glob("*/*.csv")))
        > len(list(export_dir.glob("week_no=*")))
        == 7
    )
    for week in WEEKS:
        assert_in_sky_order(export_dir / f"week_no={week}", HEADER)


def test_export_header_matches_bin_settings(photons, tmp_path, many_tasks):
    settings = Settings(bins=EnergyBins(30_000))
    exports.export_counts(photons, str(tmp_path), settings)
    header = ("RA", "DEC", *(f"{30.0 * k}-{30.0 * k + 30} GeV" for k in range(14)))
    assert_in_sky_order(settings.folder(f"{tmp_path}/counts"), header)


def test_numbered_cells_export_has_consecutive_row_numbers(
    photons, tmp_path, many_tasks
):
    settings = Settings(Grid(2))
    exports.export_numbered_cells(photons, str(tmp_path), settings)
    rows = read_csv_rows(
        settings.folder(f"{tmp_path}/numbered_cells"),
        ("row_no", "cell_ra", "cell_dec", "n_photons"),
    )
    assert [int(row[0]) for row in rows] == list(range(len(rows))) and len(rows) > 1000


def test_read_week_scans_only_requested_partition(spark, photons, tmp_path):
    write_by_week(photons, f"{tmp_path}/photons")
    week_df = read_week(spark, f"{tmp_path}/photons", 865)
    assert all("week_no=865" in path for path in week_df.inputFiles())
    assert read_week(spark, f"{tmp_path}/photons", 1).columns == week_df.columns


def test_screening_quarantines_invalid_photons_or_raises_in_strict_mode(
    photons, tmp_path
):
    accepted_df, rejected_df = screen_photons(photons, f"{tmp_path}/lenient")
    assert_same_rows(accepted_df.unionByName(rejected_df.drop("reason")), photons)
    assert {reason for (reason,) in collect_tuples(rejected_df.select("reason"))} == {
        "missing",
        "off_sky",
    }
    assert screen_photons(
        accepted_df, f"{tmp_path}/clean", strict=True
    ).rejected.isEmpty()
    with pytest.raises(SPARK_ERRORS, match="unusable photon"):
        screen_photons(photons, f"{tmp_path}/strict", strict=True)


def test_csv_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, many_tasks
):
    # Synthetic photon records; every 1000th line is malformed.
    lines = [f"{n},1.5,2.5,{'5 MeV' if n % 1000 == 0 else 5}" for n in range(2, 5001)]
    csv_path = tmp_path / "csv" / "week_no=865" / "photons.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("\n".join(["TIME,RA,DEC,ENERGY", *lines]))
    accepted_df, rejected_df = screen_lines(
        read_numbered_lines(spark, f"{tmp_path}/csv"), f"{tmp_path}/loaded"
    )
    assert collect_tuples(
        accepted_df.agg(F.count("*"), F.bool_and(F.col("line_no") == F.col("time_met")))
    ) == [(4994, True)]
    assert sorted(collect_tuples(rejected_df.select("line_no", "reason"))) == [
        (n * 1000, "not_a_number") for n in range(1, 6)
    ]
    assert collect_tuples(read_photon_csv(spark, str(csv_path), week=865).limit(1)) == [
        (865, 2.0, 1.5, 2.5, 5.0)
    ]
    with pytest.raises(SPARK_ERRORS):
        read_photon_csv(spark, str(csv_path), week=865).collect()
