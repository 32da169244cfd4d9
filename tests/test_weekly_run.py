"""End-to-end tests of the weekly run and image rendering job on synthetic events, using the CLI where possible."""

from pathlib import Path

import numpy as np
import pytest

from skytally import EnergyBins, Grid, Settings
from skytally.cli import main
from skytally.plans.ingest import EventArchive
from skytally.plans.running_totals import RunningTotals
from skytally.plans.weekly_run import run_weeks
from skytally.sources.event_files import Deliveries
from tests import fits_files
from tests.helpers import read_csv_rows, get_file_mtimes, read_png, collect_tuples

SETTINGS = Settings(bins=EnergyBins(1000, 3000))
OPTIONS = ["--bin-width", "1000", "--max-energy", "3000"]
HEADER = ("RA", "DEC", "0.0-1.0 GeV", "1.0-2.0 GeV", "2.0-3.0 GeV")
WEEK_865 = [
    (1.0, 10.75, 5.25, 215.25),
    (2.0, 10.5, 5.25, 100.0),
    (3.0, 20.0, -3.0, 2500.0),
    (4.0, 30.0, 0.0, 9000.0),
]
WEEK_866 = [(5.0, 10.25, 5.0, 1500.0)]


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "photons_w865_v1.fits").write_bytes(fits_files.event_file(WEEK_865))
    (landing_dir / "photons_w866_v1.fits").write_bytes(fits_files.event_file(WEEK_866))
    (landing_dir / "broken_w865_v1.fits").write_bytes(b"<html>503</html>")
    return landing_dir


def run(spark, landing_dir, weeks=None, settings=SETTINGS, **kwargs):
    deliveries = Deliveries.from_folder(spark, str(landing_dir))
    root = landing_dir.parent
    return run_weeks(
        deliveries, f"{root}/out", f"{root}/totals", weeks, settings, **kwargs
    )


def weekly(landing_dir, export, week, revision=1, header=HEADER):
    export_dir = f"{SETTINGS.folder(f'{landing_dir.parent}/out/{export}')}/week_no={week}/revision={revision}"
    return [",".join(row) for row in read_csv_rows(export_dir, header)]


def read_paged_export(
    landing_dir, week, revision=1, export="energy_listings", page_size=1_000_000
):
    return weekly(
        landing_dir,
        f"{export}/page_size={page_size}",
        week,
        revision,
        (*HEADER, "PAGE"),
    )


def test_end_to_end_from_landing_files_to_image(spark, landing, tmp_path, capsys):
    (tmp_path / "old.csv").write_text("10.0,5.0,300.0,0.0,0.0\n")
    totals_args = ["--totals", f"{tmp_path}/totals", *OPTIONS]
    main(["adopt-totals", "--csv", f"{tmp_path}/old.csv", *totals_args])
    main(
        [
            "weekly-run",
            "--landing",
            str(landing),
            "--output",
            f"{tmp_path}/out",
            "--average",
            *totals_args,
        ]
    )
    *report_lines, export_path = capsys.readouterr().out.splitlines()
    assert "broken_w865_v1.fits" in "".join(report_lines)
    assert read_paged_export(landing, 865) == [
        "20,-3,,,2500.0,0",
        "30,0,,,,0",
        "10,5,100.0;215.25,,,0",
    ]
    assert weekly(landing, "weekly_counts", 865) == [
        "20,-3,0,0,1",
        "30,0,0,0,0",
        "10,5,1,0,0",
        "11,5,1,0,0",
    ]
    averages = weekly(
        landing,
        "average_energy",
        865,
        header=("cell_ra", "cell_dec", "n_photons", "average_energy"),
    )
    assert averages == ["20,-3,1,2500.0", "30,0,1,9000.0", "10,5,2,157.625"]
    cumulative = [",".join(row) for row in read_csv_rows(export_path, HEADER)]
    assert cumulative == ["20,-3,0,0,1", "30,0,0,0,0", "10,5,301,1,0", "11,5,1,0,0"]

    render_args = ["--magnify", "100", "--mark", "128", "-45", "9"]
    main(
        [
            "picture",
            "--export",
            export_path,
            "--output",
            f"{tmp_path}/picture",
            *render_args,
            *OPTIONS,
        ]
    )
    image = read_png(Path(capsys.readouterr().out.strip(), "tile_0_0.png").read_bytes())
    assert image.shape == (360, 180, 4) and np.all(image[..., 3] == 255)
    assert image[12:16, 98, :3].tolist() == [
        [255, 100, 0],
        [100, 0, 0],
        [100, 0, 0],
        [0, 0, 0],
    ]
    assert image[[131, 140, 141], 48, :3].tolist() == [
        [0, 0, 0],
        [255, 255, 255],
        [0, 0, 0],
    ]
    assert (image == 255).all(axis=2).sum() == 52


def test_rerun_is_idempotent_and_late_file_is_counted_once(spark, landing):
    first_result = run(spark, landing, [865])
    mtimes_before = get_file_mtimes(landing.parent)
    assert (
        run(spark, landing, [865]).cumulative_export == first_result.cumulative_export
    )
    assert get_file_mtimes(landing.parent) == mtimes_before

    (landing / "late_w865_v1.fits").write_bytes(
        fits_files.event_file([(6.0, 20.0, -3.0, 2999.0)])
    )
    totals_df = run(spark, landing).totals
    assert sorted(collect_tuples(totals_df)) == [
        (10, 5, 1, 1, 0),
        (11, 5, 1, 0, 0),
        (20, -3, 0, 0, 2),
        (30, 0, 0, 0, 0),
    ]
    assert read_paged_export(landing, 865, revision=2)[0] == "20,-3,,,2500.0;2999.0,0"
    assert mtimes_before.items() <= get_file_mtimes(landing.parent).items()


def test_rerun_recovers_from_failed_totals_merge(spark, landing, monkeypatch):
    def fail_merge(*_, **__):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RunningTotals, "merge", fail_merge)
        run(spark, landing, listing=False)
    totals_df = run(spark, landing, listing=False).totals
    assert sorted(collect_tuples(totals_df)) == [
        (10, 5, 1, 1, 0),
        (11, 5, 1, 0, 0),
        (20, -3, 0, 0, 1),
        (30, 0, 0, 0, 0),
    ]
    assert not (landing.parent / "out" / "energy_listings").exists()


def test_overwrite_replaces_only_totals_with_matching_settings(spark, landing):
    fine_grid_settings = Settings(Grid(1), SETTINGS.bins)
    run(spark, landing, [865], fine_grid_settings, listing=False)
    run(spark, landing, [865], listing=False)
    assert collect_tuples(
        run(spark, landing, [866], overwrite=True, listing=False).totals
    ) == [(10, 5, 0, 1, 0)]
    export_path = run(
        spark, landing, settings=fine_grid_settings, listing=False
    ).cumulative_export
    positions = [row[:2] for row in read_csv_rows(export_path, HEADER)]
    assert positions == [
        ["20.0", "-3.0"],
        ["30.0", "0.0"],
        ["10.2", "5.0"],
        ["10.5", "5.2"],
        ["10.8", "5.2"],
    ]


def test_listing_layout_depends_only_on_page_size(spark, landing):
    run(spark, landing, [865], listing_page_size=1)
    assert read_paged_export(landing, 865, page_size=1) == [
        "20,-3,,,2500.0,0",
        "30,0,,,,0",
        "10,5,100.0,,,0",
        "10,5,215.25,,,1",
    ]
    run(spark, landing, [865], listing_page_size=None)
    unpaged_rows = weekly(landing, "energy_listings/page_size=none", 865)
    assert unpaged_rows == ["20,-3,,,2500.0", "30,0,,,", "10,5,100.0;215.25,,"]


def test_exports_by_position_have_one_row_per_position(spark, landing):
    (landing / "more_w866_v1.fits").write_bytes(
        fits_files.event_file([(6.0, 9.75, 5.0, 100.0)] * 2)
    )
    assert collect_tuples(run(spark, landing, [866], by_position=True).totals) == [
        (10, 5, 2, 1, 0)
    ]
    assert read_paged_export(landing, 866, export="position_listings") == [
        "9.75,5.0,100.0;100.0,,,0",
        "10.25,5.0,,1500.0,,0",
    ]
    assert weekly(landing, "position_counts", 866) == ["10,5,2,0,0", "10,5,0,1,0"]


def test_week_is_not_double_counted_when_output_dir_changes(spark, landing, tmp_path):
    deliveries = Deliveries.from_folder(spark, str(landing))
    run_weeks(
        deliveries,
        f"{tmp_path}/elsewhere",
        f"{tmp_path}/totals",
        [866],
        SETTINGS,
        listing=False,
    )
    run(spark, landing, [865], listing=False)
    assert (10, 5, 1, 1, 0) in collect_tuples(run(spark, landing, listing=False).totals)


def test_late_file_updates_totals_when_output_dir_changes(spark, landing, tmp_path):
    run(spark, landing, [866], listing=False)
    (landing / "late_w866_v1.fits").write_bytes(fits_files.event_file(WEEK_866))
    deliveries = Deliveries.from_folder(spark, str(landing))
    result = run_weeks(
        deliveries,
        f"{tmp_path}/elsewhere",
        f"{tmp_path}/totals",
        [866],
        SETTINGS,
        listing=False,
    )
    assert collect_tuples(result.totals) == [(10, 5, 0, 2, 0)]
    assert read_csv_rows(result.cumulative_export, HEADER) == [
        ["10", "5", "0", "2", "0"]
    ]


def test_reports_misnamed_and_empty_files_and_scans_events_twice(
    spark, landing, monkeypatch
):
    (landing / "index.fits").write_bytes(b"<html>index</html>")
    (landing / "empty_w866_v1.fits").touch()
    (landing / "notes.txt").touch()
    EventArchive(spark, f"{landing.parent}/out/events").take_in(
        Deliveries.from_folder(spark, str(landing)), [866]
    )

    n_rows_read = spark.sparkContext.accumulator(0)
    original_events = EventArchive.events

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        EventArchive,
        "events",
        lambda *args: (df := original_events(*args)).mapInArrow(count_rows, df.schema),
    )
    result = run(spark, landing, [866])
    skipped = dict(collect_tuples(result.skipped_files.select("file_name", "status")))
    assert skipped == {"index.fits": "misnamed", "empty_w866_v1.fits": "unreadable"}
    assert collect_tuples(result.totals) == [
        (10, 5, 0, 1, 0)
    ] and n_rows_read.value == 2 * len(WEEK_866)


def test_equal_bands_split_bins_evenly_and_use_per_channel_radius(
    spark, tmp_path, capsys
):
    (tmp_path / "export.csv").write_text("a header\n10,5" + ",1" * 40)
    path_args = [
        "--export",
        f"{tmp_path}/export.csv",
        "--output",
        f"{tmp_path}/pictures",
    ]
    for n_bins, n in ((9, 3), (30, 10)):
        main(
            [
                "picture",
                *path_args,
                "--bins",
                str(n_bins),
                "--equal-bands",
                "--radius",
                "1",
                "2",
                "3",
            ]
        )
        image = read_png(
            Path(capsys.readouterr().out.strip(), "tile_0_0.png").read_bytes()
        )
        assert image[13:17, 98, :3].tolist() == [
            [n, n, n],
            [0, n, n],
            [0, 0, n],
            [0, 0, 0],
        ]
        assert np.count_nonzero(image[..., :3], axis=(0, 1)).tolist() == [4, 16, 36]


def test_missing_input_paths_raise_without_writing_output(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        main(
            [
                "adopt-totals",
                "--csv",
                f"{tmp_path}/mistyped.csv",
                "--totals",
                f"{tmp_path}/totals",
            ]
        )
    with pytest.raises(FileNotFoundError):
        main(
            [
                "picture",
                "--export",
                f"{tmp_path}/mistyped",
                "--output",
                f"{tmp_path}/picture",
            ]
        )
    assert not list(tmp_path.iterdir())


def test_cli_runs_registered_query(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "band_maxima",
            "--tables",
            awkward_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
