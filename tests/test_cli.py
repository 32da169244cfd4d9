"""End-to-end tests of the maintenance commands, from input files to output tables. All input is synthetic."""

import os

from skytally.cli import main
from skytally.queries import totals_sql
from skytally.sources.photon_csv import read_lines
from tests import awkward_tables, fits_files
from tests.helpers import assert_same_rows, read_csv_rows, run_sql, collect_tuples


def test_loaded_csv_can_be_validated_and_counted(spark, tmp_path, capsys):
    file = tmp_path / "csv" / "week_no=865" / "photons.csv"
    file.parent.mkdir(parents=True)
    file.write_text(
        "TIME,RA,DEC,ENERGY\n1,10.5,5,100\n2,10.5,5,5 MeV\n3,11.5,5,15000\n"
    )
    main(["load-csv", "--csv", f"{tmp_path}/csv", "--output", f"{tmp_path}/loaded"])
    assert "2,10.5,5,5 MeV" in capsys.readouterr().out

    photon_args = ["--photons", f"{tmp_path}/loaded/outcome=accepted"]
    main(["validate", *photon_args, "--output", f"{tmp_path}/screened", "--strict"])
    assert "|865|2|0|0|2|" in capsys.readouterr().out.replace(" ", "")

    main(
        [
            "backfill",
            *photon_args,
            "--state",
            f"{tmp_path}/state",
            "--output",
            f"{tmp_path}/totals",
        ]
    )
    assert sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/totals"))) == [
        (10, 5, 0, 1, 1, 865),
        (12, 5, 1, 1, 1, 865),
    ]

    dir_args = ["--totals", f"{tmp_path}/running", "--output", f"{tmp_path}/exports"]
    main(["add-photons", *photon_args, *dir_args, "--max-energy", "20000"])
    export_path = capsys.readouterr().out.splitlines()[-1]
    rows = read_csv_rows(export_path, ("RA", "DEC", "0.0-10.0 GeV", "10.0-20.0 GeV"))
    assert rows == [["10", "5", "1", "0"], ["12", "5", "0", "1"]]


def test_flat_csv_directory_is_counted_per_week(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "photon_events_data_865.txt").write_text(
        "TIME,RA,DEC,ENERGY\n1,10.5,5,100\nx,9.75,5,15000\r\n2,1,-7,5\n"
    )
    (csv_dir / "photon_events_data_866.txt").write_text("No EVENTS found.\n")
    (csv_dir / "photon_events_data_867.txt").write_text("3,30,0,100\n")
    (csv_dir / "photon_events_data_865.txt.old").write_text("4,40,0,100\n")
    main(
        [
            "count-csv",
            "--csv",
            str(csv_dir),
            "--output",
            f"{tmp_path}/out",
            "--max-energy",
            "20000",
        ]
    )
    exports = {
        path.name: list(map(",".join, read_csv_rows(path)[1:]))
        for path in tmp_path.rglob("week_no=*")
    }
    assert exports == {
        "week_no=865": ["1,-7,1,0", "10,5,1,1"],
        "week_no=867": ["30,0,1,0"],
    }

    single_week_df = read_lines(spark, str(csv_dir), weeks=[867])
    (csv_dir / "photon_events_data_865.txt").unlink()
    assert collect_tuples(single_week_df) == [("3,30,0,100", 867)]


def test_cone_search_results_can_be_added_to_totals(spark, tmp_path, capsys):
    awkward_tables.write_table(
        tmp_path,
        "photons",
        [(865, 1.0, 359.75, 5.0, 100.0), (865, 2.0, 3.0, 5.0, 100.0)],
    )
    main(
        [
            "index-photons",
            "--photons",
            f"{tmp_path}/photons.parquet",
            "--store",
            f"{tmp_path}/store",
        ]
    )
    main(
        [
            "circle",
            "--store",
            f"{tmp_path}/store",
            "--at",
            "0.5",
            "5",
            "1",
            "--output",
            f"{tmp_path}/csv",
        ]
    )
    totals_args = ["--totals", f"{tmp_path}/totals", "--max-energy", "10000"]
    main(
        [
            "add-photons",
            "--csv",
            f"{tmp_path}/csv",
            "--output",
            f"{tmp_path}/out",
            *totals_args,
        ]
    )
    assert read_csv_rows(capsys.readouterr().out.splitlines()[-1])[-1] == [
        "360",
        "5",
        "1",
    ]
    main(["superseded", *totals_args])
    assert not capsys.readouterr().out


def test_redelivered_file_replaces_previous_counts(spark, tmp_path):
    file = tmp_path / "landing" / "photons_w865_v1.fits"
    file.parent.mkdir()
    command = [
        "redeliver",
        "--landing",
        str(file.parent),
        "--state",
        f"{tmp_path}/state",
    ]
    file.write_bytes(
        fits_files.event_file([(1.0, 10.0, 5.0, 100.0), (2.0, 20.0, 5.0, 100.0)])
    )
    os.utime(file, (1000, 1000))
    main(command)
    file.write_bytes(fits_files.event_file([(1.0, 10.0, 5.0, 15_000.0)]))
    main([*command, "--output", f"{tmp_path}/counts"])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/counts")) == [
        (865, 10, 5, 1, 1)
    ]


def test_executes_run_requests_and_reports_rejections(
    spark, awkward_dir, tmp_path, capsys
):
    table_args = [
        "--requests",
        f"{awkward_dir}/run_requests.parquet",
        "--photons",
        f"{awkward_dir}/photons.parquet",
    ]
    main(
        [
            "run-requests",
            *table_args,
            "--state",
            f"{tmp_path}/state",
            "--output",
            f"{tmp_path}/totals",
        ]
    )
    assert "5 requests were refused" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/totals"),
        run_sql(awkward_dir, totals_sql.REPLAY_RUN_REQUESTS),
    )
