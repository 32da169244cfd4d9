"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skytally import Grid
from skytally.cli import main
from skytally.queries import counts_sql, streams_sql
from skytally.sources.photon_store import write_by_week
from skytally.sources.tables import read_table
from skytally.streaming.bursts import BurstStream
from skytally.streaming.counts import (
    AlertStream,
    DailyBandsStream,
    SkyImageStream,
    TotalsStream,
)
from skytally.streaming.distinct import DistinctPhotonStream
from skytally.streaming.job import BatchLimit
from skytally.streaming.spectra import SpectrumStream
from tests import awkward_tables, fits_files
from tests.helpers import assert_same_rows, run_sql, collect_tuples

DAY = 86_400.0


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def write_landing_file(landing_dir, table):
    pq.write_table(
        table, landing_dir / f"part-{len(list(landing_dir.iterdir()))}.parquet"
    )


def write_landing_photons(landing_dir, event_times):
    """Write a landing file with one synthetic photon per event time, in the middle of the large marker."""
    write_landing_file(
        landing_dir,
        awkward_tables.to_arrow_table(
            "photons", [(860, time, 131.0, -45.0, 500.0) for time in event_times]
        ),
    )


def with_crash_after_commit(job):
    """Patch the job to fail after committing a batch to its store, but before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("made-up crash")

    job.process = process_and_crash
    return job


@pytest.mark.parametrize(
    "job_class, sql",
    [
        (TotalsStream, counts_sql.COUNTS_BY_BIN),
        (DailyBandsStream, streams_sql.STREAM_DAILY_BAND_COUNTS),
        (DistinctPhotonStream, streams_sql.STREAM_DISTINCT_PHOTONS),
        (BurstStream, streams_sql.STREAM_CELL_BURSTS),
        (SkyImageStream, streams_sql.STREAM_SKY_IMAGE),
    ],
    ids=["totals", "daily bands", "distinct", "bursts", "image"],
)
def test_result_is_unaffected_by_out_of_order_data_and_batch_replay(
    spark, awkward_dir, landing, tmp_path, job_class, sql
):
    photons = pq.read_table(f"{awkward_dir}/photons.parquet")
    state_dir = f"{tmp_path}/state"
    write_landing_file(landing, photons[1500:])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        with_crash_after_commit(job_class(spark, state_dir)).catch_up(str(landing))
    write_landing_file(landing, photons[:1500])
    restarted_job = job_class(spark, state_dir)
    restarted_job.catch_up(str(landing))
    assert restarted_job.store.version == 2
    assert_same_rows(restarted_job.result(), run_sql(awkward_dir, sql))


def test_replays_multi_file_archive_with_restarts(spark, awkward_dir, tmp_path):
    write_by_week(read_table(spark, awkward_dir, "photons"), f"{tmp_path}/archive")
    job = DistinctPhotonStream(spark, f"{tmp_path}/state")
    assert_same_rows(
        job.replay(f"{tmp_path}/archive"),
        run_sql(awkward_dir, streams_sql.STREAM_DISTINCT_PHOTONS),
    )
    assert job.store.version == 3


def test_replays_single_file_with_restarts_and_expires_old_versions(
    spark, landing, tmp_path, monkeypatch
):
    write_landing_photons(landing, [1.0] * 7)
    job = TotalsStream(spark, f"{tmp_path}/state")
    start_versions = []
    original_start = job.start
    monkeypatch.setattr(
        job,
        "start",
        lambda *args, **kwargs: start_versions.append(job.store.version)
        or original_start(*args, **kwargs),
    )
    assert collect_tuples(job.replay(f"{landing}/part-0.parquet")) == [(131, -45, 0, 7)]
    assert start_versions == [0, 1, 2]
    assert sorted(path.name[:16] for path in tmp_path.rglob("version=*")) == [
        "version=00000002",
        "version=00000003",
    ]


def test_micro_batches_respect_byte_limit(spark, landing, tmp_path):
    for _ in range(4):
        write_landing_photons(landing, [1.0])
    job = TotalsStream(spark, f"{tmp_path}/state")
    job.catch_up(
        str(landing), BatchLimit(bytes=2 * (landing / "part-0.parquet").stat().st_size)
    )
    assert (job.store.version, collect_tuples(job.result())) == (2, [(131, -45, 0, 4)])


def test_rejects_state_with_mismatched_settings(spark, landing, tmp_path):
    write_landing_photons(landing, [1.0])
    BurstStream(spark, f"{tmp_path}/state").catch_up(str(landing))
    with pytest.raises(ValueError, match="other settings"):
        BurstStream(spark, f"{tmp_path}/state", grid=Grid(1))
    with pytest.raises(SystemExit):
        main(
            [
                "follow",
                "distinct",
                "--landing",
                str(landing),
                "--state",
                f"{tmp_path}/other",
                "--precision",
                "1",
            ]
        )


def test_distinct_stream_writes_one_file_per_day(spark, landing, tmp_path, many_tasks):
    write_landing_photons(landing, [100.0 * i for i in range(2000)])
    job = DistinctPhotonStream(spark, f"{tmp_path}/state")
    job.catch_up(str(landing))
    assert len(job.result().inputFiles()) == 3


def test_late_photons_retract_alert(spark, awkward_dir, landing, tmp_path):
    markers_df = read_table(spark, awkward_dir, "sky_markers").filter("radius_deg = 9")
    job = AlertStream(spark, f"{tmp_path}/state", markers_df)
    write_landing_photons(landing, [100 * DAY] + [107 * DAY] * 6)
    job.catch_up(str(landing))
    assert collect_tuples(job.result()) == [(-4, 107, 6, 1)]
    write_landing_photons(landing, [103 * DAY] * 14)
    job.catch_up(str(landing))
    assert collect_tuples(job.result()) == []


def test_late_photon_merges_adjacent_bursts(spark, landing, tmp_path):
    job = BurstStream(spark, f"{tmp_path}/state")
    write_landing_photons(landing, [5000.0, 5001.0, 5002.9, 6202.0, 6203.0, 6204.0])
    job.catch_up(str(landing))
    assert sorted(collect_tuples(job.result())) == [
        (131, -45, 5000, 5002, 3, 500.0),
        (131, -45, 6202, 6204, 3, 500.0),
    ]
    write_landing_photons(landing, [5602.5])
    job.catch_up(str(landing))
    assert collect_tuples(job.result()) == [(131, -45, 5000, 6204, 7, 500.0)]


def test_earlier_corrupt_delivery_supersedes_later_one_with_same_name(
    spark, landing, tmp_path
):
    # A synthetic event file lands first, followed by a fake error page with an earlier received timestamp.
    valid_delivery = (
        1,
        860,
        "a.fits",
        awkward_tables.timestamp_at(2),
        fits_files.event_file([(1.0, 2.0, 3.0, 15_000.0)]),
    )
    corrupt_delivery = (
        2,
        860,
        "a.fits",
        awkward_tables.timestamp_at(1),
        b"<html>503</html>",
    )
    job = SpectrumStream(spark, f"{tmp_path}/state")
    write_landing_file(
        landing, awkward_tables.to_arrow_table("event_files", [valid_delivery])
    )
    job.catch_up(str(landing))
    assert collect_tuples(job.result()) == [(860, 1, 1, 1)]
    write_landing_file(
        landing, awkward_tables.to_arrow_table("event_files", [corrupt_delivery])
    )
    job.catch_up(str(landing))
    assert collect_tuples(job.result()) == []
    assert collect_tuples(job.skipped().select("delivery_id", "status")) == [
        (2, "unreadable")
    ]


def test_deduplicates_with_broadcast_joins_disabled(
    spark, landing, tmp_path, no_broadcasts
):
    write_landing_photons(landing, [1.0, 1.0, 2.0])
    write_landing_photons(landing, [2.0, 3.0])
    path_args = [
        "--landing",
        str(landing),
        "--state",
        f"{tmp_path}/state",
        "--output",
        f"{tmp_path}/copy",
    ]
    main(["follow", "distinct", *path_args, "--max-files", "1", "--once"])
    assert sorted(
        collect_tuples(spark.read.parquet(f"{tmp_path}/copy").select("time_met"))
    ) == [(1.0,), (2.0,), (3.0,)]


def test_compaction_preserves_photons_and_deduplication(spark, landing, tmp_path):
    for event_times in ([1.0, 700_000.0], [1.0, 2.0], [3.0], [2.0, 700_000.0]):
        write_landing_photons(landing, event_times)
    job = DistinctPhotonStream(spark, f"{tmp_path}/state")
    job.batches_per_compaction = 1
    job.catch_up(str(landing), BatchLimit(files=1))
    assert sorted(collect_tuples(job.result().select("time_met"))) == [
        (1.0,),
        (2.0,),
        (3.0,),
        (700_000.0,),
    ]
    assert len(job.store.paths(job.PHOTONS)) == 2


def test_spectrum_stream_ingests_fits_files_incrementally(spark, landing, tmp_path):
    # Synthetic event files, including one that is truncated and one with no week number in its name.
    fits_bytes = fits_files.event_file([(1.0, 2.0, 3.0, 15_000.0)] * 2)
    command = [
        "follow",
        "spectra",
        "--landing",
        str(landing),
        "--state",
        f"{tmp_path}/state",
        "--once",
    ]
    (landing / "first_w865_v1.fits").write_bytes(fits_bytes)
    (landing / "cut_w865_v1.fits").write_bytes(fits_bytes[:3000])
    (landing / "index.fits").write_bytes(fits_bytes)
    main(command)
    with pytest.raises(ValueError, match="other settings"):
        main([*command, "--bin-width", "1000"])
    (landing / "second_w865_v1.fits").write_bytes(fits_bytes)
    main([*command, "--output", f"{tmp_path}/copy"])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/copy")) == [(865, 1, 4, 2)]
    skipped_df = (
        SpectrumStream(spark, f"{tmp_path}/state")
        .skipped()
        .select("file_name", "status")
    )
    assert dict(collect_tuples(skipped_df)) == {
        "cut_w865_v1.fits": "unreadable",
        "index.fits": "misnamed",
    }


def test_rejects_store_written_by_another_stream(spark, landing, tmp_path):
    job = TotalsStream(spark, f"{tmp_path}/state")
    with job.store.commit(stream_id="a stream whose checkpoint is gone", batch_id=3):
        pass
    write_landing_photons(landing, [1.0])
    with pytest.raises(StreamingQueryException, match="was lost"):
        job.catch_up(str(landing))
