"""Queries that replay archived tables through the streaming jobs in micro-batches.

Each returns the job's stored table after the final batch. Results are independent of arrival order, batch size
and restarts. ``skytally follow`` runs the same jobs on a live landing directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.tables import read_table, table_path
from skytally.storage.workspace import new_scratch_path
from skytally.streaming.bursts import BurstStream
from skytally.streaming.counts import (
    AlertStream,
    DailyBandsStream,
    SkyImageStream,
    TotalsStream,
)
from skytally.streaming.distinct import DistinctPhotonStream
from skytally.streaming.job import StreamJob
from skytally.streaming.spectra import SpectrumStream


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all streamed photons to the stored totals, per cell and bin.

    The totals are updated after every batch, so no separate weekly run is needed.
    """
    job = TotalsStream(spark, new_scratch_path(spark, "streamed-totals"))
    job.adopt(read_table(spark, data_dir, "stored_totals"))
    return _replay_table(job, data_dir)


def stream_event_file_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly spectra from streamed event files, deduplicated by file name.

    The earliest delivery of each file is used, even if it arrives out of order. Corrupt files are recorded and do
    not fail the stream.
    """
    return _replay_table(
        SpectrumStream(spark, new_scratch_path(spark, "streamed-spectra")),
        data_dir,
        "event_files",
    )


def stream_daily_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute colour band counts per detection day and ten-degree tile, including late-arriving photons.

    Photons can arrive weeks late and still update their detection day, so daily counts are never finalised.
    """
    return _replay_table(
        DailyBandsStream(spark, new_scratch_path(spark, "daily-bands")), data_dir
    )


def stream_distinct_photons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed photons, regardless of how late the duplicates arrive.

    Files overlap within and across weeks. Photons have no ID, so the four measurement columns form the key.
    """
    return _replay_table(
        DistinctPhotonStream(spark, new_scratch_path(spark, "distinct-photons")),
        data_dir,
    )


def stream_marker_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a marker's count is at least three times its average over the previous seven days.

    An alert also requires at least five photons. Late-arriving photons can trigger, update or retract an alert.
    """
    markers = read_table(spark, data_dir, "sky_markers")
    return _replay_table(
        AlertStream(spark, new_scratch_path(spark, "alerts"), markers), data_dir
    )


def stream_cell_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts: per-cell sessions of three or more photons with gaps of at most ten minutes.

    Bursts are too short to show in daily counts. A late-arriving photon can extend a session or merge two.
    """
    return _replay_table(
        BurstStream(spark, new_scratch_path(spark, "bursts")), data_dir
    )


def stream_sky_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the sky image from all streamed photons.

    The stored pixel table is updated after every batch. Colours match ``sky_image_from_totals``.
    """
    return _replay_table(
        SkyImageStream(spark, new_scratch_path(spark, "streamed-image")), data_dir
    )


def _replay_table(job: StreamJob, data_dir: str, table: str = "photons") -> DataFrame:
    return job.replay(table_path(data_dir, table))
