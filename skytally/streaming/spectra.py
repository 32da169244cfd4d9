"""Weekly energy spectra, computed incrementally from incoming binary event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skytally.functions.energy import DEFAULT_BINS, EnergyBins
from skytally.functions.quality import is_on_sky
from skytally.operators.counts import sum_by_key
from skytally.operators.deliveries import earliest_per_name, get_delivery_changes
from skytally.reporting import log_error_counts
from skytally.sources.event_files import (
    LOG_SCHEMA,
    Deliveries,
    decode,
    stream_downloads,
)
from skytally.sources.fits import OK
from skytally.sources.tables import SCHEMAS
from skytally.storage.store import Table
from skytally.streaming.job import StreamJob


class SpectrumStream(StreamJob):
    """Maintain photon and file counts per week and bin, using the earliest delivery of each file name.

    A small spectrum is also stored for each delivery, so that it can be retracted from the weekly totals
    if an earlier delivery of the same file name arrives out of order.
    """

    input_schema = SCHEMAS["event_files"]

    FILES = Table(
        "files",
        f"{LOG_SCHEMA}, status string, spectrum array<struct<bin_no: int, n_photons: bigint>>",
    )
    SPECTRA = Table(
        "spectra", "week_no int, bin_no int, n_photons bigint, n_files bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, bins: EnergyBins = DEFAULT_BINS
    ) -> None:
        super().__init__(spark, folder, bins=bins)
        self.bins = bins

    def update(self, batch: DataFrame) -> None:
        deliveries = Deliveries.from_table(batch)
        stored_files = self.store.read(self.FILES)
        new_files = self.store.append(
            self.FILES,
            deliveries.log.join(self._spectra(deliveries.contents), "delivery_id"),
        )
        log_error_counts(
            new_files.filter(F.col("status") != OK), "status", "skipped event files"
        )
        changes = get_delivery_changes(
            stored_files, new_files, earliest_per_name
        ).select("week_no", "sign", F.inline("spectrum"))
        deltas = changes.selectExpr(
            "week_no", "bin_no", "sign * n_photons AS n_photons", "sign AS n_files"
        )
        updated = sum_by_key(deltas, self.result(), keys=["week_no", "bin_no"])
        self.store.replace(self.SPECTRA, updated.filter(F.col("n_files") > 0))
        self.store.compact(self.FILES, self.batches_per_compaction)

    def result(self) -> DataFrame:
        return self.store.read(self.SPECTRA)

    def skipped(self) -> DataFrame:
        """Return the deliveries that failed to decode, with the reason in ``status``."""
        return (
            self.store.read(self.FILES).filter(F.col("status") != OK).drop("spectrum")
        )

    def _spectra(self, contents: DataFrame) -> DataFrame:
        bin_no = F.when(is_on_sky(), self.bins.number()).alias("bin_no")
        counts = (
            decode(contents)
            .groupBy("delivery_id", "status", bin_no)
            .agg(F.count("*").alias("n_photons"))
        )
        spectrum = F.sort_array(
            F.collect_list(
                F.when(F.isnotnull("bin_no"), F.struct("bin_no", "n_photons"))
            )
        )
        return counts.groupBy("delivery_id").agg(
            F.max("status").alias("status"), spectrum.alias("spectrum")
        )


class DownloadSpectrumStream(SpectrumStream):
    """A ``SpectrumStream`` that reads raw FITS files from the landing folder."""

    def arrivals(self, reader: DataStreamReader, landing: str) -> DataFrame:
        return stream_downloads(reader, landing)
