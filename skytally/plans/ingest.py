"""Ingest delivered event files, deduplicated by file name, and publish their photons as weekly CSV."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.deliveries import (
    decode_selected,
    earliest_per_name,
    with_status,
)
from skytally.operators.ordering import collect_row_count_and_weeks
from skytally.reporting import log_error_counts
from skytally.sources.event_files import DECODED_SCHEMA, LOG_SCHEMA, Deliveries
from skytally.sources.fits import OK
from skytally.sources.photon_csv import write_photon_csv
from skytally.sources.tables import MEASURE_COLUMNS
from skytally.storage.folders import FileSystem, publish_weeks, week_folder
from skytally.storage.store import Store, Table
from skytally.storage.workspace import checkpointed

INGESTED = Table("taken", f"{LOG_SCHEMA}, status string")
DECODED = Table(
    "decoded",
    f"{DECODED_SCHEMA}, batch_no int",
    partition_by=("week_no", "batch_no"),
    rebalance=False,
)

# (week_no, batch_no), where batch_no identifies the run that ingested some of the week's files.
Batch = tuple[int, int]


class EventArchive:
    """Archive of ingested events, stored under ``folder``.

    Each run that finds new file names appends one batch. Its photons are published to
    ``<folder>/photon_csv/week_no=<week>/batch_no=<batch>``, so late-arriving files extend a week without
    rewriting its existing partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = Store(spark, folder)
        self.id: str = self.store.notes.get("archive_id", uuid.uuid4().hex)
        self.csv_folder = f"{folder}/photon_csv"

    @property
    def batches(self) -> set[Batch]:
        """The ingested (week, batch) partitions."""
        return self.store.partitions(DECODED)

    def take_in(
        self, deliveries: Deliveries, weeks: Collection[int] | None = None
    ) -> None:
        """Ingest the earliest delivery of each new file name. A corrupt delivery still marks its name as ingested.

        Files with no week in their name are reported regardless of the ``weeks`` filter.
        """
        new_files = earliest_per_name(deliveries.log).join(
            self.store.read(INGESTED), "file_name", "left_anti"
        )
        if weeks is not None:
            new_files = new_files.filter(
                F.col("week_no").isin(list(weeks)) | F.isnull("week_no")
            )
        new_files = checkpointed(new_files)
        n_new_files, affected_weeks = collect_row_count_and_weeks(new_files)
        if n_new_files:
            decoded = decode_selected(
                deliveries.contents_of(affected_weeks), new_files, n_new_files
            )
            if deliveries.is_scattered:
                decoded = decoded.hint("rebalance", "week_no")
            with self.store.commit(archive_id=self.id):
                stored = self.store.append(
                    DECODED,
                    decoded.withColumn("batch_no", F.lit(self.store.version + 1)),
                )
                ingested = self.store.append(INGESTED, with_status(new_files, stored))
            log_error_counts(
                ingested.filter(F.col("status") != OK), "status", "skipped event files"
            )
        self._publish_csv()

    def events(self, batches: Collection[Batch] | None = None) -> DataFrame:
        """Return the raw decoded events, optionally limited to the given (week, batch) partitions."""
        decoded = self.store.read(DECODED, batches)
        return decoded.filter(F.isnotnull("row_no")).select(
            "delivery_id", "row_no", "week_no", *MEASURE_COLUMNS
        )

    def skipped(self) -> DataFrame:
        """Return the deliveries that were skipped with an error ``status``."""
        return self.store.read(INGESTED).filter(F.col("status") != OK)

    def _publish_csv(self) -> None:
        """Publish committed batches that have no CSV output yet, including those left by an interrupted run."""
        fs = FileSystem(self.store.spark, self.csv_folder)
        unpublished = [
            key
            for key in self.batches
            if not fs.exists(f"{self.csv_folder}/{_batch_folder(*key)}")
        ]
        for batch in {batch for _, batch in unpublished}:
            self._publish_batch(
                batch, self.events([key for key in unpublished if key[1] == batch])
            )

    def _publish_batch(self, batch: int, events: DataFrame) -> None:
        publish_weeks(
            self.store.spark,
            self.csv_folder,
            lambda path: write_photon_csv(events, path),
            lambda week: _batch_folder(week, batch),
        )


def _batch_folder(week: int, batch: int) -> str:
    return f"{week_folder(week)}/batch_no={batch}"
