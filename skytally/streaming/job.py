"""Base class for streaming jobs that apply each micro-batch to a store exactly once.

Photons may arrive arbitrarily late, so no watermark could safely evict state from Spark's state store.
Jobs keep their state in stored tables instead, where a batch reads and rewrites only the data it affects.
The batch ID is committed atomically with the tables, which makes batch replays idempotent.
A running job expires the versions it has superseded, retaining the most recent one for in-flight readers.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from itertools import product
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from skytally.operators.ordering import count_rows_per_period
from skytally.sources.tables import PARQUET_READ_OPTIONS, SCHEMAS, read_parquet
from skytally.storage.store import Store
from skytally.storage.workspace import new_scratch_path


class BatchLimit(NamedTuple):
    """Micro-batch size limit: ``files`` if set, otherwise ``bytes``. A batch always includes at least one file."""

    bytes: int = 64 * 2**30
    files: int | None = None

    def options(self) -> dict[str, int]:
        return (
            {"maxFilesPerTrigger": self.files}
            if self.files
            else {"maxBytesPerTrigger": self.bytes}
        )


DEFAULT_LIMIT = BatchLimit()


class StreamJob(ABC):
    """A job that streams Parquet files from a landing folder and keeps its tables and checkpoint under ``folder``.

    ``terms`` are any other settings that the stored data depends on. A store created with different ones is rejected.
    """

    input_schema = SCHEMAS["photons"]

    # Compaction interval for tables that every batch appends to, which keeps file listing and reads fast.
    batches_per_compaction = 64

    def __init__(self, spark: SparkSession, folder: str, **terms: object) -> None:
        self.store = Store(spark, folder)
        self.terms = {name: repr(value) for name, value in terms.items()}
        self._reload()

    @abstractmethod
    def update(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the store."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last batch."""

    def arrivals(self, reader: DataStreamReader, landing: str) -> DataFrame:
        """Return the source stream, with schema ``input_schema``."""
        return (
            reader.schema(self.input_schema)
            .options(**PARQUET_READ_OPTIONS)
            .parquet(landing)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply and commit a batch, skipping it if it was already committed."""
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if self.store.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"the stream checkpoint of {self.store.root} was lost, so input would count twice"
            )
        if batch_id > self.store.notes.get("batch_id", -1):
            with self.store.commit(
                stream_id=stream_id, batch_id=batch_id, terms=self.terms
            ):
                self.update(batch)
            self.store.expire()

    def start(
        self, landing: str, limit: BatchLimit = DEFAULT_LIMIT, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume streaming from ``landing``. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        self._reload()
        source_df = self.arrivals(
            self.store.spark.readStream.options(**limit.options()), landing
        )
        writer = source_df.writeStream.foreachBatch(self.process)
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.store.root}/stream"
        )

    def catch_up(self, landing: str, limit: BatchLimit = DEFAULT_LIMIT) -> None:
        """Process the files that arrived since the last run, then stop. Can also backfill from an archive in place."""
        self.start(landing, limit, availableNow=True).awaitTermination()

    def replay(
        self, archive_path: str, n_chunks: int = 3, limit: BatchLimit = DEFAULT_LIMIT
    ) -> DataFrame:
        """Replay an archived Parquet table through the stream and return the result.

        Regardless of the archive's file layout, its rows are copied unchanged to the shared folder in ``n_chunks``
        chunks of roughly equal size, in week order. The job resumes after each chunk, processes it and stops.
        """
        df = read_parquet(self.store.spark, archive_path, self.input_schema)
        landing = new_scratch_path(self.store.spark, "landing")
        rows_per_week = count_rows_per_period(df)
        # Assign each week's rows round-robin to n_chunks buckets, so that even a single week can be split.
        bucket_id = (
            F.col("week_no").cast("long") * n_chunks
            + F.col("_metadata.row_index") % n_chunks
        )
        buckets_by_chunk = defaultdict(list)
        scaled_offset = 0
        n_rows = sum(rows_per_week.values())
        for week, bucket_index in product(sorted(rows_per_week), range(n_chunks)):
            buckets_by_chunk[scaled_offset // n_rows].append(
                week * n_chunks + bucket_index
            )
            scaled_offset += rows_per_week[week]
        for buckets in buckets_by_chunk.values():
            week_range_df = df.filter(
                F.col("week_no").between(
                    buckets[0] // n_chunks, buckets[-1] // n_chunks
                )
            )
            week_range_df.filter(
                bucket_id.between(buckets[0], buckets[-1])
            ).write.parquet(landing, mode="append")
            self.catch_up(landing, limit)
        return self.result()

    def _reload(self) -> None:
        self.store.reload()
        if (stored := self.store.notes.get("terms", self.terms)) != self.terms:
            raise ValueError(
                f"{self.store.root} holds a stream with other settings: {stored}, not {self.terms}"
            )
