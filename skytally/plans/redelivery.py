"""Incrementally maintain weekly counts from the latest valid delivery of each file name.

Counts are also stored per file, so a redelivery subtracts the old file's counts and adds the new ones. No
other file is decoded again, and partitions of unchanged weeks are not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS
from skytally.functions.quality import is_on_sky
from skytally.operators.counts import sum_by_key
from skytally.operators.deliveries import (
    decode_selected,
    latest_per_name,
    get_delivery_changes,
    with_status,
)
from skytally.operators.joins import join_lookup
from skytally.operators.ordering import (
    collect_distinct_periods,
    collect_row_count_and_weeks,
)
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.sources.event_files import LOG_SCHEMA, Deliveries
from skytally.sources.fits import OK
from skytally.storage.store import Store, Table
from skytally.storage.workspace import checkpointed

COUNTS = Table(
    "counts",
    "week_no int, cell_ra int, cell_dec int, bin_no int, n_photons bigint",
    ("week_no",),
)
FILE_COUNTS = Table(
    "file_counts", f"delivery_id bigint, status string, {COUNTS.schema}", ("week_no",)
)
SEEN = Table("seen", f"{LOG_SCHEMA}, status string")

_COUNT_KEY = ("week_no", *CELL_COLUMNS, "bin_no")


class CurrentCounts:
    """Current counts for one combination of settings, stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.settings = settings
        self.store = Store(spark, settings.folder(root))

    def read(self) -> DataFrame:
        """Return the current counts per week, cell and bin."""
        return self.store.read(COUNTS)

    def apply(self, deliveries: Deliveries) -> list[int]:
        """Apply unprocessed deliveries, which may arrive out of order, and return the weeks that changed."""
        seen = self.store.read(SEEN)
        unseen = checkpointed(deliveries.log.join(seen, "delivery_id", "left_anti"))
        n_unseen, file_weeks = collect_row_count_and_weeks(unseen)
        if n_unseen == 0:
            return []
        with self.store.commit():
            file_counts = self._count_each_file(
                decode_selected(deliveries.contents_of(file_weeks), unseen, n_unseen)
            )
            added = self.store.append(
                SEEN, with_status(unseen, self.store.append(FILE_COUNTS, file_counts))
            )
            is_valid = F.col("status") == OK
            changes = checkpointed(
                get_delivery_changes(
                    seen.filter(is_valid), added.filter(is_valid), latest_per_name
                )
            )
            changed_weeks = collect_distinct_periods(changes)
            # Each new delivery supersedes at most one existing delivery.
            signs = changes.select("delivery_id", "sign")
            max_sign_rows = 2 * n_unseen
            affected = join_lookup(
                self.store.read(FILE_COUNTS, changed_weeks),
                signs,
                "delivery_id",
                max_sign_rows,
            )
            deltas = affected.filter(F.isnull("status")).selectExpr(
                *_COUNT_KEY, "sign * n_photons AS n_photons"
            )
            updated = sum_by_key(
                self.store.read(COUNTS, changed_weeks), deltas, keys=_COUNT_KEY
            )
            self.store.replace(
                COUNTS, updated.filter(F.col("n_photons") > 0), changed_weeks
            )
        return changed_weeks

    def _count_each_file(self, decoded: DataFrame) -> DataFrame:
        """Compute long-format counts per delivery. Status rows are retained so each file is read only once."""
        grid = self.settings.grid
        bins = self.settings.bins
        filtered = decoded.filter(F.isnotnull("status") | (is_on_sky() & bins.covers()))
        binned = filtered.withColumns({**grid.cell(), "bin_no": bins.number()})
        return binned.groupBy("delivery_id", "status", *_COUNT_KEY).agg(
            F.count("*").alias("n_photons")
        )
