"""Process a log of weekly run requests, with totals partitioned by combination of settings.

Requests are processed as a batch. Only those since a partition's last overwrite apply, and their order is irrelevant,
so the log is aggregated to a request count per partition and week, and one scan of the photons fills all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS, MAX_PRECISION, round_exactly
from skytally.functions.quality import is_valid_photon
from skytally.operators.joins import join_lookup
from skytally.operators.ordering import collect_row_count_and_weeks
from skytally.reporting import log_error_counts
from skytally.settings import SETTING_COLUMNS
from skytally.sources.tables import SCHEMAS
from skytally.storage.store import Store, Table
from skytally.storage.workspace import checkpointed

REQUESTS = Table("requests", f"{SCHEMAS['run_requests']}, refusal string")
TOTALS = Table(
    "totals",
    "grid_precision int, bin_width_mev int, max_energy_mev int, "
    "cell_ra double, cell_dec double, bin_no int, n_photons bigint, n_added bigint",
    partition_by=SETTING_COLUMNS,
)


def refusal() -> Column:
    """Return a request's rejection reason, or null if it is valid."""
    checks = {
        "no_week": F.isnotnull("week_no"),
        "bad_precision": F.col("grid_precision").between(0, MAX_PRECISION),
        "bad_bin_width": F.col("bin_width_mev") > 0,
        "bad_max_energy": F.col("max_energy_mev") > 0,
    }
    return F.coalesce(
        *(
            F.when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in checks.items()
        )
    )


def get_requested_weeks(requests: DataFrame) -> DataFrame:
    """Count accepted requests per settings and week, starting from those settings' last overwrite (inclusive)."""
    sort_key = F.struct("submitted_at", "request_id")
    overwrites = (
        requests.filter("overwrite_counts")
        .groupBy(*SETTING_COLUMNS)
        .agg(F.max(sort_key).alias("emptied_at"))
    )
    active_requests = requests.join(overwrites, list(SETTING_COLUMNS), "left")
    active_requests = active_requests.filter(
        F.isnull("emptied_at") | (sort_key >= F.col("emptied_at"))
    )
    return active_requests.groupBy(*SETTING_COLUMNS, "week_no").agg(
        F.count("*").alias("n_requests")
    )


def compute_requested_counts(requests: DataFrame, photons: DataFrame) -> DataFrame:
    """Compute long-format counts per combination of settings from accepted requests.

    ``n_photons`` counts each requested week once, while ``n_added`` counts it once per request.
    """
    width = F.col("bin_width_mev")
    energy = F.col("energy_mev")
    derived_cols = {
        "scale": F.pow(10.0, "grid_precision"),
        "end_mev": F.ceil(F.col("max_energy_mev") / width) * width,
    }
    requested = checkpointed(get_requested_weeks(requests).withColumns(derived_cols))
    n_rows, weeks = collect_row_count_and_weeks(requested)
    valid = photons.filter(is_valid_photon() & F.col("week_no").isin(weeks))
    binned = join_lookup(
        valid,
        requested,
        "week_no",
        n_rows,
        where=(energy + 0.0 >= 0) & (energy < F.col("end_mev")),
    )
    cell_cols = [
        (round_exactly(F.col(coord_col), F.col("scale")) / F.col("scale") + 0.0).alias(
            name
        )
        for name, coord_col in zip(CELL_COLUMNS, ("ra_deg", "dec_deg"))
    ]
    grouped = binned.groupBy(
        *SETTING_COLUMNS, *cell_cols, (energy / width).try_cast("int").alias("bin_no")
    )
    return grouped.agg(
        F.count("*").alias("n_photons"), F.sum("n_requests").alias("n_added")
    )


class RequestedTotals:
    """The request history and the resulting totals, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = Store(spark, folder)

    def carry_out(self, requests: DataFrame, photons: DataFrame) -> None:
        """Record new requests and rebuild only the totals partitions they affect."""
        unseen = requests.join(self.store.read(REQUESTS), "request_id", "left_anti")
        with self.store.commit():
            new_requests = self.store.append(
                REQUESTS, unseen.withColumn("refusal", refusal())
            )
            affected = (
                new_requests.filter(F.isnull("refusal"))
                .select(*SETTING_COLUMNS)
                .distinct()
            )
            history = (
                self.store.read(REQUESTS)
                .filter(F.isnull("refusal"))
                .join(affected, affected.columns, "left_semi")
            )
            # Safe to collect: one row per output partition, regardless of the number of requests or photons.
            partitions = {tuple(settings) for settings in affected.collect()}
            self.store.replace(
                TOTALS, compute_requested_counts(history, photons), partitions
            )
        log_error_counts(
            new_requests.filter(F.isnotnull("refusal")), "refusal", "refused requests"
        )

    def totals(self) -> DataFrame:
        """Return long-format counts for all settings, with cell coordinates in degrees."""
        return self.store.read(TOTALS)

    def refused(self) -> DataFrame:
        """Return the rejected requests, with the reason in ``refusal``."""
        return self.store.read(REQUESTS).filter(F.isnotnull("refusal"))
