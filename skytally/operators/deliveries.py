"""Deduplication of deliveries by file name, and per-delivery reporting. Deduplication never shuffles file contents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.mission_time import HOUR
from skytally.functions.quality import is_finite, is_valid_photon
from skytally.operators.counts import sum_by_key
from skytally.operators.joins import join_lookup
from skytally.operators.ordering import with_prefix_sum
from skytally.sources.event_files import MISNAMED, Deliveries, decode
from skytally.sources.fits import UNREADABLE

ARRIVAL_ORDER = ("received_at", "delivery_id")


def earliest_per_name(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery for each ``file_name``, breaking ties by lowest id."""
    return _deduplicate_by_name(deliveries, F.min)


def latest_per_name(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each ``file_name``, breaking ties by highest id."""
    return _deduplicate_by_name(deliveries, F.max)


def _deduplicate_by_name(
    deliveries: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    other_columns = [
        name for name in deliveries.columns if name not in ("file_name", *ARRIVAL_ORDER)
    ]
    deduplicated = deliveries.groupBy("file_name").agg(
        agg_func(F.struct(*ARRIVAL_ORDER, *other_columns)).alias("picked")
    )
    return deduplicated.select("file_name", "picked.*").select(deliveries.columns)


def get_delivery_changes(
    existing: DataFrame,
    incoming: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return changes to the selected delivery per file name: ``sign`` is 1 if newly selected, -1 if superseded."""
    before = deduplicate(existing.join(incoming, "file_name", "left_semi"))
    after = deduplicate(before.unionByName(incoming))
    deltas = (before.withColumn("sign", F.lit(-1)), after.withColumn("sign", F.lit(1)))
    return sum_by_key(*deltas, keys=existing.columns).filter(F.col("sign") != 0)


def with_status(log: DataFrame, decoded: DataFrame) -> DataFrame:
    """Add the decoding ``status`` to the delivery log. Deliveries without one are marked misnamed or unreadable."""
    statuses = decoded.filter(F.isnotnull("status")).select("delivery_id", "status")
    fallback_status = F.when(F.isnull("week_no"), MISNAMED).otherwise(UNREADABLE)
    return log.join(statuses, "delivery_id", "left").withColumn(
        "status", F.coalesce("status", fallback_status)
    )


def with_instalment(log: DataFrame, n_instalments: int) -> DataFrame:
    """Add a zero-based ``instalment`` that splits each week's deliveries into near-equal batches in arrival order."""
    numbered = with_prefix_sum(
        log, F.lit(1), _hour_received(), ARRIVAL_ORDER, by=["week_no"]
    )
    with_week_count = numbered.join(log.groupBy("week_no").count(), "week_no")
    return with_week_count.selectExpr(
        *log.columns, f"int({n_instalments} * total_before div count) AS instalment"
    )


def _hour_received() -> Column:
    return F.floor(F.unix_seconds("received_at") / HOUR)


def decode_selected(
    contents: DataFrame, selected: DataFrame, max_selected: int
) -> DataFrame:
    """Decode deliveries whose ``delivery_id`` is in ``selected``, which must have at most ``max_selected`` rows."""
    return decode(
        join_lookup(
            contents,
            selected.select("delivery_id"),
            "delivery_id",
            max_selected,
            "left_semi",
        )
    )


def build_delivery_report(deliveries: Deliveries) -> DataFrame:
    """Report each delivery's sequence number within its file name, status, event counts and event time range."""
    numbered = with_prefix_sum(
        deliveries.log, F.lit(1), _hour_received(), ARRIVAL_ORDER, by=["file_name"]
    )
    event_time = F.when(is_finite(F.col("time_met")), F.col("time_met"))
    event_stats = (
        decode(deliveries.contents)
        .groupBy("delivery_id", "status")
        .agg(
            F.count("row_no").alias("n_events"),
            F.count_if(is_valid_photon()).alias("n_usable"),
            F.min(event_time).alias("first_met"),
            F.max(event_time).alias("last_met"),
        )
    )
    return (
        numbered.join(event_stats, "delivery_id", "left")
        .groupBy(
            "delivery_id", (F.col("total_before") + 1).cast("int").alias("delivery_no")
        )
        .agg(
            F.coalesce(F.max("status"), F.lit(UNREADABLE)).alias("status"),
            F.zeroifnull(F.sum("n_events")).alias("n_events"),
            F.zeroifnull(F.sum("n_usable")).alias("n_usable"),
            F.min("first_met").alias("first_met"),
            F.max("last_met").alias("last_met"),
        )
    )
