"""Joins between a large, skewed fact table and a lookup table that is usually small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.storage.workspace import checkpointed

BROADCAST_ROWS_SETTING = "spark.skytally.join.maxBroadcastRows"
TASK_ROWS_SETTING = "spark.skytally.join.rowsPerTask"
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_TASK_ROWS = 5_000_000
MAX_HOT_KEYS = 100_000


def fits_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is within the broadcast threshold."""
    return n_rows <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    max_rows: int,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``key`` and an optional ``where`` condition. ``max_rows`` is a known upper bound on the lookup's size.

    A lookup within the broadcast threshold is broadcast to avoid shuffling the facts. A larger one uses a
    salted sort-merge join that spreads each hot key across tasks in proportion to its row count. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    condition = F.col(key) == F.col("lookup_key")
    if fits_broadcast(facts.sparkSession, max_rows):
        lookup = F.broadcast(lookup)
    else:
        facts, lookup = _salted(facts, lookup, key)
        lookup = lookup.hint("merge")
        condition &= F.col("fact_salt") == F.col("lookup_salt")
    joined = facts.join(
        lookup.withColumnRenamed(key, "lookup_key"),
        condition if where is None else condition & where,
        how,
    )
    return joined.drop("lookup_key", "fact_salt", "lookup_salt")


def _salted(
    facts: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of each hot key, and replicate that key's lookup rows for every salt value."""
    rows_per_task = int(
        facts.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    key_counts = checkpointed(
        facts.groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > rows_per_task)
    )
    n_skewed_rows = key_counts.agg(F.sum("n_rows")).first()[0] or 0
    # At most MAX_HOT_KEYS keys can exceed this threshold, which bounds the broadcast size.
    rows_per_task = max(rows_per_task, n_skewed_rows / MAX_HOT_KEYS)
    hot_keys = key_counts.filter(F.col("n_rows") > rows_per_task).select(
        key, F.ceil(F.col("n_rows") / rows_per_task).alias("n_salts")
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    # Hashing the partition id spreads out duplicate rows and, unlike a random salt, is stable across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    return (
        facts.join(F.broadcast(hot_keys), key, "left")
        .withColumn("fact_salt", salt)
        .drop("n_salts"),
        lookup.join(F.broadcast(hot_keys), key, "left")
        .withColumn("lookup_salt", all_salts)
        .drop("n_salts"),
    )


def fill_missing_counts(
    counts: DataFrame, keys: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Left-join ``counts`` onto ``keys`` and fill missing ``measures`` with 0."""
    return keys.join(counts, keys.columns, "left").fillna(0, list(measures))
