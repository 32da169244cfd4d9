"""DataFrame helpers shared by multiple operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.storage.folders import FileSystem
from skytally.storage.workspace import get_shared_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame to the shared folder and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working ``columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the original columns from the ``row`` struct and append ``result_cols``.

    Result columns may be nested struct fields, and they replace original columns of the same name.
    """
    replaced_cols = {name.rpartition(".")[2].lower() for name in result_cols}
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in original_cols),
        *result_cols,
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` as a column."""
    wrapped_df = wrap_rows(df, result=struct)
    return unwrap_rows(
        wrapped_df,
        *(f"result.{name}" for name in wrapped_df.schema["result"].dataType.names),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise do so per element in an array lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def compute_block_offsets(df: DataFrame) -> DataFrame:
    """Sum ``block_weight`` per ``part`` and ``block``, and add the total weight of preceding blocks as ``offset``."""
    preceding_window = (
        Window.partitionBy("part")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = df.groupBy("part", "block").agg(F.sum("weight").alias("block_weight"))
    return blocks_df.withColumn(
        "offset", F.zeroifnull(F.sum("block_weight").over(preceding_window))
    )


def with_cumulative_weight(
    df: DataFrame, offsets_df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``weight_before``, the cumulative weight of the preceding rows within each ``part``.

    The window is partitioned by block, so no single task has to sum an entire part.
    """
    preceding_window = (
        Window.partitionBy("part", "block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight_before = F.col("offset") + F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    return df.join(offsets_df, ["part", "block"]).withColumn(
        "weight_before", weight_before
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared folder. The files are deleted on exit.

    Shuffle files are no longer needed once a DataFrame is written, so they are cleaned up immediately.
    """
    shared_dir = get_shared_folder(spark)
    table_ids = itertools.count()
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with FileSystem(spark, shared_dir).staging(shared_dir) as staging_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{staging_dir}/table-{next(table_ids)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            yield materialize
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
