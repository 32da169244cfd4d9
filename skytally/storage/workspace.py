"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_local_folder: str | None = None


def set_default_local_folder(folder: str) -> None:
    """Set the fallback checkpoint folder for local sessions. The caller must clean it up after they end."""
    global _local_folder
    _local_folder = folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without. It then uses the folder that was offered, or else one in its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = (
            _local_folder
            or f"{unquote(spark.conf.get('spark.sql.warehouse.dir'))}/skytally"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(table: DataFrame) -> DataFrame:
    """Materialize an aggregate and truncate its lineage, so that later actions do not rescan the photons."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def written(table: DataFrame) -> DataFrame:
    """Like ``checkpointed``, but uses Parquet so that large tables benefit from compression and column pruning."""
    spark = table.sparkSession
    path = new_scratch_path(spark, "intermediate")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
