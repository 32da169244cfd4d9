"""Helpers for reporting job errors and metrics through the ``skytally`` logger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from skytally.sources.tables import write_table
from skytally.storage.workspace import new_scratch_path

logger = logging.getLogger("skytally")


def log_error_counts(errors: DataFrame, reason_col: str, message: str) -> None:
    """Log a warning with error counts grouped by the low-cardinality ``reason_col``, if there are any errors."""
    if counts := dict(errors.groupBy(reason_col).count().collect()):
        logger.warning(
            "%s: %s",
            message,
            ", ".join(f"{n} {reason}" for reason, n in sorted(counts.items())),
        )


def report_metrics(metrics: DataFrame, name: str) -> None:
    """Write a single-row metrics DataFrame to the shared scratch directory and log it."""
    folder = new_scratch_path(metrics.sparkSession, name)
    logger.info("%s: %s", folder, write_table(metrics, folder).first().asDict())
