"""Validate rows and quarantine invalid ones. One pass writes both accepted and rejected rows, partitioned by week.

Under the output folder, accepted rows go to ``outcome=accepted`` and rejected rows, with their ``reason``,
to ``outcome=rejected``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.quality import defect
from skytally.sources.photon_csv import parse_lines
from skytally.sources.tables import MEASURE_COLUMNS, write_table

LINE_KEY = ("file_id", "line_no", "week_no")


class ScreeningResult(NamedTuple):
    """The accepted and rejected rows, read back from storage."""

    accepted: DataFrame
    rejected: DataFrame


def screen_photons(
    photons: DataFrame, folder: str, strict: bool = False
) -> ScreeningResult:
    """Write valid photons and quarantine the rest. With ``strict``, an invalid photon fails the job."""
    reason = defect()
    if strict:
        message = F.concat(
            F.lit("unusable photon ("),
            reason,
            F.lit("): "),
            F.to_json(F.struct(*photons.columns)),
        )
        reason = F.when(reason.isNotNull(), F.raise_error(message)).cast("string")
    accepted, rejected = _write_by_outcome(photons.withColumn("reason", reason), folder)
    return ScreeningResult(accepted.drop("reason"), rejected)


def screen_lines(lines: DataFrame, folder: str) -> ScreeningResult:
    """Write the photons parsed from numbered CSV lines, and quarantine invalid lines with their raw text."""
    parsed = parse_lines(lines).withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )
    accepted, rejected = _write_by_outcome(parsed, folder)
    return ScreeningResult(
        accepted.select(*LINE_KEY, *MEASURE_COLUMNS),
        rejected.select(*LINE_KEY, "reason", "line_text"),
    )


def quarantine_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write only the invalid lines, with their rejection reasons, and return the stored rows."""
    rejected = parse_lines(lines).filter(F.isnotnull("reason"))
    return write_table(
        rejected.select(*LINE_KEY, "reason", "line_text").hint("rebalance"), folder
    )


def _write_by_outcome(df: DataFrame, folder: str) -> ScreeningResult:
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    stored = write_table(
        df.withColumn("outcome", outcome), folder, by=["outcome", "week_no"]
    )
    return ScreeningResult(
        *(
            stored.filter(F.col("outcome") == name).drop("outcome")
            for name in ScreeningResult._fields
        )
    )
