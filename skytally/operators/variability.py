"""Week-over-week variability of cell counts.

Inputs are pre-aggregated to one row per week and cell, so a window partition holds at most one row per week
or per cell, regardless of skew in the photon counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.grid import CELL_COLUMNS, CELL_SORT_COLUMNS
from skytally.operators.colours import unpivot_bands
from skytally.operators.ordering import collect_distinct_periods
from skytally.storage.workspace import checkpointed


def accumulate_by_week(weekly: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return running totals of ``measures`` per cell, for every week in the table since the cell first appeared."""
    weekly = checkpointed(weekly)
    weeks = F.lit(collect_distinct_periods(weekly)).cast("array<int>")
    cell_window = Window.partitionBy(*CELL_COLUMNS).orderBy("week_no")
    week_index = F.array_position(weeks, F.col("week_no")).cast("int")
    # Forward-fill each total until the cell's next week with counts.
    fill_length = (
        F.coalesce(F.lead(week_index).over(cell_window), F.size(weeks) + 1) - week_index
    )
    totals = weekly.withColumns(
        {
            "place": week_index,
            "lasts": fill_length,
            **{m: F.sum(m).over(cell_window) for m in measures},
        }
    )
    return totals.select(
        F.explode(F.slice(weeks, "place", "lasts")).alias("week_no"),
        *CELL_COLUMNS,
        *measures,
    )


def compute_rolling_counts(weekly: DataFrame, n_weeks: int = 4) -> DataFrame:
    """Return each cell's count, rolling ``n_weeks`` total and week-over-week change for the weeks in the table."""
    weekly = checkpointed(weekly)
    week_offset = F.explode(F.sequence(F.lit(0), F.lit(max(n_weeks - 1, 1))))
    lagged = weekly.withColumn("age", week_offset).withColumn(
        "week_no", F.try_add("week_no", "age")
    )
    current_count, previous_count, rolling_count = (
        F.sum(F.when(condition, F.col("n_photons")).otherwise(0))
        for condition in (F.col("age") == 0, F.col("age") == 1, F.col("age") < n_weeks)
    )
    return (
        lagged.filter(F.col("week_no").isin(collect_distinct_periods(weekly)))
        .groupBy("week_no", *CELL_COLUMNS)
        .agg(
            current_count.alias("n_week"),
            rolling_count.alias("n_window"),
            (current_count - previous_count).alias("n_change"),
        )
        .filter(F.col("n_window") > 0)
    )


def rank_brightest_cells(weekly_bands: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` brightest cells per week and band, with their share of the band's photons."""
    band_window = Window.partitionBy("week_no", "band")
    nonzero_counts = unpivot_bands(weekly_bands, ["week_no"]).filter(
        F.col("n_photons") > 0
    )
    ranked = nonzero_counts.select(
        "week_no",
        "band",
        F.row_number()
        .over(band_window.orderBy(F.desc("n_photons"), *CELL_SORT_COLUMNS))
        .alias("place"),
        *CELL_COLUMNS,
        "n_photons",
        (F.col("n_photons") / F.sum("n_photons").over(band_window)).alias("band_share"),
    )
    return ranked.filter(F.col("place") <= top_n)


def detect_flares(
    weekly: DataFrame, min_photons: int = 5, min_score: float = 5.0
) -> DataFrame:
    """Find weeks in which a cell exceeds its mean over the other weeks by ``min_score`` Poisson standard deviations."""
    weekly = checkpointed(weekly)
    n_other_weeks = len(collect_distinct_periods(weekly)) - 1
    count = F.col("n_photons")
    # Add a pseudocount of one to avoid an infinite score when a cell has no photons in any other week.
    expected = F.try_divide(
        F.sum(count).over(Window.partitionBy(*CELL_COLUMNS)) - count + 1,
        F.lit(n_other_weeks),
    )
    score = (count - F.col("expected")) / F.sqrt("expected")
    scored = weekly.withColumn("expected", expected).withColumn("score", score)
    return scored.filter((count >= min_photons) & (F.col("score") >= min_score))
