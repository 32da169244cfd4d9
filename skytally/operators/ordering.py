"""Sorting, row numbering and running totals that never move a whole table or skewed group into one partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.grid import (
    CELL_COLUMNS,
    DEGREE_GRID,
    CELL_SORT_COLUMNS,
    CellRule,
    Grid,
)
from skytally.storage.workspace import checkpointed

# Up to this precision, a full declination band is small enough for one task, regardless of photon skew.
FINEST_BANDED_PRECISION = 1
MIN_CELLS_PER_BAND = 8000


def sort_in_sky_order(
    cells: DataFrame, grid: Grid = DEGREE_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Sort ascending by ``by``, then declination, then right ascension."""
    sort_keys = [*by, *CELL_SORT_COLUMNS]
    return (
        _range_partition(cells, grid, sort_keys)
        .sortWithinPartitions(sort_keys)
        .drop("dec_band")
    )


def aggregate_in_sky_order(
    df: DataFrame,
    aggregates: Sequence[Column],
    grid: Grid,
    by: Sequence[str] = (),
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per ``by``, cell and ``then_by``, sorted in that order.

    Grouping and sorting share a single shuffle. There is no map-side combine before it, so ``df`` must
    already be pre-aggregated to a few rows per group.
    """
    sort_keys = [*by, *CELL_SORT_COLUMNS, *then_by]
    groups = _range_partition(df, grid, sort_keys).groupBy(
        "dec_band", *by, *CELL_COLUMNS, *then_by
    )
    return groups.agg(*aggregates).sortWithinPartitions(sort_keys).drop("dec_band")


def _range_partition(df: DataFrame, grid: Grid, sort_keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``sort_keys`` and add a ``dec_band`` column that downstream groupings must include.

    Spark finds range bounds by sampling, which evaluates the input twice. A single coarse sky map needs no
    sampling, because equal-width declination bands already bound the partition size.
    """
    is_coarse = (
        grid.precision <= FINEST_BANDED_PRECISION and grid.rule is not CellRule.EXACT
    )
    if not is_coarse or tuple(sort_keys) != CELL_SORT_COLUMNS:
        return df.withColumn("dec_band", F.lit(0)).repartitionByRange(*sort_keys)
    n_bands = min(
        grid.n_cells // MIN_CELLS_PER_BAND,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    band = F.expr(f"int((cell_dec + {grid.pole}) * {n_bands} div {2 * grid.pole + 1})")
    return df.withColumn("dec_band", band).repartitionById(n_bands, "dec_band")


def count_rows_per_period(
    df: DataFrame, period: Column | str = "week_no"
) -> dict[int, int]:
    """Collect row counts per week or day. The result size depends on the number of periods, not the data volume."""
    return dict(df.groupBy(period).count().collect())


def collect_distinct_periods(df: DataFrame, column: str = "week_no") -> list[int]:
    """Return the distinct weeks or days in ascending order."""
    return sorted(count_rows_per_period(df, column))


def collect_row_count_and_weeks(df: DataFrame) -> tuple[int, list[int]]:
    """Return the total row count and the sorted distinct non-null weeks, in a single scan."""
    weekly_counts = count_rows_per_period(df)
    return sum(weekly_counts.values()), sorted(weekly_counts.keys() - {None})


def with_prefix_sum(
    df: DataFrame,
    weight: Column,
    block: Column,
    sort_keys: Sequence[str],
    by: Sequence[str] = (),
    sort: bool = False,
) -> DataFrame:
    """Add ``total_before``: the exclusive prefix sum of ``weight`` within each ``by`` group.

    ``block`` splits a group into contiguous blocks and must be non-decreasing along ``sort_keys``. Blocks are
    summed in parallel, then offset by the total of the preceding blocks. ``df`` is read twice. With ``sort``,
    the shuffle that partitions by block also sorts the result globally.
    """
    block_keys = [*by, "block"]
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks_window = (
        Window.partitionBy(*by).orderBy("block").rowsBetween(*preceding_frame)
    )
    preceding_rows_window = (
        Window.partitionBy(block_keys).orderBy(*sort_keys).rowsBetween(*preceding_frame)
    )
    prefix_sum = F.zeroifnull("block_start") + F.zeroifnull(
        F.sum(weight).over(preceding_rows_window)
    )

    with_block = df.withColumn("block", block)
    block_offsets = with_block.groupBy(block_keys).agg(
        F.sum(F.sum(weight)).over(preceding_blocks_window).alias("block_start")
    )
    with_offsets = with_block.join(block_offsets, block_keys)
    if sort:
        result = with_offsets.repartitionByRange(*block_keys).withColumn(
            "total_before", prefix_sum
        )
        result = result.sortWithinPartitions(*block_keys, *sort_keys)
    else:
        result = with_offsets.withColumn("total_before", prefix_sum)
    return result.select(*df.columns, "total_before")


def with_sky_row_number(cells: DataFrame, grid: Grid) -> DataFrame:
    """Add a zero-based ``row_no`` to distinct cells in sky order. Window partitions hold at most sqrt(n_cells) rows."""
    block = F.floor(grid.cell_id() / math.isqrt(grid.n_cells))
    numbered = with_prefix_sum(cells, F.lit(1), block, CELL_SORT_COLUMNS, sort=True)
    return numbered.select(F.col("total_before").alias("row_no"), *cells.columns)


def sample_evenly(cells: DataFrame, grid: Grid, n_samples: int = 10) -> DataFrame:
    """Return about ``n_samples`` cells, evenly spaced in sky order, with their ``row_no``."""
    cells = checkpointed(cells)
    stride = max(1, cells.count() // n_samples)
    return with_sky_row_number(cells, grid).filter(F.col("row_no") % stride == 0)


def preview(df: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return the first rows sorted by all columns, nulls last, with ``row_no`` and the total row count ``n_rows``."""
    sort_keys = [F.asc_nulls_last(name) for name in df.columns]
    row_no = F.row_number().over(Window.orderBy(sort_keys))
    total_rows = df.agg(F.count("*")).scalar()
    return (
        df.orderBy(sort_keys)
        .limit(n_rows)
        .select(row_no.alias("row_no"), "*", total_rows.alias("n_rows"))
    )
