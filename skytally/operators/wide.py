"""Convert between the three formats of binned data.

* long: one row per cell and ``bin_no``. A null ``bin_no`` marks a cell whose photons fall outside all bins.
* bin maps: one row per cell, with ``by_bin`` mapping bin numbers to values.
* wide: one row per cell, with a column per bin.

Most cells populate few bins, so rows are shuffled in long format and pivoted last. Per-bin expressions go inside
aggregates: Spark generates a small method for each, whereas a projection of forty such columns becomes one
method too large for the JVM to JIT-compile, and runs several times slower.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.energy import DEFAULT_BINS, EnergyBins
from skytally.functions.grid import CELL_COLUMNS
from skytally.functions.quality import is_on_sky
from skytally.operators.ordering import aggregate_in_sky_order
from skytally.settings import DEFAULT_SETTINGS, Settings

MAX_VALID_COUNT = 1e12


def collect_bin_maps(
    long_df: DataFrame, value_col: str, keys: Sequence[str] = CELL_COLUMNS
) -> DataFrame:
    """Aggregate each cell's bins into the ``by_bin`` map column."""
    entry = F.when(F.isnotnull("bin_no"), F.struct("bin_no", value_col))
    return long_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_bin")
    )


def merge_bin_maps(
    left: DataFrame, right: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Full outer join two bin map tables. ``combine`` merges values present in both, e.g. ``F.concat`` for arrays."""
    joined = left.select(*CELL_COLUMNS, F.col("by_bin").alias("left")).join(
        right.select(*CELL_COLUMNS, F.col("by_bin").alias("right")),
        list(CELL_COLUMNS),
        "full",
    )
    merged_map = F.map_zip_with(
        "left", "right", lambda _, a, b: F.coalesce(combine(a, b), a, b)
    )
    return joined.select(
        *CELL_COLUMNS, F.coalesce(merged_map, "left", "right").alias("by_bin")
    )


def pivot_bins(
    counts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Pivot long counts to wide format with zeros in empty bins, sorted by ``by``, sky order and ``then_by``."""
    columns = [
        F.expr(f"sum({_bin_count_sql(k)}) AS {name}")
        for k, name in enumerate(settings.bins.columns)
    ]
    return aggregate_in_sky_order(counts, columns, settings.grid, by, then_by)


def pivot_sparse_bins(
    counts: DataFrame,
    sort_cols: Sequence[str],
    n_partitions: int,
    bins: EnergyBins = DEFAULT_BINS,
) -> DataFrame:
    """Pivot like ``pivot_bins`` for large, sparse inputs. Rows must be unique by ``sort_cols`` and bin.

    Rows are grouped and sorted as bin maps and pivoted only after the sort, so no task buffers the zero-filled bins.
    """
    bin_maps = collect_bin_maps(
        counts.repartitionByRange(n_partitions, *sort_cols), "n_photons", sort_cols
    ).sortWithinPartitions(*sort_cols)
    return bin_maps.selectExpr(
        *sort_cols,
        *(f"nvl(by_bin[{k}], 0L) AS {name}" for k, name in enumerate(bins.columns)),
    )


def as_wide_rows(counts: DataFrame, bins: EnergyBins = DEFAULT_BINS) -> DataFrame:
    """Convert each long-format count to its own wide row, for use with ``add_counts``."""
    return counts.selectExpr(
        *CELL_COLUMNS,
        *(f"{_bin_count_sql(k)} AS {name}" for k, name in enumerate(bins.columns)),
    )


def add_counts(*tables: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Union wide count tables and sum each bin, returning one row per cell in sky order."""
    sums = [F.expr(f"sum({name}) AS {name}") for name in settings.bins.columns]
    return aggregate_in_sky_order(
        reduce(DataFrame.unionByName, tables), sums, settings.grid
    )


def to_integer_counts(
    float_counts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
    largest: float = MAX_VALID_COUNT,
) -> DataFrame:
    """Aggregate wide float rows into one row of integer counts per cell, reading only the bins used downstream.

    Off-sky rows are dropped. Counts that are missing, fractional, negative or above ``largest`` become 0.
    """
    with_cells = float_counts.filter(is_on_sky()).withColumns(settings.grid.cell())
    sums = [
        F.expr(f"sum({_integer_count_sql(name, largest)}) AS {name}")
        for name in settings.bins.columns
    ]
    return with_cells.groupBy(*by, *CELL_COLUMNS).agg(*sums)


def to_integer_long_counts(
    float_counts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot wide float rows to long format without aggregating, keeping only positive integer counts."""
    with_cells = float_counts.filter(is_on_sky()).withColumns(settings.grid.cell())
    long_df = unpivot_bins(
        with_cells, "value", settings.bins, [*by, *CELL_COLUMNS]
    ).filter(F.col("value") > 0)
    return long_df.selectExpr(
        *by, *CELL_COLUMNS, "bin_no", f"{_integer_count_sql('value')} AS n_photons"
    ).filter("n_photons > 0")


def unpivot_bins(
    wide_df: DataFrame,
    value_col: str,
    bins: EnergyBins = DEFAULT_BINS,
    keys: Sequence[str] = CELL_COLUMNS,
) -> DataFrame:
    """Unpivot each wide row into one row per bin."""
    return wide_df.selectExpr(
        *keys, f"posexplode(array({', '.join(bins.columns)})) AS (bin_no, {value_col})"
    )


def _bin_count_sql(bin_no: int) -> str:
    return f"if(bin_no = {bin_no}, n_photons, 0)"


def _integer_count_sql(col_name: str, largest: float = MAX_VALID_COUNT) -> str:
    return f"if({col_name} > 0 AND {col_name} <= {largest}D AND {col_name} = rint({col_name}), bigint({col_name}), 0)"
