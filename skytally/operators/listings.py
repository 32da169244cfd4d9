"""Energy listings: all energies per cell and bin, as a numeric array or a semicolon-delimited string.

Lists do not benefit from a map-side combine, and one bright cell may hold a third of all photons. To handle
this skew, lists are split by energy into slices that are sorted and formatted in parallel; the final task only
concatenates them. A row must still fit Spark's 2 GB limit. For cells that may exceed it,
``paginate_energies`` splits a list across multiple rows so that no task holds the whole list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.energy import EnergyBins
from skytally.functions.grid import CELL_COLUMNS, CELL_SORT_COLUMNS
from skytally.functions.quality import is_on_sky
from skytally.functions.text import (
    parse_decimal,
    add_pushdown_barrier,
    format_plain_decimals,
)
from skytally.operators.joins import join_lookup
from skytally.operators.ordering import with_prefix_sum
from skytally.operators.wide import unpivot_bins
from skytally.settings import Settings
from skytally.storage.workspace import checkpointed, written

SEPARATOR = ";"
SLICES_PER_OCTAVE = 16
DEFAULT_PAGE_SIZE = 1_000_000


def bin_energies(
    photons: DataFrame, settings: Settings, keep_unbinned: bool = False
) -> DataFrame:
    """Return valid photons with their cell and ``bin_no``."""
    with_cells = settings.grid.place(
        photons if keep_unbinned else photons.filter(settings.bins.covers())
    )
    return with_cells.withColumn("bin_no", settings.bins.number())


def parse_listings(
    listings: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Parse wide text listings into one row per numeric entry: cell, source column's ``bin_no`` and ``energy_mev``."""
    keys = [*by, *CELL_COLUMNS]
    with_cells = listings.filter(is_on_sky()).withColumns(settings.grid.cell())
    unpivoted = unpivot_bins(with_cells, "entries", settings.bins, keys).filter(
        F.col("entries") != ""
    )
    entries = unpivoted.select(
        *keys, "bin_no", F.explode(F.split("entries", SEPARATOR)).alias("entry")
    )
    energies = entries.select(
        *keys, "bin_no", add_pushdown_barrier(energy_mev=parse_decimal(F.col("entry")))
    )
    return energies.filter(F.isnotnull("energy_mev"))


def collect_energy_lists(
    energies: DataFrame, keys: Sequence[str] = (*CELL_COLUMNS, "bin_no")
) -> DataFrame:
    """Collect the sorted ``energies`` per key, with their count ``n_photons`` and distinct week count ``n_weeks``."""
    weeks = F.collect_set("week_no").alias("weeks")
    slices = energies.groupBy(*keys, _slice_number()).agg(
        _collect_sorted_energies(), weeks
    )
    return slices.groupBy(*keys).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("weeks")))).alias("n_weeks"),
        F.sum(F.size("energies")).alias("n_photons"),
        F.flatten(F.sort_array(F.collect_list("energies"))).alias("energies"),
    )


def paginate_energies(
    energies: DataFrame,
    page_size: int = DEFAULT_PAGE_SIZE,
    keys: Sequence[str] = (*CELL_COLUMNS, "bin_no"),
) -> DataFrame:
    """Split each key's sorted ``energies`` into pages of up to ``page_size``, with a zero-based ``page_no``.

    Null energies are placeholders that keep their key in the output, and together count as one entry.
    """
    n_copies = F.greatest(F.count("energy_mev"), F.lit(1)).alias("n_copies")
    energy_counts = written(energies.groupBy(*keys, "energy_mev").agg(n_copies))
    with_offsets = _with_list_offset(energy_counts, page_size, keys)
    start = F.col("total_before")
    end = F.col("total_before") + F.col("n_copies")
    page_numbers = F.sequence(
        F.floor(start / page_size), F.floor((end - 1) / page_size)
    )
    page_start = F.col("page_no") * page_size
    copies_on_page = F.least(end, page_start + page_size) - F.greatest(
        start, page_start
    )
    repeated_energies = F.array_repeat("energy_mev", copies_on_page.cast("int"))
    return (
        with_offsets.withColumn("page_no", F.explode(page_numbers))
        .groupBy(*keys, "page_no")
        .agg(
            F.sort_array(F.flatten(F.collect_list(repeated_energies))).alias("energies")
        )
    )


def build_wide_listing(
    photons: DataFrame,
    settings: Settings,
    by: Sequence[str] = (),
    page_size: int | None = None,
) -> DataFrame:
    """Build the text listing in sky order, with one row per cell or, given ``page_size``, per cell and ``page_no``.

    Page ``p`` holds up to ``page_size`` energies of each bin, starting at offset ``p * page_size``.
    """
    keys = [*by, *CELL_COLUMNS, "bin_no"]
    # Unbinned photons get a null energy; they only keep their cell in the output.
    binned_energy = F.when(F.isnotnull("bin_no"), F.col("energy_mev"))
    energies = bin_energies(photons, settings, keep_unbinned=True).withColumn(
        "energy_mev", binned_energy
    )
    if page_size is None:
        slices = energies.groupBy(*keys, _slice_number().alias("slice_no")).agg(
            _collect_sorted_energies()
        )
        return _concat_slices_by_bin(slices, settings.bins, by)
    if page_size < 1:
        raise ValueError(f"a page must hold at least one energy, not {page_size}")
    pages = paginate_energies(energies, page_size, keys)
    pages = pages.withColumns(
        {"slice_no": F.lit(0), "page_no": F.col("page_no").cast("int")}
    )
    return _concat_slices_by_bin(pages, settings.bins, by, then=["page_no"])


def _with_list_offset(
    energy_counts: DataFrame, page_size: int, keys: Sequence[str]
) -> DataFrame:
    """Add ``total_before``, the number of smaller energies in the list. It is always 0 for single-page lists."""
    # Hash collisions are harmless: they only overestimate the length of the colliding lists.
    hashed = energy_counts.withColumn("list_hash", F.xxhash64(*keys))
    page_counts = hashed.groupBy("list_hash").agg(
        F.ceil(F.sum("n_copies") / page_size).alias("n_pages")
    )
    multipage_lists = checkpointed(page_counts.filter(F.col("n_pages") > 1))
    joined = join_lookup(
        hashed, multipage_lists, "list_hash", multipage_lists.count(), "left"
    )
    is_multipage = F.isnotnull("n_pages")
    # Use finer slices for longer lists, so that each task sorts only about one page.
    fine_slice = _slice_number(per_octave=F.col("n_pages"))
    with_offsets = with_prefix_sum(
        joined.filter(is_multipage), F.col("n_copies"), fine_slice, ["energy_mev"], keys
    )
    return with_offsets.unionByName(
        joined.filter(~is_multipage).withColumn("total_before", F.lit(0))
    )


def _concat_slices_by_bin(
    slices: DataFrame, bins: EnergyBins, by: Sequence[str], then: Sequence[str] = ()
) -> DataFrame:
    """Concatenate each bin's slices. They are materialised first so range-partition sampling does not recompute them."""
    sort_keys = [*by, *CELL_SORT_COLUMNS, *then]
    text = format_plain_decimals(F.col("energies"), SEPARATOR).alias("text")
    formatted = written(slices.select(*sort_keys, "bin_no", "slice_no", text))
    sorted_slices = F.sort_array(
        F.collect_list(
            F.when(F.isnotnull("bin_no"), F.struct("bin_no", "slice_no", "text"))
        )
    )
    cells = (
        formatted.repartitionByRange(*sort_keys)
        .groupBy(sort_keys)
        .agg(sorted_slices.alias("pieces"))
        .sortWithinPartitions(sort_keys)
    )

    def concat_bin_text(bin_no: Column) -> Column:
        return F.array_join(
            F.filter("pieces", lambda piece: piece["bin_no"] == bin_no)["text"],
            SEPARATOR,
        )

    non_empty_bins = F.array_distinct("pieces.bin_no")
    cells = cells.select(
        *sort_keys,
        F.map_from_arrays(
            non_empty_bins, F.transform(non_empty_bins, concat_bin_text)
        ).alias("by_bin"),
    )
    bin_columns = (
        f"coalesce(by_bin[{k}], '') AS {name}" for k, name in enumerate(bins.columns)
    )
    return cells.selectExpr(*by, *CELL_COLUMNS, *then, *bin_columns)


def _slice_number(per_octave: Column | int = SLICES_PER_OCTAVE) -> Column:
    """Return the log-spaced energy slice index. Linear slices would be far more skewed for a power-law spectrum."""
    return F.floor(F.log2(F.greatest("energy_mev", F.lit(1.0))) * per_octave)


def _collect_sorted_energies() -> Column:
    return F.sort_array(F.collect_list("energy_mev")).alias("energies")
