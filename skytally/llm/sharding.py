"""Partition documents into size-balanced shards of similar documents with a k-d tree, using only DataFrame functions.

Each leaf is a shard. A node is split along its widest dimension at the byte-weighted median. A node with an odd
number of leaves is split at the nearest quantile that gives every leaf the same share. All nodes in a level are
split together: each pass builds a histogram of the range containing a node's median and narrows the range to one
bin, until a single key remains. The search never sorts the documents and collects only one row per node.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skytally.llm.frames import (
    compute_block_offsets,
    get_shuffle_partitions,
    unwrap_rows,
    with_cumulative_weight,
    wrap_rows,
)
from skytally.storage.workspace import written

# A split key is a coordinate followed by a hash of the document ID, so a split can separate equal coordinates.
COORDINATE_BITS = 20
TIEBREAKER_BITS = 42
N_HISTOGRAM_BINS = 4096

# Each level has fewer nodes than there are shards, so this limit bounds all collected and broadcast data.
MAX_SHARDS = 1 << 20

Node = dict[str, Any]


def assign_shards(
    docs: DataFrame,
    size: Column,
    dimensions: Sequence[Column | str],
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in a deterministic pseudorandom order of its shard.

    Pass exactly one of ``target_bytes`` (per shard) or ``n_shards``. Each split is within half a document of its
    target share of ``size``. Numeric dimensions are min-max scaled; other types are hashed first. Null and non-finite
    values sort lowest, and null or negative sizes count as 0. Rows with the same ID, size and coordinates get
    consecutive slots in the same shard. Some shards may be empty if there are few documents.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give some dimensions, and either a positive target_bytes or a positive n_shards"
        )
    axes = {
        f"axis_{i}": F.col(axis) if isinstance(axis, str) else axis
        for i, axis in enumerate(dimensions)
    }
    tiebreaker = F.shiftrightunsigned(F.xxhash64("doc_id", size), 64 - TIEBREAKER_BITS)
    rows = wrap_rows(
        docs, size=F.greatest(size.cast("long"), F.lit(0)), tie=tiebreaker, **axes
    )
    rows = rows.withColumns({name: _axis_to_numeric(rows, name) for name in axes})
    points = written(rows.drop("row"))
    total_bytes, *ranges = points.agg(
        F.zeroifnull(F.sum("size")), *(F.array(F.min(a), F.max(a)) for a in axes)
    ).first()
    n_shards = n_shards or max(-(-total_bytes // target_bytes), 1)
    if n_shards > MAX_SHARDS:
        raise ValueError(f"{n_shards} shards are more than {MAX_SHARDS}")

    coordinates = F.array(
        *(_scale_coordinate(axis, *extent) for axis, extent in zip(axes, ranges))
    )
    root_cols = {"place": coordinates, "shard": F.lit(0), "n_leaves": F.lit(n_shards)}
    points, rows = points.withColumns(root_cols), rows.withColumns(root_cols)
    for _ in range((n_shards - 1).bit_length()):
        splits = _find_splits(points.filter("n_leaves > 1"), len(axes))
        points, rows = _assign_child_nodes(points, splits), _assign_child_nodes(
            rows, splits
        )

    n_blocks = -(-8 * get_shuffle_partitions(docs) // n_shards)
    block_cols = {
        "part": F.col("shard"),
        "block": F.expr(f"tie div {2**TIEBREAKER_BITS // n_blocks}"),
        "weight": F.lit(1),
    }
    ranked = with_cumulative_weight(
        rows.withColumns(block_cols),
        compute_block_offsets(points.withColumns(block_cols)),
        ["tie"],
    )
    return unwrap_rows(
        ranked.withColumnRenamed("weight_before", "slot"), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _axis_to_numeric(df: DataFrame, axis: str) -> Column:
    if isinstance(df.schema[axis].dataType, NumericType):
        value = F.col(axis).cast("double")
        return F.when(F.abs(value) < float("inf"), value / 2)
    return F.when(F.isnotnull(axis), F.xxhash64(axis).cast("double"))


def _scale_coordinate(axis: str, low: float | None, high: float | None) -> Column:
    """Scale values between ``low`` and ``high`` to integer coordinates starting at 1. Null maps to 0."""
    fraction = (
        (F.col(axis) - low) / (high - low) if low != high else F.col(axis) * 0 + 1
    )
    return F.zeroifnull(1 + F.floor(fraction * (2**COORDINATE_BITS - 2)))


def _split_key() -> Column:
    return F.shiftleft(F.get("place", F.col("axis")), TIEBREAKER_BITS) + F.col("tie")


def _find_splits(points: DataFrame, n_axes: int) -> list[Node]:
    """Return the widest ``axis`` and the split key (``cut``) for each node, identified by its first ``shard``."""
    extents = [
        F.array(F.min(F.col("place")[axis]), F.max(F.col("place")[axis]))
        for axis in range(n_axes)
    ]
    searches, splits = [], []
    for shard, n_leaves, size, *ranges in (
        points.groupBy("shard", "n_leaves").agg(F.sum("size"), *extents).collect()
    ):
        widths = [high - low for low, high in ranges]
        axis = widths.index(max(widths))
        low, high = (
            ranges[axis][0] << TIEBREAKER_BITS,
            ((ranges[axis][1] + 1) << TIEBREAKER_BITS) - 1,
        )
        left_target_bytes = size * (n_leaves // 2) // n_leaves
        searches.append(
            {
                "shard": shard,
                "axis": axis,
                "low": low,
                "high": high,
                "wanted": left_target_bytes,
            }
        )
    while searches:
        median_bins = _narrow_to_median_bins(points, searches)
        searches = [node for node in median_bins if node["low"] < node["high"]]
        converged = (node for node in median_bins if node["low"] == node["high"])
        splits += [
            {**node, "cut": node["low"] + (2 * node["wanted"] >= node["size"])}
            for node in converged
        ]
    return splits


def _narrow_to_median_bins(points: DataFrame, searches: list[Node]) -> list[Node]:
    """Narrow each search to the histogram bin where cumulative bytes reach the left child's target (``wanted``)."""
    joined = _broadcast_join_nodes(
        points, searches, "shard int, axis int, low bigint, high bigint, wanted bigint"
    )
    in_range = joined.withColumn("key", _split_key()).filter("key BETWEEN low AND high")
    bin_index = F.expr(
        f"(key - low) div ((high - low) div {N_HISTOGRAM_BINS} + 1)"
    ).alias("bar")
    histogram = in_range.groupBy("shard", "axis", "wanted", bin_index).agg(
        F.sum("size").alias("size"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    preceding_bins = (
        Window.partitionBy("shard")
        .orderBy("bar")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = histogram.withColumn(
        "wanted", F.col("wanted") - F.zeroifnull(F.sum("size").over(preceding_bins))
    )
    median_bins = (
        remaining.filter("wanted >= 0")
        .groupBy("shard")
        .agg(F.max_by(F.struct("*"), "bar"))
    )
    return [median_bin.asDict() for _, median_bin in median_bins.collect()]


def _assign_child_nodes(df: DataFrame, splits: list[Node]) -> DataFrame:
    """Assign each row to the left or right child of its node. Rows already in a leaf are unchanged."""
    is_right = _split_key() >= F.col("cut")
    n_left_leaves = F.shiftright("n_leaves", 1)
    child_cols = {
        "shard": F.col("shard") + F.when(is_right, n_left_leaves).otherwise(0),
        "n_leaves": F.when(~is_right, n_left_leaves).otherwise(
            F.col("n_leaves") - n_left_leaves
        ),
    }
    return (
        _broadcast_join_nodes(df, splits, "shard int, axis int, cut bigint")
        .withColumns(child_cols)
        .drop("axis", "cut")
    )


def _broadcast_join_nodes(df: DataFrame, nodes: list[Node], schema: str) -> DataFrame:
    node_rows = F.inline(
        F.from_json(F.lit(json.dumps(nodes)), f"array<struct<{schema}>>")
    )
    return df.join(
        F.broadcast(df.sparkSession.range(1, numPartitions=1).select(node_rows)),
        "shard",
        "left",
    )
