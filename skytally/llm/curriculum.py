"""Curriculum ordering with time-varying source mixture weights. Uses only DataFrame functions.

Training progress runs from position 0 to 1. Each source has a piecewise-linear schedule, defined by weights at
equally spaced positions. The schedule's integral determines the source's token allocation, and its cumulative integral
gives token demand over time. Each document is placed where that demand reaches its cumulative token offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.frames import (
    compute_block_offsets,
    let,
    get_shuffle_partitions,
    unwrap_rows,
    with_cumulative_weight,
    wrap_rows,
)
from skytally.operators.joins import join_lookup
from skytally.storage.workspace import written

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Schedule:
    """A source's mixture weights from the start to the end of training. A single weight gives a constant schedule."""

    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.weights or not all(
            0 <= weight < float("inf") for weight in self.weights
        ):
            raise ValueError("a schedule needs finite weights that are not negative")

    def column(self) -> Column:
        """Return a struct of the schedule's ``integral`` and its positive-weight segments (``stretches``).

        Each segment's ``area`` is the cumulative integral up to its start.
        """
        weight_pairs = list(
            pairwise(self.weights if len(self.weights) > 1 else self.weights * 2)
        )
        areas = [
            0,
            *accumulate(
                (left + right) / 2 / len(weight_pairs) for left, right in weight_pairs
            ),
        ]
        segments = [
            _to_literal_struct(
                start=i / len(weight_pairs),
                area=areas[i],
                weight=left,
                slope=(right - left) * len(weight_pairs),
            )
            for i, (left, right) in enumerate(weight_pairs)
            if left + right > 0 or not areas[-1]
        ]
        return F.struct(
            F.lit(float(areas[-1])).alias("integral"),
            F.array(*segments).alias("stretches"),
        )


Schedules = Mapping[str | None, Schedule] | Sequence[Schedule]


def count_words(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, returning 0 for null text."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def plan_curriculum(
    docs: DataFrame,
    schedules: Schedules,
    size: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` and training ``positions``, plus its source's ``source_size`` and token ``target``.

    ``schedules`` maps each ``source`` to its schedule; omitted sources are not sampled. A sequence is instead assigned
    round-robin to the sources in code point order. Null is a separate source and sorts last. ``size`` is the token
    count and defaults to the word count. A total of ``budget`` times the corpus size is allocated to the sources in
    proportion to their schedule integrals. Each source is capped at ``max_epochs`` times its own size, and any excess
    is redistributed among the others.

    Each source's documents are shuffled deterministically by ``seed`` and repeated in that order until the target is
    met to within half a document. Documents are never split. Those with a zero or null size get no positions.
    Duplicate rows are treated as separate documents.
    """
    if budget < 0 or max_epochs < 1 or not schedules:
        raise ValueError(
            "a curriculum needs schedules, a budget that is not negative, and at least one epoch"
        )
    size = F.greatest((count_words() if size is None else size).cast("long"), F.lit(0))
    wrapped_df = wrap_rows(
        docs,
        part=F.struct(F.col("source").alias("source")),
        weight=size,
        doc_id=F.col("doc_id"),
    )
    wrapped_df = wrapped_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "weight"), 2)
    )
    wrapped_df = wrapped_df.withColumn(
        "block", F.expr(f"draw div {2**62 // (4 * get_shuffle_partitions(docs))}")
    )
    blocks_df = written(compute_block_offsets(wrapped_df))
    sources_df = blocks_df.groupBy("part").agg(
        F.sum("block_weight").alias("source_size")
    )
    sources_df = _with_targets(
        sources_df.withColumn("schedule", _lookup_schedule(schedules)),
        budget,
        max_epochs,
    )
    cumulative_df = with_cumulative_weight(
        wrapped_df, blocks_df.join(sources_df, "part"), ["draw", "doc_id"]
    )

    midpoint = F.col("weight_before") + F.col("weight") / 2
    token_offsets = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + midpoint,
    )
    sampled_offsets = F.filter(
        token_offsets, lambda offset: (offset < F.col("target")) & (F.col("weight") > 0)
    )
    positions = F.transform(
        sampled_offsets,
        lambda offset: _invert_schedule_integral(
            offset / F.col("target") * F.col("schedule.integral")
        ),
    )
    plan_df = cumulative_df.withColumns(
        {"size": F.col("weight"), "positions": positions}
    )
    return unwrap_rows(plan_df, "size", "source_size", "target", "positions")


def build_training_order(
    docs: DataFrame, schedules: Schedules, size: Column | None = None, **options: float
) -> DataFrame:
    """Return each input row, unchanged, once per position from ``plan_curriculum``, range-sorted by position."""
    size = count_words() if size is None else size
    wrapped_df = wrap_rows(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=size
    )
    return unwrap_rows(
        explode_and_sort_positions(
            plan_curriculum(wrapped_df, schedules, F.col("size"), **options)
        )
    )


def explode_and_sort_positions(plan_df: DataFrame) -> DataFrame:
    """Explode ``plan_curriculum`` output to one row per ``position`` and range-sort it to interleave the sources."""
    return plan_df.withColumn("position", F.explode("positions")).orderBy(
        "position", "doc_id", "source"
    )


def with_sample_index(df: DataFrame) -> DataFrame:
    """Add a zero-based ``reading_no`` index to ``build_training_order`` output that was read back from Parquet.

    Spark reads files in size order, so the training order must be recovered from file names and row indexes. Rows
    are counted per file, so the window holds only one row per file. If the DataFrame is not read directly from
    Parquet, the order cannot be recovered and the index is null.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        wrapped_df = wrap_rows(
            df, file=metadata["file_path"], row_index=metadata["row_index"]
        )
    except AnalysisException:
        return df.withColumn("reading_no", F.lit(None).cast("long"))
    preceding_window = Window.orderBy(F.length("file"), "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_counts_df = wrapped_df.groupBy("file").agg(
        (F.max("row_index") + 1).alias("n_rows")
    )
    offsets_df = written(
        row_counts_df.select(
            "file", F.zeroifnull(F.sum("n_rows").over(preceding_window)).alias("offset")
        )
    )
    joined_df = join_lookup(wrapped_df, offsets_df, "file", offsets_df.count())
    return unwrap_rows(
        joined_df.withColumn("reading_no", F.col("offset") + F.col("row_index")),
        "reading_no",
    )


def _to_literal_struct(**values: float) -> Column:
    return F.struct(
        *(F.lit(float(value)).alias(name) for name, value in values.items())
    )


def _lookup_schedule(schedules: Schedules) -> Column:
    source = F.col("part.source")
    if isinstance(schedules, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), schedule.column())
            for name, schedule in schedules.items()
        )
        return F.coalesce(*cases, Schedule((0,)).column())
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.get(
        F.array(*(schedule.column() for schedule in schedules)),
        source_index % len(schedules),
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, up to each source's capacity (water-filling). Windows hold one row per source.

    Sources saturate in order of capacity per unit weight. Assuming that the first k saturate gives a rate, in tokens
    per unit weight, for the rest. This never exceeds the true rate and equals it for the correct k, so the maximum
    over all k is the true rate.
    """
    weight = F.col("schedule.integral")
    capacity = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    saturation_window = Window.orderBy(F.try_divide(capacity, weight), "part")
    allocated_tokens = F.zeroifnull(
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(F.try_divide(capacity, weight).desc(), F.desc("part"))
    )
    global_window = Window.partitionBy()
    rate = F.try_divide(
        F.sum("source_size").over(global_window) * float(budget) - allocated_tokens,
        remaining_weight,
    )
    target = F.least(capacity, F.zeroifnull(F.max("rate").over(global_window)) * weight)
    return sources_df.withColumn("rate", rate).withColumn("target", target).drop("rate")


def _invert_schedule_integral(area: Column) -> Column:
    """Find the position where the cumulative integral reaches ``area`` by solving a quadratic within one segment."""

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = area - segment["area"]
        weight_at_position = F.sqrt(
            F.greatest(
                segment["weight"] ** 2 + 2 * segment["slope"] * remaining_area,
                F.lit(0.0),
            )
        )
        return segment["start"] + 2 * remaining_area / (
            segment["weight"] + weight_at_position
        )

    return let(
        F.element_at(
            F.filter("schedule.stretches", lambda segment: segment["area"] < area), -1
        ),
        solve_in_segment,
    )
