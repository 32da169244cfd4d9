import random

import pytest
from pyspark.sql import functions as F

from skytally.llm.frames import scratch_tables
from skytally.llm.linking import (
    TASK_LINKS_SETTING,
    TILE_NODES_SETTING,
    PairComparator,
    linked_groups,
)
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import brute_force_components

MEMBERS_SCHEMA = "bucket bigint, node bigint"


def group_by_gap(spark, members, max_gap):
    """Link numbers at most ``max_gap`` apart within each bucket and return component labels and the comparison count."""
    n_comparisons = spark.sparkContext.accumulator(0)

    class DistanceComparator(PairComparator):
        def __init__(self, batch):
            self.values = batch["value"].to_numpy()

        def screen(self, row, candidates):
            n_comparisons.add(len(candidates))
            return candidates[
                abs(self.values[candidates] - self.values[row]) <= max_gap
            ]

    with scratch_tables(spark) as materialize:
        members_df = make_df(spark, members, MEMBERS_SCHEMA)
        labels_df = linked_groups(
            members_df,
            lambda nodes: nodes.withColumn("value", F.col("node")),
            DistanceComparator,
            materialize,
        )
        return dict(collect_tuples(labels_df)), n_comparisons.value


@pytest.mark.parametrize(
    "settings",
    [{}, {TILE_NODES_SETTING: "7", TASK_LINKS_SETTING: "150"}],
    ids=["whole", "tiled"],
)
def test_finds_all_links_within_each_bucket(spark, with_settings, settings):
    with_settings({**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(3)
    buckets = [
        set(rng.sample(range(-300, 300), size)) for size in (1, 2, 3, 40, 90, 150)
    ] + [{900, 950, 951}]
    labels, _ = group_by_gap(
        spark,
        [(i, node) for i, bucket in enumerate(buckets) for node in bucket],
        max_gap=5,
    )
    groups = brute_force_components(
        set().union(*buckets),
        lambda a, b: abs(a - b) <= 5 and any({a, b} <= bucket for bucket in buckets),
    )
    assert labels == {
        node: min(group) for group in groups for node in group if node != min(group)
    }


def test_comparison_count_is_linear_for_many_duplicates_with_few_outliers(spark):
    nodes = [*range(5000), 10**6, 2 * 10**6]
    labels, n_comparisons = group_by_gap(
        spark, [(0, node) for node in nodes], max_gap=5000
    )
    assert labels == dict.fromkeys(range(1, 5000), 0)
    assert n_comparisons < 4 * len(nodes)
