import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytally.llm import line_dedup, linking
from skytally.llm.frames import scratch_tables
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import (
    documents,
    brute_force_components,
    prose,
    replace_random_words,
)


def test_dissimilar_lines_in_large_bucket_are_loaded_once_per_comparison_stage(
    spark, monkeypatch
):
    n_loaded = spark.sparkContext.accumulator(0)

    def linked_groups_spy(members, fetch, compare, *args):
        single_bucket_df = members.withColumn("bucket", F.lit(0)).distinct()
        return linking.linked_groups(
            single_bucket_df,
            fetch,
            lambda rows: n_loaded.add(len(rows)) or compare(rows),
            *args,
        )

    monkeypatch.setattr(line_dedup, "linked_groups", linked_groups_spy)
    # The lines and their variants are synthetic test data.
    originals = [f"{prose('common', 15, 15)} {prose(i, 20, 20)}" for i in range(900)]
    lines = originals + [
        replace_random_words(text, text, 1) for text in originals[:100]
    ]
    deduped_df = line_dedup.drop_repeated_lines(documents(spark, enumerate(lines)))
    assert {row.doc_id for row in deduped_df.collect()} == set(range(len(originals)))
    assert len(lines) < n_loaded.value < 2.1 * len(lines)


def test_bucket_over_tile_byte_limit_is_split_without_losing_links(spark):
    class DistanceComparator(linking.PairComparator):
        def __init__(self, batch):
            self.values = batch["node"].to_numpy()

        def screen(self, row, candidates):
            assert len(candidates) < 50 or self.values[row] == min_node
            return candidates[abs(self.values[candidates] - self.values[row]) <= 5]

    nodes = random.Random(0).sample(range(800), 200)
    min_node = min(nodes)
    with scratch_tables(spark) as materialize:
        members = make_df(
            spark, [(0, node) for node in nodes], "bucket bigint, node bigint"
        )
        labels_df = linking.linked_groups(
            members,
            lambda df: df,
            DistanceComparator,
            materialize,
            F.lit(linking.TILE_BYTES // 20),
        )
        groups = brute_force_components(nodes, lambda a, b: abs(a - b) <= 5)
        assert dict(collect_tuples(labels_df)) == {
            node: min(group) for group in groups for node in group if node != min(group)
        }


@pytest.mark.parametrize("middle", [150, 80], ids=["one side", "two sides"])
def test_bulk_linking_matches_pairwise_linking(monkeypatch, middle):
    monkeypatch.setattr(linking, "BULK_PAIRS", 100)
    monkeypatch.setattr(line_dedup, "GRID_PAIRS", 1000)
    # The lines and their variants are synthetic test data.
    lines = [
        replace_random_words(prose(size, size, size), i, i * size // 90)
        for i in range(30)
        for size in (3, 9, 17, 40, 90)
    ]
    (batch,) = line_dedup._recompute_signatures(
        [pa.record_batch({"line": lines})], line_dedup.DEFAULT_SIMHASH
    )
    similarity = line_dedup._LineSimilarity(batch, line_dedup.DEFAULT_SIMHASH)
    row_indices = range(len(lines))

    def is_linked(pair):
        return line_dedup._LineSimilarity(
            batch.take(pair), line_dedup.DEFAULT_SIMHASH
        ).links([(0, 1, 2)], pair)

    def find_components(links):
        return sorted(
            map(
                sorted,
                brute_force_components(
                    row_indices, lambda a, b: (a, b) in links or (b, a) in links
                ),
            )
        )

    pairs = [
        (a, b)
        for a, b in combinations(row_indices, 2)
        if middle == len(lines) or a < middle <= b
    ]
    expected = find_components({pair for pair in pairs if is_linked(np.array(pair))})
    assert 5 < len(expected) < 100
    assert (
        find_components(
            set(similarity.links([(0, middle, len(lines))], np.array(row_indices)))
        )
        == expected
    )
