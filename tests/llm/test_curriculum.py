from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm import queries
from skytally.llm.curriculum import Schedule, plan_curriculum, build_training_order
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    read_documents,
    with_conflicting_columns,
)

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, n_tokens bigint"


def expected_source_targets(sizes):
    """Allocate words by weights 5, 2, 1, capping each source at three epochs and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            exhausted := [
                source
                for source, weight in weights.items()
                if rate * weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in exhausted:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mixture(docs):
    """Assert that each source meets its target, given (source, text, size, source size, target, sampled words) rows."""
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for source, text, size, _, _, n_sampled in docs:
        assert size == len(WORD.findall(text or "")) and n_sampled <= 3 * size
        sizes[source] += size
        sampled_words[source] += n_sampled
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = expected_source_targets(sizes)
    assert all(
        row[3:5] == (sizes[row[0]], pytest.approx(targets[row[0]])) for row in docs
    )
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_mix_meets_targets_regardless_of_partitioning(
    spark, mission_dir, with_settings
):
    mix_df = queries.get_curriculum_mix(spark, mission_dir)
    assert_no_python_udfs(mix_df)
    rows = {row[0]: row for row in collect_tuples(mix_df)}
    assert_valid_mixture(
        [
            (doc["source"], doc["text"], *rows[doc["doc_id"]][1:5])
            for doc in read_documents(mission_dir)
        ]
    )
    with_settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        queries.get_curriculum_mix(spark, mission_dir), list(rows.values())
    )


def test_mix_sample_indices_match_training_order(spark, tmp_path, many_tasks):
    docs = documents(
        spark, [(i, "word " * (i % 7), "abc"[i % 3]) for i in [*range(90), 1, 1]]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mix_rows = queries.get_curriculum_mix(spark, str(tmp_path)).collect()
    samples = sorted(
        (int(index), row.doc_id)
        for row in mix_rows
        for index in row.reading_nos.split(",")
        if index
    )
    assert len(mix_rows) == 92
    ordered_rows = build_training_order(docs, queries.ANNEALING_SCHEDULES).collect()
    assert samples == list(enumerate(row.doc_id for row in ordered_rows))


def test_handles_edge_case_rows_and_exhausted_sources(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (99, " ", "wordless")])
    )
    planned = plan_curriculum(docs, queries.ANNEALING_SCHEDULES).collect()
    assert_conflicting_columns_preserved(planned)
    assert len(planned) == len(EDGE_CASE_ROWS) + 1
    assert_valid_mixture(
        [
            (
                r.source,
                r.text,
                r.size,
                r.source_size,
                r.target,
                r.size * len(r.positions),
            )
            for r in planned
        ]
    )
    ordered_df = build_training_order(docs, queries.ANNEALING_SCHEDULES)
    assert ordered_df.dtypes == docs.dtypes
    assert Counter(row.text for row in ordered_df.collect()) == Counter(
        r.text for r in planned for _ in r.positions
    )


def test_training_order_follows_schedules_at_every_step(spark, many_tasks):
    weights = {"rising": (0, 2), "pausing": (3, 0, 0, 3), None: (1,)}
    docs = make_df(
        spark,
        [(i, [*weights, "unwanted"][i % 4], 10) for i in range(2400)],
        TOKEN_COUNTS_SCHEMA,
    )
    schedules = {
        source: Schedule(source_weights) for source, source_weights in weights.items()
    }
    order = [
        row.source
        for row in build_training_order(docs, schedules, F.col("n_tokens")).collect()
    ]
    assert Counter(order) == dict.fromkeys(weights, 800)

    times = np.linspace(0, 1, 100_001)
    cumulative_targets = {
        source: np.cumsum(
            np.interp(times, np.linspace(0, 1, len(source_weights)), source_weights)
        )
        * 800
        / len(times)
        for source, source_weights in weights.items()
    }
    for source, cumulative_target in cumulative_targets.items():
        expected = np.interp(
            np.arange(1, len(order) + 1),
            sum(cumulative_targets.values()),
            cumulative_target,
        )
        assert (
            np.abs(np.cumsum([name == source for name in order]) - expected).max() < 1.5
        )


def test_empty_input_and_invalid_schedule(spark):
    assert (
        build_training_order(documents(spark, []), queries.ANNEALING_SCHEDULES).count()
        == 0
    )
    with pytest.raises(ValueError):
        Schedule((1, -1))
