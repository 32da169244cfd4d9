import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytally.llm import queries
from skytally.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    read_documents,
    with_conflicting_columns,
)

POINTS_SCHEMA = "doc_id bigint, x double, y double, n_bytes bigint"


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_shards_are_balanced_by_size(spark, mission_dir):
    result = queries.get_shard_assignments(spark, mission_dir)
    assert_no_python_udfs(result)
    assignments = result.toPandas()
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_documents(mission_dir)
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        list(zip(assignments.doc_id, assignments["size"], assignments.text_crc32)),
        expected,
    )
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(24))
        and (sizes - sizes.mean()).abs().max() <= assignments["size"].max()
    )
    assert_contiguous_slots(assignments)


def test_shards_match_recursive_bisection(spark, many_tasks):
    rng = random.Random(2)
    points = [(0, 0.0, 0.0, 1), (1, 1.0, 1.0, 1)]
    coordinates = zip(*(rng.sample(range(1, 10_000), 400) for _ in "xy"))
    points += [
        (i, x / 1e4, (y / 1e4) ** 0.5, rng.randint(1, 10**6))
        for i, (x, y) in enumerate(coordinates, 2)
    ]

    def split_into_leaves(subset, n_leaves):
        if n_leaves == 1:
            return [subset]
        axis = max(
            (1, 2),
            key=lambda axis: max(p[axis] for p in subset)
            - min(p[axis] for p in subset),
        )
        subset, target_left_bytes = (
            sorted(subset, key=lambda p: p[axis]),
            sum(p[3] for p in subset) * (n_leaves // 2) / n_leaves,
        )
        split_index = min(
            range(len(subset)),
            key=lambda i: abs(sum(p[3] for p in subset[:i]) - target_left_bytes),
        )
        return split_into_leaves(
            subset[:split_index], n_leaves // 2
        ) + split_into_leaves(subset[split_index:], n_leaves - n_leaves // 2)

    assignments = assign_shards(
        make_df(spark, points, POINTS_SCHEMA), F.col("n_bytes"), ["x", "y"], n_shards=7
    )
    expected = [
        (point[0], shard)
        for shard, leaf in enumerate(split_into_leaves(points, 7))
        for point in leaf
    ]
    assert_same_rows(assignments.select("doc_id", "shard"), expected)


def test_tied_coordinates_are_split_to_target_size_and_written_in_slot_order(
    spark, tmp_path
):
    edge_values = [None, float("nan"), float("inf"), -1e308, 1e308]
    points = make_df(
        spark,
        [
            (i, edge_values[i] if i < len(edge_values) else 5.0, None, 10)
            for i in range(600)
        ],
        POINTS_SCHEMA,
    )
    write_shards(
        assign_shards(points, F.col("n_bytes"), ["x", "y"], target_bytes=2000),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(200))


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "shard", F.lit("old")
    )
    assignments = assign_shards(
        docs, F.octet_length("text"), ["source", "doc_id"], n_shards=4
    ).toArrow()
    assert_same_rows(
        assignments.select(["doc_id", "text", "source"]), list(EDGE_CASE_ROWS)
    )
    assert_conflicting_columns_preserved(assignments.to_pylist())
    assert set(assignments["shard"].to_pylist()) <= set(range(4))
    assert_contiguous_slots(assignments.to_pandas())


def test_empty_table_and_invalid_arguments(spark):
    assert (
        assign_shards(documents(spark, []), F.lit(1), ["source"], n_shards=2).count()
        == 0
    )
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), F.lit(1), ["source"])
