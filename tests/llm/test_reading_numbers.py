import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytally.llm.curriculum import Schedule, build_training_order, with_sample_index
from skytally.operators.joins import BROADCAST_ROWS_SETTING
from skytally.storage.workspace import written
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def test_sample_index_of_stored_mix_follows_training_order(spark, many_tasks):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, prose(i, 20 + i), "ab"[i % 2]) for i in range(200)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumns(
        dict.fromkeys(("file", "_metadata"), F.lit("own"))
    )
    mix_df = build_training_order(docs, (Schedule((0, 4)), Schedule((3, 1))))
    indexed_df = with_sample_index(written(mix_df))
    sorted_rows = sorted(indexed_df.collect(), key=lambda row: row.reading_no)
    assert list(map(tuple, sorted_rows)) == [
        (*row, i) for i, row in enumerate(mix_df.collect())
    ]
    assert_conflicting_columns_preserved(sorted_rows)
    assert_no_python_udfs(indexed_df)
    assert "partitioning(" not in get_physical_plan(indexed_df)


@pytest.mark.parametrize("max_broadcast_rows", ["0", "10"])
def test_part_files_sort_numerically_beyond_zero_padding(
    spark, tmp_path, with_settings, max_broadcast_rows
):
    with_settings({BROADCAST_ROWS_SETTING: max_broadcast_rows})
    for part_number, ids in ((7, [0]), (99_999, [1, 2, 3]), (100_000, [4, 5])):
        pq.write_table(
            pa.table({"doc_id": ids, "reading_no": [-1] * len(ids)}),
            tmp_path / f"part-{part_number:05d}",
        )
    indexed_df = with_sample_index(spark.read.parquet(str(tmp_path)))
    assert sorted(map(tuple, indexed_df.collect())) == [(i, i) for i in range(6)]


def test_sample_index_of_in_memory_and_empty_tables(spark):
    assert [
        row.reading_no
        for row in with_sample_index(documents(spark, [(1, "a")])).collect()
    ] == [None]
    assert with_sample_index(written(documents(spark, []))).count() == 0
