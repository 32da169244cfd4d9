import gc

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import line_dedup, packs, passage_join, passages
from skytally.llm.simhash import normalize_lines
from tests.llm.corpus import prose

ID_SCHEMA = pa.schema({"id": pa.int64()})


def test_map_packs_prefetches_input_before_yielding(spark, monkeypatch):
    packed_df = packs.pack_batches(spark.range(0, 30, 1, 3), iter, ID_SCHEMA)
    input_batches = iter(packed_df.toArrow().to_batches(1))
    monkeypatch.setattr(
        packs, "map_batches", lambda _, task, schema: task(input_batches)
    )
    output_batches = packs.map_packs(packed_df, ID_SCHEMA, iter, "id bigint")
    first_batch = next(output_batches)
    assert next(input_batches, None) is None
    assert pa.concat_batches([first_batch, *output_batches])["id"].to_pylist() == list(
        range(30)
    )


def test_prefetch_respects_byte_limit_and_preserves_order(monkeypatch):
    batches = [pa.record_batch({"id": [i]}) for i in range(20)]
    monkeypatch.setattr(packs, "READ_AHEAD_BYTES", 3 * batches[0].nbytes)
    fetched, yielded = [], []
    for batch in packs.prefetch_batches(
        fetched.append(batch) or batch for batch in batches
    ):
        yielded.append(batch)
        assert len(fetched) - len(yielded) <= 3
    assert yielded == batches


def test_map_packs_excludes_loaded_modules_from_garbage_collection(spark):
    def count_tracked_modules(batches):
        n_modules = sum(obj is vars(np) or obj is vars(pa) for obj in gc.get_objects())
        return (pa.record_batch({"n": [n_modules]}) for _ in batches)

    packed_df = packs.pack_batches(spark.range(0, 30, 1, 1), iter, ID_SCHEMA)
    assert [
        n
        for (n,) in packs.map_packs(
            packed_df, ID_SCHEMA, count_tracked_modules, "n bigint"
        ).collect()
    ] == [0]


def test_only_borderline_pairs_are_prefiltered_per_join_key(monkeypatch):
    pair_counts = []
    prefilter = passage_join.may_be_within
    monkeypatch.setattr(
        passage_join,
        "may_be_within",
        lambda *args: pair_counts.append(len(args[3])) or prefilter(*args),
    )
    # The line, its variant and its rotation are synthetic test data.
    text = prose(0, 40, 40)[:100]
    lines = [text, f"{text}s", f"{text[55:]} {text[:30]} {prose(1, 10, 10)[:20]}"]
    docs = pa.record_batch({"doc_id": range(3), "text_hash": range(3), "text": lines})
    (signatures,) = line_dedup._compute_line_signatures(
        [docs], line_dedup.DEFAULT_SIMHASH
    )
    keyed_batch = signatures.take(np.arange(3 * 30) % 3).append_column(
        "key", pa.array(np.arange(3 * 30) // 3)
    )
    candidate_sets = passage_join._find_candidate_sets(keyed_batch, 0.8)
    assert (
        set(candidate_sets["node"].to_pylist())
        == set(signatures["node"][:2].to_pylist())
        and len(candidate_sets["bucket"].unique()) == 1
    )
    assert sum(pair_counts) == 2 * 30


@pytest.mark.parametrize("n_sorted", [1, 32, 56])
def test_partial_hash_sort_gives_same_keys_as_full_sort(monkeypatch, n_sorted):
    repetitive_lines = [f"{prose(i, i, i)} " * 200 for i in range(1, 15)]
    normalized = normalize_lines(
        pa.array(
            [
                "é",
                "a" * 30_000,
                *repetitive_lines,
                *(prose(i, i, i) for i in range(1, 200)),
            ]
        )
    )
    monkeypatch.setattr(passages, "SORTED_PER_LINE", 1_000_000)
    expected = passages.Passages(normalized).keys(0.8)
    monkeypatch.setattr(passages, "SORTED_PER_LINE", n_sorted)
    assert passages.Passages(normalized).keys(0.8) == expected


def test_rounds_task_count_down_to_avoid_small_final_wave():
    assert [
        passage_join._round_to_task_waves(n, 6) for n in (1, 5, 6, 7, 11, 25, 29, 603)
    ] == [1, 5, 6, 6, 11, 24, 29, 600]
