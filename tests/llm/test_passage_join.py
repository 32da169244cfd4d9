import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import line_dedup, passage_join
from skytally.llm.batches import lengths_to_offsets
from skytally.llm.edit_distance import (
    are_similar,
    bucket_code_points,
    edit_distance,
    may_be_within,
)
from skytally.llm.frames import scratch_tables
from skytally.llm.passages import Passages, max_sketch_distances
from skytally.llm.simhash import normalize_lines
from tests.helpers import collect_tuples
from tests.llm.corpus import prose, replace_random_words


@pytest.mark.parametrize("lengths", [(1, 40), (50, 140), (300, 330)])
def test_banded_edit_distance_is_exact_at_threshold(lengths):
    # The texts and their edits are synthetic.
    rng, texts = random.Random(0), []
    for _ in range(200):
        text = edited = "".join(rng.choices("abc ", k=rng.randint(*lengths)))
        for pos in rng.choices(range(len(text)), k=rng.randint(1, 6)):
            edited = (
                edited[:pos]
                + "d" * rng.randint(1, 9)
                + edited[pos + rng.randint(0, 9) :]
            )
        texts += [text, edited]
    char_buckets = bucket_code_points(np.frombuffer("".join(texts).encode(), np.uint8))
    offsets = lengths_to_offsets(list(map(len, texts)))
    pairs = np.arange(len(texts)).reshape(-1, 2).T
    distances = np.array([edit_distance(texts[a], texts[b]) for a, b in pairs.T])
    assert may_be_within(char_buckets, offsets, pairs, distances).all()
    assert not may_be_within(char_buckets, offsets, pairs, distances - 1).any()


def test_line_variants_use_few_buckets_without_missing_similar_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(passage_join, "KEYS_PER_TASK", 2000)
    # The lines and their variants are synthetic.
    lines = sorted(
        {
            replace_random_words(prose(size, size, size), i, size // 10)
            for size in (12, 120)
            for i in range(80)
        }
    )
    docs = pa.record_batch(
        {"doc_id": range(len(lines)), "text_hash": range(len(lines)), "text": lines}
    )
    signatures = pa.Table.from_batches(
        line_dedup._compute_line_signatures([docs], line_dedup.DEFAULT_SIMHASH)
    )
    with scratch_tables(spark) as materialize:
        members = collect_tuples(
            passage_join.find_passage_bucket_members(
                spark.createDataFrame(signatures),
                np.empty(0, int),
                0.8,
                5000,
                materialize,
            )
        )
    assert np.median(list(Counter(node for _, node in members).values())) <= 2

    normalized = normalize_lines(pa.array(lines))
    passages = Passages(normalized)
    texts = [line[:-1].decode() for line in normalized.to_pylist()]
    keys = list(map(set, passages.keys(0.8).to_pylist()))
    sketches = passages.sketches(0.8)
    buckets = [
        {bucket for bucket, node in members if node == line_node}
        for line_node in signatures["node"].to_pylist()
    ]
    for a, b in combinations(range(len(lines)), 2):
        is_close = np.bitwise_count(
            sketches[a] ^ sketches[b]
        ).sum() <= max_sketch_distances(passages.n_chars[[a, b]].max())
        if is_close and keys[a] & keys[b] and not buckets[a] & buckets[b]:
            assert not are_similar(texts[a], texts[b], 0.8)


def test_keys_are_stored_in_four_bytes_and_shuffled_in_one_row_per_task():
    lines = [prose(i % 50, 40, 40) for i in range(200)]
    docs = pa.record_batch(
        {"doc_id": range(200), "text_hash": range(200), "text": lines}
    )
    (signatures,) = line_dedup._compute_line_signatures(
        [docs], line_dedup.DEFAULT_SIMHASH
    )
    columns = [signatures[name] for name in passage_join.KEY_COLUMNS]
    n_keys = len(Passages(normalize_lines(pa.array(lines))).keys(0.8).flatten())
    assert sum(column.flatten().nbytes for column in columns) == 4 * n_keys

    keyed = signatures.append_column("keys", columns[0])
    with_duplicates, without_duplicates = passage_join._partition_by_key(
        [keyed, keyed[:50]], np.empty(0, int), 3
    )
    assert (
        with_duplicates["task"].to_pylist() == [0, 1, 2]
        and with_duplicates.nbytes == without_duplicates.nbytes
    )
