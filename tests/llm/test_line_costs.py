import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import edit_distance, line_dedup
from skytally.llm.batches import GOLDEN, lengths_to_offsets, hash_integers
from skytally.llm.frames import scratch_tables
from skytally.llm.packs import map_packs, n_values, pack_batches
from skytally.llm.passages import Passages
from skytally.llm.simhash import normalize_lines
from tests.llm.corpus import documents, prose, replace_random_words


def build_pair_inputs(texts):
    char_buckets = edit_distance.bucket_code_points(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    )
    return (
        char_buckets,
        lengths_to_offsets(list(map(len, texts))),
        np.arange(len(texts)).reshape(-1, 2).T,
    )


def refuse(*_):
    pytest.fail("a cheaper test should have decided")


def test_dissimilar_lines_with_common_phrase_skip_banded_edit_distance(monkeypatch):
    monkeypatch.setattr(edit_distance, "_stay_in_band", refuse)
    texts = [f"{prose(i, 150, 150)[:500]} {prose('common', 8, 8)}" for i in range(200)]
    assert not edit_distance.may_be_within(
        *build_pair_inputs(texts), np.full(100, len(texts[0]) // 5)
    ).any()


def test_lines_with_few_edits_skip_full_edit_distance(monkeypatch):
    monkeypatch.setattr(edit_distance, "edit_distance", refuse)
    # The line and its variants are synthetic test data.
    text = prose(0, 100, 100)
    assert all(
        edit_distance.are_similar(text, replace_random_words(text, seed, 2), 0.8)
        for seed in range(20)
    )


@pytest.mark.parametrize("n_chars", [5, 62, 63, 64, 126, 400])
def test_shifted_lines_at_max_distance_pass_prefilters(n_chars):
    # The texts and their corrupted variants are synthetic test data.
    rng, texts = random.Random(n_chars), []
    for _ in range(300):
        text = "".join(rng.choices("abcdefgh ", k=n_chars))
        n_trimmed, n_prefix, n_suffix = (
            rng.randint(0, n_chars // 8 + 1) * rng.randint(0, 1) for _ in range(3)
        )
        trimmed = rng.choice([text[n_trimmed:], text[: n_chars - n_trimmed]])
        texts += rng.sample([text, "x" * n_prefix + trimmed + "y" * n_suffix], 2)
    distances = np.array(
        list(map(edit_distance.edit_distance, texts[::2], texts[1::2]))
    )
    assert edit_distance.may_be_within(*build_pair_inputs(texts), distances).all()


def test_batched_signatures_match_reference_implementation():
    def hash_ngrams(text, width):
        ngrams = (text[start : start + width] for start in range(len(text) - width + 1))
        sums = [
            sum(ord(char) * int(GOLDEN) ** i for i, char in enumerate(ngram)) % 2**64
            for ngram in ngrams
        ]
        return sorted(
            (hash_integers(np.array(sums, np.uint64)) >> np.uint64(24)).tolist()
        )

    normalized = normalize_lines(
        pa.array(["é", "日本", "aaaaaaaa", *(prose(i, 200, 200) for i in range(40))])
    )
    passages = Passages(normalized)
    texts = [encoded[:-1].decode() for encoded in normalized.to_pylist()]
    for text, sketch, keys in zip(
        texts, passages.sketches(0.8), passages.keys(0.8).to_pylist()
    ):
        ngram_counts = Counter(hash_ngrams(text, min(len(text), 4)))
        features = hash_integers(
            np.array([ngram + i for ngram, n in ngram_counts.items() for i in range(n)])
        ).view(np.int64)
        votes = (-1.0) ** np.bitwise_count(features[:, None] & np.arange(512))
        weights = (
            np.where(features & 512, 1, -1) * np.r_[1.5, np.ones(len(features) - 1)]
        )
        assert (np.unpackbits(sketch) == (weights @ votes > 0)).all()
        if len(text) > 512:
            assert keys == sorted(set(hash_ngrams(text, 14)))[:32]


def test_packed_rows_round_trip(spark):
    schema = pa.schema(
        {"id": pa.int64(), "text": pa.binary(), "keys": pa.list_(pa.int32())}
    )
    table = pa.table(
        [[1, None, 3], [b"a", b"", None], [[-5, 2**31 - 1], [], [7]]], schema=schema
    )
    with scratch_tables(spark) as materialize:
        packed_df = materialize(
            pack_batches(spark.createDataFrame(table).coalesce(1), iter, schema)
        )
        assert [n for (n,) in packed_df.select(n_values("keys")).collect()] == [3]
        unpacked_df = map_packs(
            packed_df, schema, iter, "id bigint, text binary, keys array<int>"
        )
        assert unpacked_df.toArrow().to_pylist() == table.to_pylist()


def test_fetches_lines_once_for_both_candidate_searches(spark, monkeypatch):
    calls = []
    original_fetch = line_dedup._fetch_lines
    monkeypatch.setattr(
        line_dedup,
        "_fetch_lines",
        lambda *args: calls.append(args) or original_fetch(*args),
    )
    # The line and its variant are synthetic test data.
    text = prose(0, 40, 40)
    deduped_df = line_dedup.drop_repeated_lines(
        documents(spark, enumerate([text, replace_random_words(text, 0, 1)]))
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0] and len(calls) == 1
