import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import shingles
from skytally.llm.batches import hash_integers
from skytally.llm.frames import scratch_tables
from skytally.llm.linking import TILE_NODES_SETTING
from skytally.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from skytally.llm.weighted_minhash import WeightedSampler, weighted_jaccard
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    assert_conflicting_columns_preserved,
    documents,
    brute_force_components,
    get_physical_plan,
    prose,
    replace_random_words,
    with_conflicting_columns,
)


def shingle_counts(text):
    tokens = WORD.findall(text.lower())
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def brute_force_classes(texts):
    term_freqs = list(map(shingle_counts, texts))
    doc_freqs = Counter(shingle for counts in term_freqs for shingle in counts)
    idf = {
        shingle: math.sqrt(1 + math.log(len(texts) / max(n, 2)))
        for shingle, n in doc_freqs.items()
    }
    weights = [
        Counter(
            {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()}
        )
        for counts in term_freqs
    ]

    def are_near_duplicates(a, b):
        return (weights[a] & weights[b]).total() >= 0.8 * (
            weights[a] | weights[b]
        ).total()

    return brute_force_components(range(len(texts)), are_near_duplicates)


@pytest.mark.parametrize("n_elements", [1, 30, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_elements):
    rng = np.random.default_rng(n_elements)
    sampler = WeightedSampler(200)
    errors = []
    for seed in range(25):
        elements = np.sort(hash_integers(np.arange(n_elements), seed))
        left, right = (
            (elements, rng.uniform(0.5, scale, n_elements)) for scale in (3, 6)
        )
        exact = (
            np.minimum(left[1], right[1]).sum() / np.maximum(left[1], right[1]).sum()
        )
        assert weighted_jaccard(left, [right, left]) == pytest.approx([exact, 1])
        errors.append((sampler(*left) == sampler(*right)).mean() - exact)
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.13


def test_clusters_match_brute_force(spark, with_settings, no_broadcasts):
    with_settings({TILE_NODES_SETTING: "8"})
    originals = [prose(seed, 200) for seed in range(12)]
    texts = [
        *originals,
        *(replace_random_words(text, i, i + 1) for i, text in enumerate(originals)),
    ]
    texts += [
        replace_random_words(originals[0], seed, 1 + seed % 7) for seed in range(50)
    ] + [originals[1].upper()] * 20
    texts += [f"{prose('boilerplate', 100)} {prose(-i, 25)}" for i in range(1, 21)]
    for step in range(6):
        texts.append(replace_random_words(texts[-1] if step else originals[2], step, 2))

    rows = cluster_near_duplicates(documents(spark, enumerate(texts))).collect()
    clusters = defaultdict(set)
    for row in rows:
        clusters[row.class_id].add(row.doc_id)
    assert set(map(frozenset, clusters.values())) == brute_force_classes(texts)
    assert all(
        row[1:]
        == (min(ids := clusters[row.class_id]), len(ids), row.doc_id == min(ids))
        for row in rows
    )
    assert len(texts) - 1 in clusters[2]


@pytest.mark.parametrize("n_broadcast", [1, 600])
def test_clusters_are_independent_of_shingle_broadcast_limit(
    spark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(shingles, "MAX_FREQUENT_SHINGLES", n_broadcast)
    texts = [f"{prose('template', 500)} {prose(f'own {i}', 55)}" for i in range(20)]
    texts += [
        replace_random_words(texts[0], 0, 1),
        *[prose("copied")] * 40,
        *(prose(i, 30) for i in range(20)),
    ]
    clusters = defaultdict(set)
    for row in cluster_near_duplicates(documents(spark, enumerate(texts))).collect():
        clusters[row.class_id].add(row.doc_id)
    assert set(map(frozenset, clusters.values())) == brute_force_classes(texts)
    assert clusters[0] == {0, 20}


def test_frequent_shingles_are_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(shingles, "MAX_FREQUENT_SHINGLES", 300)
    texts = [
        f"{prose(i % 7, 12)} {prose(i % 7, 12)} {prose(f'x{i % 30}', 12)} {prose(-i, 9)}"
        for i in range(90)
    ]
    with scratch_tables(spark) as materialize:
        result = shingles.compute_document_frequencies(
            documents(spark, enumerate(texts)).repartition(3), 5, materialize
        )
    doc_indices, hashes = shingles.hash_shingles(pa.array(texts), 5)
    doc_freqs = Counter(shingle for _, shingle in set(zip(doc_indices, hashes)))
    assert result[:2] == (90, len(hashes) / 300) and 0 < len(result.shingles) < len(
        doc_freqs
    )
    expected = {shingle: n for shingle, n in doc_freqs.items() if n > result.rare}
    assert dict(zip(result.shingles, result.counts)) == expected


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (None, "A"), (70, "a b"), (71, "b a")])
    )
    deduped_df = drop_near_duplicates(docs)
    rows = deduped_df.collect()
    assert deduped_df.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(rows)
    expected_ids = [0, *range(4, 11), None, 50, 50, -(2**63), 70, 71]
    assert_same_rows(
        [(row.doc_id,) for row in rows], [(doc_id,) for doc_id in expected_ids]
    )


def test_drops_duplicate_rows_before_shuffling_text(spark, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = drop_near_duplicates(
        documents(spark, [(1, prose(1))] * 300 + [(2, prose(1)), (3, prose(3))])
    )
    plan = get_physical_plan(deduped_df)
    assert re.search(
        r"Exchange hashpartitioning\(identity.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert_same_rows(deduped_df.select("doc_id"), [(1,), (3,)])


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
