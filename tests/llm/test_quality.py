from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import queries
from skytally.llm.quality import (
    LabelingRule,
    fit_label_model,
    score_quality,
    filter_by_quality,
)
from skytally.llm.text_signals import measure, with_signals
from tests.helpers import assert_same_rows, load
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = ["a ", "a a a ", "é#", "\n", "\t", "\u00a0"]


def brute_force(text):
    text = text or ""
    tokens = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_signals_match_brute_force(texts):
    signals = measure(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in signals] == list(
        map(brute_force, texts)
    )


def test_computes_signals_and_scores_for_edge_case_rows(spark):
    scored_rows = score_quality(
        with_signals(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    ).collect()
    assert_conflicting_columns_preserved(scored_rows)
    counts = [
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in scored_rows
    ]
    assert_same_rows(
        counts, [(doc_id, *brute_force(text)) for doc_id, text, _ in EDGE_CASE_ROWS]
    )
    assert all(
        row.kept == (row.n_words >= 20) != row.base_failed for row in scored_rows
    )


def test_accuracies_are_learned_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = (0.95, 0.85, 0.7, 0.55)
    true_labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    votes = {
        f"vote_{i}": np.where(
            rng.random(len(true_labels)) < accuracy, true_labels, -true_labels
        )
        * (rng.random(len(true_labels)) < 0.8)
        for i, accuracy in enumerate(accuracies)
    }
    model = fit_label_model(
        spark.createDataFrame(pa.table(votes)),
        [LabelingRule(v, f"{v} < 0", f"{v} > 0") for v in votes],
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_filter_drops_junk_and_tolerates_single_negative_vote(spark):
    # Synthetic, deliberately corrupted text.
    junk = [
        " | ".join(words(1, 80)),
        "$$$ ".join(words(2, 80)),
        "!! ".join(words(3, 80)).upper(),
        "the " * 90,
    ]
    clean = [prose(seed) for seed in range(40)] + [prose("short", 25)]
    docs = with_conflicting_columns(documents(spark, enumerate(clean + junk)))
    filtered_df = filter_by_quality(docs)
    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs.dtypes and sorted(
        row.text for row in rows
    ) == sorted(clean)
    assert_conflicting_columns_preserved(rows)


def test_predictions_match_held_out_labels(spark, large_dir):
    predictions = (
        queries.get_quality_scores(spark, large_dir).drop("quality").toPandas()
    )
    labeled = predictions[~predictions.base_failed].merge(
        load(large_dir, "labels"), on="doc_id"
    )
    assert labeled[labeled.quality == 1].kept.mean() > 0.995
    assert labeled[labeled.quality == 0].kept.mean() < 0.01
    assert not predictions[predictions.base_failed].kept.any()


def test_empty_table_and_too_many_rules(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="ways"):
        fit_label_model(spark.range(1), [LabelingRule("any", "id < 0", "id > 0")] * 13)
