import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.llm import line_dedup
from skytally.llm.edit_distance import are_similar, edit_distance
from skytally.llm.line_dedup import (
    CROWD_SETTING,
    DEFAULT_SIMHASH,
    SimHashSettings,
    dedup_lines,
    drop_repeated_lines,
)
from skytally.llm.linking import TILE_NODES_SETTING
from skytally.llm.simhash import normalize_lines, compute_simhashes
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    brute_force_components,
    prose,
    replace_random_words,
    with_conflicting_columns,
    words,
)


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def normal_form(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def line(seed, n_words=40):
    return prose(seed, n_words, n_words)


def signature_blocks(lines):
    bits = compute_simhashes(normalize_lines(pa.array(lines)), 64, 0.2, 10, 25)
    return bits[:, 64:].reshape(len(lines), 10, 25) @ (1 << np.arange(25))


@settings(deadline=None)
@given(
    st.text("abé ", max_size=150),
    st.lists(st.tuples(st.integers(0, 150), st.text("abé", max_size=9)), max_size=6),
)
def test_edit_similarity_is_exact(text, edits):
    edited = text
    for position, inserted in edits:
        edited = edited[:position] + inserted + edited[position + 3 :]
    distance = reference_edit_distance(text, edited)
    assert edit_distance(text, edited) == distance
    assert are_similar(text, edited, 0.8) == (
        5 * distance <= max(len(text), len(edited))
    )


@settings(deadline=None)
@given(st.lists(st.text("aBÉ7日 _.—\t\u00a0"), min_size=1))
def test_normalization_and_signatures_are_independent_of_adjacent_lines(lines):
    normalized = normalize_lines(pa.array(lines)).to_pylist()
    assert [encoded.decode() for encoded in normalized] == [
        normal_form(line) and f"{normal_form(line)} " for line in lines
    ]
    if non_empty := list(filter(None, normalized)):
        per_line_signatures = [
            compute_simhashes(pa.array([encoded]), 70, 0.2, 10, 25)[0]
            for encoded in non_empty
        ]
        assert (
            compute_simhashes(pa.array(non_empty), 70, 0.2, 10, 25)
            == per_line_signatures
        ).all()


def test_unrelated_lines_differ_in_half_of_their_bits():
    for n_words in (2, 30, 700):
        normalized = normalize_lines(
            pa.array([line(seed, n_words) for seed in range(100)])
        )
        for bits in np.hsplit(compute_simhashes(normalized, 320, 0.2, 10, 32), 2):
            assert (
                0.47 < bits.mean() < 0.53
                and 0.4 < (bits[1:] != bits[:-1]).mean() < 0.53
            )


@pytest.mark.parametrize("n_words", [8, 10, 17, 26, 75, 400])
def test_any_single_word_replacement_preserves_a_signature_block(n_words):
    tokens = words(n_words, n_words)
    edited = [" ".join([*tokens[:i], "yy", *tokens[i + 1 :]]) for i in range(n_words)]
    assert (
        (signature_blocks(edited) == signature_blocks([" ".join(tokens)]))
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("template", ["the key is now {0}{0}{0}", "{0:.4} to the city"])
def test_leave_one_out_blocks_do_not_skew_buckets_for_dissimilar_lines(template):
    fillers = {
        "".join(random.Random(seed).choices(string.ascii_lowercase, k=9))
        for seed in range(2000)
    }
    for block in signature_blocks(
        [template.format(filler) for filler in sorted(fillers)]
    ).T:
        assert np.unique(block, return_counts=True)[1].max() < len(fillers) / 20


def test_removed_lines_match_brute_force(spark, with_settings, no_broadcasts):
    with_settings({CROWD_SETTING: "25", TILE_NODES_SETTING: "10"})
    simhash_settings = SimHashSettings(n_blocks=6, block_bits=8, max_sketch_distance=20)
    lines = [replace_random_words(line(i % 5), i, i % 16) for i in range(120)] + [
        replace_random_words(line(0), i, 1) for i in range(60)
    ]

    def are_linked(a, b):
        return are_similar(normal_form(lines[a]), normal_form(lines[b]), 0.8)

    representatives = set(
        map(min, brute_force_components(range(len(lines)), are_linked))
    )
    line_ids_by_doc = np.arange(len(lines)).reshape(-1, 4).tolist()
    docs = documents(
        spark,
        [
            (doc_id, "\n".join(lines[k] for k in line_ids))
            for doc_id, line_ids in enumerate(line_ids_by_doc)
        ],
    )
    expected = [
        (
            doc_id,
            "\n".join(lines[k] for k in line_ids if k in representatives),
            [k % 4 for k in line_ids if k not in representatives],
        )
        for doc_id, line_ids in enumerate(line_ids_by_doc)
    ]
    assert 5 < len(representatives) < 60
    assert_same_rows(
        dedup_lines(docs, simhash_settings).select("doc_id", "text", "removed_lines"),
        expected,
    )


def test_defaults_remove_most_near_duplicates_and_keep_distinct_lines(spark):
    originals = [f"{line(i, 60)} Posted 2020-01-01" for i in range(200)]
    edits = {
        "case and punctuation": (1.0, lambda text: text.upper().replace(" ", " - ")),
        "date": (1.0, lambda text: text.replace("2020-01-01", "1999-12-31")),
        "typo": (0.99, lambda text: f"{text[:100]}y{text[101:]}"),
        "word": (0.99, lambda text: replace_random_words(text, text, 1)),
        "added word": (
            0.85,
            lambda text: text[:200] + text[200:].replace(" ", " indeed ", 1),
        ),
    }
    docs = [
        originals,
        *([edit(text) for text in originals] for _, edit in edits.values()),
    ]
    docs.append([" ".join(reversed(text.split())) for text in originals])
    deduped_df = dedup_lines(
        documents(spark, enumerate(map("\n".join, docs))), DEFAULT_SIMHASH
    )
    removed_from_originals, *removed_per_edit, removed_from_reversed = (
        n
        for _, n in sorted(
            collect_tuples(deduped_df.select("doc_id", F.size("removed_lines")))
        )
    )
    assert removed_from_originals == removed_from_reversed == 0
    assert all(
        n >= min_recall * len(originals)
        for n, (min_recall, _) in zip(removed_per_edit, edits.values())
    ), removed_per_edit


def test_defaults_remove_short_lines_with_one_replaced_word(spark):
    originals = [line(i, 8 + i % 12) for i in range(300)]
    texts = [
        "\n".join(originals),
        "\n".join(replace_random_words(text, text, 1) for text in originals),
    ]
    removed_counts_df = dedup_lines(documents(spark, enumerate(texts))).select(
        "doc_id", F.size("removed_lines")
    )
    (_, removed_from_originals), (_, removed_from_edited) = sorted(
        collect_tuples(removed_counts_df)
    )
    assert removed_from_originals == 0 and removed_from_edited >= 0.9 * len(originals)


def with_added_word(text, rng):
    tokens = text.split(" ")
    tokens.insert(rng.randrange(len(tokens) + 1), rng.choice(["also", "then", "so"]))
    return " ".join(tokens)


def with_typos(text, rng, n_typos):
    for position in sorted(rng.sample(range(len(text)), n_typos), reverse=True):
        text = (
            text[:position]
            + rng.choice(["", "y", f"y{text[position]}"])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("crowd", ["20000", "20"])
def test_defaults_match_brute_force_edit_similarity(
    spark, with_settings, monkeypatch, crowd
):
    with_settings({CROWD_SETTING: crowd})
    monkeypatch.setattr(line_dedup, "KEYS_PER_PASS", 10_000, raising=False)
    # The lines and their misspellings are synthetic test data.
    rng, lines = random.Random(0), []
    for n_chars in (30, 50, 100, 200, 600):
        for i in range(15):
            text = line(f"{n_chars} {i}", 150)[:n_chars]
            lines += [
                text,
                with_added_word(text, rng),
                replace_random_words(text, i, 2),
                with_typos(text, rng, n_chars // 15),
            ]
    for n_chars in range(5, 27):
        text = line(n_chars)[:n_chars]
        lines += [text, with_typos(text, rng, n_chars // 5)]
    lines += [
        with_added_word(replace_random_words(line("common"), i, 2), rng)
        for i in range(30)
    ]
    normalized = list(map(normal_form, lines))
    representatives = set(
        map(
            min,
            brute_force_components(
                range(len(lines)),
                lambda a, b: are_similar(normalized[a], normalized[b], 0.8),
            ),
        )
    )
    deduped_df = drop_repeated_lines(documents(spark, enumerate(lines)))
    assert {row.doc_id for row in deduped_df.collect()} == representatives


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, "Menu\n\n***\nmenu!\r\n***\nA\n"),
        (None, "MENU\nown line"),
        (61, "menu\n"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    deduped_df = drop_repeated_lines(docs)
    results = deduped_df.collect()
    assert deduped_df.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(results)
    expected = [row[:2] for row in EDGE_CASE_ROWS[:-1]] + [
        (60, "Menu\n\n***\n***\n"),
        (None, "own line"),
    ]
    assert_same_rows([row[:2] for row in results], expected)
    assert all(row.n_chars == len(row.text) for row in results if row.text is not None)


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
