from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skytally.llm import batches, queries
from skytally.llm.piece_lattice import build_suffix_array
from skytally.llm.sentence_pieces import (
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    read_vocabulary,
)
from skytally.llm.tokenizing import resolve_vocabulary_path
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    prose,
    read_documents,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    " " * 7,
    " " * 17,
    "▁",
    "\r",
    "\n",
    ";",
    "a",
    "aa",
    "=" * 30,
    "the",
    "ing",
    "é",
    "日本",
    "🧮",
    "\0",
    "1",
]


@pytest.fixture(scope="module")
def model_file():
    return resolve_vocabulary_path(queries.SENTENCE_PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def encode(model_file):
    return PieceEncoder(*read_vocabulary(model_file))


@settings(deadline=None)
@given(st.text("ab\0😀", min_size=1), st.integers(1, 70))
def test_suffix_array_is_sorted_to_given_depth(text, depth):
    suffix_array = build_suffix_array(np.array(list(map(ord, text))), depth)
    prefixes = [
        text[start : start + depth].ljust(depth, "\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_token_ids_match_sentencepiece_for_any_text(encode, library, texts):
    assert encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_token_ids_match_sentencepiece_for_shuffled_vocabulary(
    encode, library, monkeypatch
):
    monkeypatch.setattr(batches, "REMEMBERED_CHUNKS", 100)
    shuffled = (
        np.random.default_rng(0).permutation(len(library)).reshape(-1, 4).tolist()
    )
    for texts in (
        ["".join(library.id_to_piece(ids)) for ids in shuffled],
        [prose(1)],
        [prose(1)],
    ):
        assert encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_documents_round_trip_with_single_encode_and_no_shuffle(
    spark, mission_dir, library
):
    encoded_df = queries.get_sentence_piece_ids(spark, mission_dir)
    assert (
        "Exchange" not in get_physical_plan(encoded_df)
        and get_physical_plan(encoded_df).count("(text#") == 2
    )
    ids_by_doc = {
        doc["doc_id"]: library.encode(doc["text"] or "")
        for doc in read_documents(mission_dir)
    }
    assert_same_rows(
        encoded_df,
        [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()],
    )


def test_edge_case_rows_round_trip(spark, model_file, library):
    rows = decode_pieces(
        encode_pieces(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model_file
        ),
        model_file,
    ).collect()
    assert_conflicting_columns_preserved(rows)
    expected = [
        (doc_id, library.encode(text or ""), text or "")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, row.ids, row.decoded) for row in rows], expected)


def test_decodes_null_special_and_invalid_ids(spark, model_file, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, invalid_byte_id],
        [word_id, None, -1, 10**6],
    ]
    decoded = decode_pieces(
        make_df(spark, [(ids,) for ids in id_lists], "ids array<int>"), model_file
    ).collect()
    assert [row.decoded for row in decoded] == [
        "",
        "",
        "word word",
        "word\ufffd",
        library.decode([word_id, 0, 0, 0]),
    ]


def test_rejects_model_that_normalizes_text(model_file, tmp_path):
    # Append a normalizer entry to the model's protobuf that enables removal of extra whitespace.
    (tmp_path / "other.model").write_bytes(
        Path(model_file).read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="plain byte-pair"):
        read_vocabulary(str(tmp_path / "other.model"))


def test_empty_table(spark):
    assert queries.encode_with_round_trip_check(documents(spark, [])).collect() == []
