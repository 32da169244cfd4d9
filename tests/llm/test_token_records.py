import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from skytally.llm import queries
from skytally.llm.token_records import (
    CorruptRecordError,
    serialize_record,
    read_records,
    unframe,
    write_records,
)
from skytally.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_documents,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1c",
    "the",
    "'s",
    "'",
    "é",
    "日",
    "😀",
    "12",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_vocabulary_path(queries.BYTE_PAIR_VOCABULARY)


@pytest.fixture(
    scope="module", params=[queries.BYTE_PAIR_VOCABULARY, "word_bpe_49k.json"]
)
def encoders(request):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(request.param))
    return tokenizer, TextEncoder(tokenizer.to_str())


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    tokenizer, encode = encoders
    assert encode(pa.array(texts, pa.string())).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_frame_matches_documented_layout_and_detects_corruption():
    def masked_crc32(data):
        crc = f"{zlib.crc32(data):032b}"
        return struct.pack("<I", (int(crc[-15:] + crc[:-15], 2) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -7, 1, 2, 50_000, 2)
    record = serialize_record(-7, np.array([50_000, 2], "<u2"))
    assert record == length + masked_crc32(length) + payload + masked_crc32(payload)
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unframe(corrupted)


def test_digests_match_reference_token_ids(spark, mission_dir, vocabulary):
    docs = sorted(read_documents(mission_dir), key=lambda doc: doc["doc_id"])
    id_lists = [
        [*ids, 2]
        for ids in reference_token_ids(
            Tokenizer.from_file(vocabulary), [doc["text"] for doc in docs]
        )
    ]
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = [
        (
            doc["doc_id"],
            offset,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            i,
        )
        for i, (doc, offset, ids) in enumerate(zip(docs, offsets, id_lists))
    ]
    assert_same_rows(queries.get_token_record_digests(spark, mission_dir), expected)


def test_edge_case_rows_round_trip_across_files_in_sequential_and_shuffled_order(
    spark, tmp_path, vocabulary, many_tasks
):
    rows = [*EDGE_CASE_ROWS, *((100 + i, prose(i), None) for i in range(60))]
    eos_id = 70_000
    write_records(
        with_conflicting_columns(documents(spark, rows)),
        str(tmp_path),
        vocabulary,
        eos_id,
        file_bytes=4000,
    )
    assert (
        len(list(tmp_path.glob("*.records")))
        == len(list(tmp_path.glob("*.index")))
        > 10
    )

    sequential = collect_tuples(read_records(spark, str(tmp_path)))
    record_indices, offsets, doc_ids, id_lists = map(list, zip(*sequential))
    assert record_indices == list(range(len(rows))) and offsets == list(
        accumulate(map(len, id_lists[:-1]), initial=0)
    )
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    expected = reference_token_ids(
        Tokenizer.from_file(vocabulary), [text for _, text, _ in rows]
    )
    assert_same_rows(
        list(zip(doc_ids, id_lists)),
        [(row[0], [*ids, eos_id]) for row, ids in zip(rows, expected)],
    )

    shuffled = collect_tuples(read_records(spark, str(tmp_path), shuffle_seed=3))
    assert shuffled != sequential and sorted(shuffled) == sequential
    assert shuffled == collect_tuples(
        read_records(spark, str(tmp_path), shuffle_seed=3)
    )


def test_write_rejects_overwrite_and_read_fails_on_truncated_file(
    spark, tmp_path, vocabulary
):
    docs = documents(spark, [(1, prose(1))])
    write_records(docs, str(tmp_path), vocabulary, 2)
    with pytest.raises(FileExistsError):
        write_records(docs, str(tmp_path), vocabulary, 2)
    (file,) = tmp_path.glob("*.records")
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="checksums"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path, vocabulary):
    write_records(documents(spark, []), str(tmp_path), vocabulary, 2)
    assert read_records(spark, str(tmp_path)).count() == 0
