"""Encode text to SentencePiece token ids and decode it back, without a shuffle.

The ``sentencepiece`` library is only used to load and validate the model. Token ids are computed by the suffix array
matching in ``piece_lattice`` and are identical to the library's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from skytally.llm.batches import (
    BatchFunction,
    ChunkEncoder,
    lengths_to_offsets,
    cut,
    apply_batch_udf,
    get_utf8_buffers,
)
from skytally.llm.frames import with_struct_fields
from skytally.llm.piece_lattice import PieceLattice

SPACE_MARK = "▁"

# Models that normalise text, strip spaces or use unigram segmentation encode these differently from plain BPE.
VALIDATION_TEXTS = (
    "  Two  spaces,\ta ﬁ ligature\r\nand \U0001f9ee. ",
    "Unbelievably counterrevolutionary quizzes: 12345!",
)


class PieceEncoder:
    """Encodes batches of texts. Texts are split at word ends, since no piece spans a word and the spaces after it."""

    def __init__(
        self, vocabulary: dict[str, tuple[int, float]], byte_ids: list[int]
    ) -> None:
        self._by_words = ChunkEncoder(PieceLattice(vocabulary, byte_ids))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
        data, offsets = get_utf8_buffers(
            pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        )
        is_space = data == ord(" ")
        return self._by_words(
            data, offsets, np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
        )


class PieceDecoder:
    """Decodes batches of token id lists using an id-to-bytes lookup table."""

    def __init__(self, piece_bytes: pa.Array, unknown_id: int) -> None:
        self._surfaces = piece_bytes
        self._unknown = unknown_id

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        data, offsets = get_utf8_buffers(
            self._surfaces.take(
                np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown, ids)
            )
        )
        texts = cut(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(" ")
                for text in texts.to_pylist()
            ],
            pa.string(),
        )


def encode_pieces(
    docs_df: DataFrame, model_file: str, and_decode: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each row's full ``text``.

    Null or empty text gives an empty list. Document ids and duplicate rows do not affect the encoding.
    The model must be a BPE model with byte fallback and no text normalisation; other models raise ``ValueError``.
    ``and_decode`` also adds the ``decoded`` column of ``decode_pieces``, avoiding a second Python worker per task.
    """
    spark = docs_df.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(model_file))
    if not and_decode:
        return docs_df.withColumn(
            "ids",
            apply_batch_udf(
                spark, lambda: PieceEncoder(*vocabulary.value), "text", "array<int>"
            ),
        )
    piece_bytes = spark.sparkContext.broadcast(read_piece_bytes(model_file))

    def build_round_trip_func() -> BatchFunction:
        encode = PieceEncoder(*vocabulary.value)
        decode = PieceDecoder(*piece_bytes.value)
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encode(texts), decode(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        docs_df,
        apply_batch_udf(
            spark, build_round_trip_func, "text", "ids array<int>, decoded string"
        ),
    )


def decode_pieces(sequences_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` and add the text as a ``decoded`` column.

    This is the inverse of ``encode_pieces``, except that U+2581, the model's space marker, decodes to a space. Null
    lists and control ids decode to an empty string, null or out-of-range ids to the model's unknown piece, and
    invalid UTF-8 bytes to U+FFFD.
    """
    spark = sequences_df.sparkSession
    piece_bytes = spark.sparkContext.broadcast(read_piece_bytes(model_file))
    return sequences_df.withColumn(
        "decoded",
        apply_batch_udf(
            spark, lambda: PieceDecoder(*piece_bytes.value), "ids", "string"
        ),
    )


def read_piece_bytes(model_file: str) -> tuple[pa.Array, int]:
    """Return the id-to-bytes lookup table and the id of the unknown piece."""
    model = SentencePieceProcessor(model_file=model_file)
    return (
        pa.array([_piece_to_bytes(model, piece_id) for piece_id in range(len(model))]),
        model.unk_id(),
    )


def read_vocabulary(model_file: str) -> tuple[dict[str, tuple[int, float]], list[int]]:
    """Return each regular piece's ``(id, score)``, keyed by its text with plain spaces, and the 256 byte-fallback ids."""
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    regular_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    )
    vocabulary = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): (
            piece_id,
            model.get_score(piece_id),
        )
        for piece_id in regular_ids
    }
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if (
        model.unk_id() in byte_ids
        or any(" " in piece.lstrip(" ") or "\0" in piece for piece in vocabulary)
        or PieceEncoder(vocabulary, byte_ids)(pa.array(VALIDATION_TEXTS)).to_pylist()
        != model.encode(list(VALIDATION_TEXTS))
    ):
        raise ValueError(
            f"{model_file} is not a plain byte-pair model with byte fallback"
        )
    return vocabulary, byte_ids


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_byte(piece_id):
        return bytes([int(model.id_to_piece(piece_id)[1:-1], 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
