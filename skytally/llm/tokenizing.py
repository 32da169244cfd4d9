"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from skytally.llm.batches import ChunkEncoder, lengths_to_offsets, cut, get_utf8_buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CHUNKS_PER_CALL = 256

# UTF-8 lead bytes that never start whitespace: visible ASCII, and multi-byte leads other than C2 and E1 to E3.
IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


class TextEncoder:
    """Encode batches of full texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer always starts a new token at a space followed by a visible character. Texts are split at
    those boundaries so that each distinct word is encoded only once. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.max_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.max_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_chunks = (
            ChunkEncoder(self._encode_chunks)
            if _splits_at_spaces(self._tokenizer)
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._by_chunks is None:
            return pa.array(self._encode(texts.fill_null("")), pa.list_(pa.int32()))
        data, byte_offsets = get_utf8_buffers(texts)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        split_points = space_offsets[
            IS_VISIBLE_LEAD_BYTE[data[space_offsets + 1]]
            & ~np.isin(space_offsets + 1, byte_offsets, kind="table")
        ]
        return self._by_chunks(data, byte_offsets, split_points)

    def _encode(self, texts: pa.Array) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Concatenate chunks that start at a split point, encode them, and split the ids using token byte lengths."""
        data, byte_offsets = get_utf8_buffers(chunks)
        starts = byte_offsets[:-1]
        is_second_char_visible = (np.diff(byte_offsets) > 1) & IS_VISIBLE_LEAD_BYTE[
            data.take(starts + 1, mode="clip")
        ]
        merge_with_previous = (data[starts] == ord(" ")) & is_second_char_visible
        merge_with_previous[::CHUNKS_PER_CALL] = False
        merged_chunks = cut(
            data, np.append(starts[~merge_with_previous], len(data))
        ).cast(pa.string())
        token_ids = np.fromiter(
            itertools.chain.from_iterable(self._encode(merged_chunks)), np.int32
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(pa.array(token_offsets, pa.int32()), token_ids)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
