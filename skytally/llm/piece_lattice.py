"""Find SentencePiece tokens using a suffix array.

The distinct words in a batch are concatenated and their suffixes sorted. For each vocabulary piece, two binary
searches find the range of suffixes that start with it, which gives all of its edges in the word lattices. Edges are
sorted by their position in the word and relaxed in that order.

A byte-pair encoding (BPE) model has no additive path costs. Instead, the encoding is the unique path on which every
adjacent pair is stable: running BPE on the pair's characters alone produces those same two pieces. Every prefix of a
word has one such path, so relaxing an edge means testing it against the last piece of the path ending at its start.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.batches import lengths_to_offsets, ranges, split_by_bytes

LATTICE_BYTES = 1 << 19
PAIR_CACHE_SIZE = 300_000

# From this position in a word onwards, there are too few edges to justify a vectorised operation per position.
SHARED_POSITIONS = 48

# Index of the empty piece, a sentinel for the start of a word and for characters that appear in no piece.
NO_PIECE = 0


def build_suffix_array(code_points: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by their first ``depth`` code points, using iterative prefix ranking."""
    ranks = np.cumsum(np.bincount(code_points).astype(bool))[code_points] - (
        code_points.min() == 0
    )
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        keys = np.zeros(len(code_points), np.int64)
        for shift in range(0, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[: max(len(code_points) - shift, 0)] |= ranks[shift:]
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)


class PieceLattice:
    """Encodes words, given each piece's ``(id, score)`` and the 256 byte-fallback token ids."""

    def __init__(
        self, vocabulary: Mapping[str, tuple[int, float]], byte_ids: Sequence[int]
    ) -> None:
        self._pieces = ["", *sorted(set(vocabulary).union("".join(vocabulary)))]
        self._scores = {piece: score for piece, (_, score) in vocabulary.items()}
        self._ids = np.array(
            [vocabulary.get(piece, (-1,))[0] for piece in self._pieces], np.int32
        )
        self._lengths = np.array([len(piece) or 1 for piece in self._pieces], np.int32)
        self._byte_ids = byte_ids
        self._lowest = np.array(self._pieces[1:])
        self._beyond = np.array(
            [piece[:-1] + chr(ord(piece[-1]) + 1) for piece in self._pieces[1:]]
        )
        self._is_stable = functools.lru_cache(PAIR_CACHE_SIZE)(self._survives_merging)

    def __call__(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Encodes in chunks because a lattice is about 100x the size of its input."""
        return pa.concat_arrays(
            [self._encode(chunk) for chunk in split_by_bytes(words, LATTICE_BYTES)]
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.string())
        depth = int(self._lengths.max())
        lengths = pc.utf8_length(words).to_numpy() + 1
        offsets = lengths_to_offsets(lengths)
        padded = np.frombuffer(
            ("\0".join(words.to_pylist()) + "\0" * depth).encode("utf-32-le"), np.uint32
        )
        starts, pieces = self._edges(padded, offsets[-1], depth)
        last_pieces = self._relax(
            starts, pieces, ranges(np.zeros(len(lengths), np.int64), lengths)
        )

        is_token_end = np.zeros(len(last_pieces), bool)
        ends, word_starts = offsets[1:] - 1, offsets[:-1]
        while len(ends):
            is_token_end[ends] = True
            ends = ends - self._lengths[last_pieces[ends]]
            ends, word_starts = (
                ends[ends > word_starts],
                word_starts[ends > word_starts],
            )
        ends = np.flatnonzero(is_token_end)
        return self._with_bytes(
            self._ids[last_pieces[ends]],
            padded[ends - 1],
            np.searchsorted(ends, offsets),
        )

    def _edges(
        self, padded: np.ndarray, n_code_points: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece index of every occurrence of every piece."""
        suffix_array = build_suffix_array(padded[:n_code_points], depth)
        suffixes = np.ndarray(
            n_code_points, f"<U{depth}", padded, strides=(padded.itemsize,)
        )
        lower, upper = (
            np.searchsorted(suffixes, keys, sorter=suffix_array)
            for keys in (self._lowest, self._beyond)
        )
        pieces = np.repeat(
            np.arange(1, len(self._pieces), dtype=np.int32), upper - lower
        )
        return suffix_array.astype(np.int32)[ranges(lower, upper - lower)], pieces

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, positions_in_word: np.ndarray
    ) -> np.ndarray:
        """Return, for each position, the last piece in the encoding of the word prefix that ends there."""
        levels = np.minimum(positions_in_word, SHARED_POSITIONS).astype(np.uint8)[
            starts
        ]
        level_order = np.argsort(levels, kind="stable")
        *shallow_levels, deep_edges = np.split(
            level_order,
            np.cumsum(np.bincount(levels, minlength=SHARED_POSITIONS + 1))[:-1],
        )
        last_pieces = np.full(len(positions_in_word), NO_PIECE, np.int64)
        n_pieces = len(self._pieces)
        for edges in filter(len, shallow_levels):
            start, piece = starts[edges], pieces[edges]
            pairs = pa.array(last_pieces[start] * n_pieces + piece).dictionary_encode()
            is_stable = np.fromiter(
                map(self._is_stable, pairs.dictionary.to_numpy().tolist()), bool
            )[pairs.indices]
            start, piece = start[is_stable], piece[is_stable]
            last_pieces[start + self._lengths[piece]] = piece
        deep_edges = deep_edges[np.argsort(starts[deep_edges])]
        for edges in np.array_split(deep_edges, len(deep_edges) // 100_000 + 1):
            for start, piece in zip(starts[edges].tolist(), pieces[edges].tolist()):
                if self._is_stable(last_pieces.item(start) * n_pieces + piece):
                    last_pieces[start + len(self._pieces[piece])] = piece
        return last_pieces

    def _survives_merging(self, pair_key: int) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) rebuild a pair from its characters."""
        left, right = (
            self._pieces[index] for index in divmod(pair_key, len(self._pieces))
        )
        symbols = list(left + right)
        get_score = self._scores.get
        scores = [get_score(a + b, -math.inf) for a, b in itertools.pairwise(symbols)]
        while scores and (best_score := max(scores)) > -math.inf:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols[-1] == right

    def _with_bytes(
        self, ids: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Build token id lists, replacing out-of-vocabulary characters with the ids of their UTF-8 bytes."""
        unknown_indices = np.flatnonzero(ids < 0)
        unknown_bytes = [
            chr(code_point).encode()
            for code_point in code_points[unknown_indices].tolist()
        ]
        counts = np.ones(len(ids), np.int64)
        counts[unknown_indices] = list(map(len, unknown_bytes))
        ids = np.repeat(ids, counts)
        ids[ids < 0] = [self._byte_ids[byte] for byte in b"".join(unknown_bytes)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[offsets].astype(np.int32), ids
        )
