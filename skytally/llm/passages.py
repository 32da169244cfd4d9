"""Compute join keys and SimHash sketches from the overlapping character n-grams in a batch of lines.

An edit changes only the n-grams it overlaps, regardless of its position or how it shifts the rest of the line.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.batches import (
    GOLDEN,
    lengths_to_offsets,
    cut,
    hash_integers,
    ranges,
    find_run_starts,
    get_utf8_buffers,
)
from skytally.llm.edit_distance import bucket_code_points

SKETCH_BITS = 512
SKETCH_GRAM_CHARS = 4
PASSAGES_PER_LINE = 32
HASH_BITS = 40
HASH_MASK = (1 << HASH_BITS) - 1
NO_RUN = 1 << 62
# Approximate number of lowest hashes to sort per line. This is almost always enough to find all of its passage keys.
SORTED_PER_LINE = 56

# A pair uses the length class of its longer line. Longer lines overlap more by chance, so they use longer passages and
# a smaller Hamming radius. The first class keeps every passage and accepts any sketch, so it has no false negatives.
CLASS_ENDS = np.array([PASSAGES_PER_LINE, 64, 128, 512])
PASSAGE_CHARS = np.array([0, 8, 10, 12, 14])
SKETCH_RADII = np.array([SKETCH_BITS, 200, 188, 176, 164])

# Chunk size in characters, chosen so that the working arrays fit in one core's cache.
CHARS_AT_ONCE = 24_000

# The Hadamard matrix of order ``SKETCH_BITS`` is the Kronecker product of these two factors.
HADAMARD_FACTORS = tuple(
    1
    - 2
    * (np.bitwise_count(np.arange(n)[:, None] & np.arange(n)) & 1).astype(np.float32)
    for n in (16, SKETCH_BITS // 16)
)


class Passages:
    """Character n-grams of normalised lines, which must be non-empty. ``n_chars`` excludes the trailing space."""

    def __init__(self, normalised_lines: pa.Array) -> None:
        self._chars = np.frombuffer(
            get_utf8_buffers(normalised_lines)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            np.uint32,
        )
        self.n_chars = pc.utf8_length(normalised_lines.cast(pa.string())).to_numpy() - 1
        self._bounds = lengths_to_offsets(self.n_chars + 1)
        self._starts = self._bounds[:-1]

    def keys(self, threshold: float) -> pa.ListArray:
        """Return each line's bottom-k passage hashes for every length class in which it could have a match."""
        min_class, max_class = (
            np.searchsorted(CLASS_ENDS, n)
            for n in (self.n_chars, max_similar_length(self.n_chars, threshold))
        )
        key_chunks = []
        for length_class, width in enumerate(PASSAGE_CHARS):
            lines = np.flatnonzero(
                (min_class <= length_class) & (length_class <= max_class)
            )
            for group, n_chars in (
                [(lines, width)]
                if length_class
                else self._by_unchanged_run(lines, threshold)
            ):
                for line_indices, hashes, offsets in self._runs(
                    self._chars, group, int(n_chars)
                ):
                    min_hashes, n_keys = _select_bottom_k_hashes(
                        hashes,
                        offsets,
                        self.n_chars[line_indices].astype(np.int64) - n_chars + 1,
                    )
                    key_chunks.append(
                        np.repeat(line_indices << HASH_BITS, n_keys) | min_hashes
                    )
        keys = np.sort(np.concatenate(key_chunks), kind="stable")
        offsets = np.searchsorted(keys, np.arange(len(min_class) + 1) << HASH_BITS)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), keys & HASH_MASK)

    def sketches(self, threshold: float) -> np.ndarray:
        """Return each line's SimHash as a row of bytes.

        Digits are normalised to "0" in lines that would still meet ``threshold`` if every digit changed. Each n-gram
        contributes a signed row of a Hadamard matrix, so a matrix product sums all contributions.
        """
        chars = self._chars.copy()
        digit_positions = np.flatnonzero(self._chars - np.uint32(ord("0")) < 10)
        n_digits = np.diff(np.searchsorted(digit_positions, self._bounds))
        chars[
            digit_positions[
                np.repeat(n_digits <= (1 - threshold) * (self.n_chars + 1), n_digits)
            ]
        ] = ord("0")
        sketches, (left, right) = (
            np.empty((len(self.n_chars), SKETCH_BITS // 8), np.uint8),
            HADAMARD_FACTORS,
        )
        widths = np.minimum(self.n_chars, SKETCH_GRAM_CHARS)
        for width in np.unique(widths).tolist():
            for line_indices, hashes, offsets in self._runs(
                chars, np.flatnonzero(widths == width), width
            ):
                sums = (
                    _sum_hadamard_signs(
                        _sort_hashes_by_line(hashes, offsets), len(line_indices)
                    ).reshape(-1, len(right))
                    @ right
                )
                sums = left @ sums.reshape(-1, len(left), len(right))
                sketches[line_indices] = np.packbits(sums > 0).reshape(
                    len(line_indices), -1
                )
        return sketches

    def short_texts(self, max_chars: int) -> pa.Array:
        """Encode lines of up to ``max_chars`` with ``bucket_code_points``. Longer lines get an empty value."""
        lengths = np.where(self.n_chars <= max_chars, self.n_chars, 0)
        return cut(
            bucket_code_points(self._chars[ranges(self._starts, lengths)]),
            lengths_to_offsets(lengths),
        )

    def _by_unchanged_run(
        self, lines: np.ndarray, threshold: float
    ) -> list[tuple[np.ndarray, int]]:
        """Group short lines by the substring lengths they are guaranteed to share with a similar line."""
        longer_lengths = np.arange(1, CLASS_ENDS[0] + 1)
        n_edits = max_edit_distance(longer_lengths, threshold)
        widths = longer_lengths // (n_edits + 1)
        line_lengths = self.n_chars[lines, None]
        in_range = (longer_lengths - n_edits <= line_lengths) & (
            line_lengths <= longer_lengths
        )
        return [
            (lines[in_range[:, widths == width].any(axis=1)], width)
            for width in np.unique(widths)
        ]

    def _runs(
        self, chars: np.ndarray, lines: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the line indices, per-position n-gram hashes and line offsets for each chunk of lines.

        Positions too close to the end of a line to start an n-gram are set to ``NO_RUN``.
        """
        if not len(lines := lines[self.n_chars[lines] >= width]):
            return
        buffers = [
            None,
            pa.py_buffer(self._bounds * chars.itemsize),
            pa.py_buffer(chars),
        ]
        selected = pa.Array.from_buffers(
            pa.large_binary(), len(self.n_chars), buffers
        ).take(lines)
        chars = np.frombuffer(selected.buffers()[2], chars.dtype)
        offsets = lengths_to_offsets(self.n_chars[lines] + 1)
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // CHARS_AT_ONCE), len(lines)]
        ):
            chunk_offsets = offsets[start : end + 1] - offsets[start]
            hashes = hash_integers(
                _compute_rolling_hashes(chars[offsets[start] : offsets[end] - 1], width)
            )
            hashes >>= np.uint64(64 - HASH_BITS)
            hashes[chunk_offsets[1:-1, None] - np.arange(1, width + 1)] = NO_RUN
            yield lines[start:end], hashes.view(np.int64), np.minimum(
                chunk_offsets, len(hashes)
            )


def _sort_hashes_by_line(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each hash with its line index in the high bits, sort, and drop the ``NO_RUN`` entries."""
    packed_hashes = np.repeat(
        np.arange(len(offsets) - 1) << HASH_BITS, np.diff(offsets)
    )
    packed_hashes |= hashes
    packed_hashes.sort()
    return packed_hashes[: np.searchsorted(packed_hashes, NO_RUN)]


def _select_bottom_k_hashes(
    hashes: np.ndarray, offsets: np.ndarray, ngram_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's smallest distinct hashes and their count.

    Only hashes below a cutoff are sorted. Lines with too few of those fall back to a full sort.
    """
    cutoffs = (SORTED_PER_LINE << HASH_BITS) // ngram_counts
    while True:
        candidate_indices = np.flatnonzero(
            hashes < np.repeat(cutoffs, np.diff(offsets))
        )
        packed_hashes = _sort_hashes_by_line(
            hashes[candidate_indices], np.searchsorted(candidate_indices, offsets)
        )
        packed_hashes = packed_hashes[find_run_starts(packed_hashes)]
        line_offsets = np.searchsorted(
            packed_hashes, np.arange(len(offsets)) << HASH_BITS
        )
        n_keys = np.minimum(np.diff(line_offsets), PASSAGES_PER_LINE)
        needs_full_sort = (n_keys < PASSAGES_PER_LINE) & (cutoffs <= HASH_MASK)
        if not needs_full_sort.any():
            return packed_hashes[ranges(line_offsets[:-1], n_keys)] & HASH_MASK, n_keys
        cutoffs[needs_full_sort] = HASH_MASK + 1


def _compute_rolling_hashes(chars: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial rolling hash, with base ``GOLDEN``, of every window of ``width`` characters."""
    hashes, hashed_width = chars.astype(np.uint64), 1
    for bit in f"{width:b}"[1:]:
        for suffix_hashes, suffix_width in [(hashes, hashed_width), (chars, 1)][
            : 1 + int(bit)
        ]:
            combined = suffix_hashes[hashed_width:] * np.uint64(
                pow(int(GOLDEN), hashed_width, 2**64)
            )
            combined += hashes[: len(combined)]
            hashes = combined
            hashed_width = hashed_width + suffix_width
    return hashes


def _sum_hadamard_signs(packed_hashes: np.ndarray, n_lines: int) -> np.ndarray:
    """For each line, sum the signs of the n-grams that hash to each row of the Hadamard matrix."""
    # Treat each repeat of an n-gram as a separate feature, or one edit would dominate a line with few distinct words.
    features = packed_hashes & HASH_MASK
    repeat_indices = np.flatnonzero(packed_hashes[1:] == packed_hashes[:-1]) + 1
    is_first_repeat = np.diff(repeat_indices, prepend=-1) > 1
    features[repeat_indices] += (
        repeat_indices + 1 - np.maximum.accumulate(repeat_indices * is_first_repeat)
    )
    bins = hash_integers(features).view(np.int64)
    bins &= 2 * SKETCH_BITS - 1
    offsets = np.searchsorted(packed_hashes, np.arange(n_lines + 1) << HASH_BITS)
    bins |= np.repeat(np.arange(n_lines) * 2 * SKETCH_BITS, np.diff(offsets))
    counts = np.zeros(n_lines * 2 * SKETCH_BITS, np.float32)
    np.add.at(counts, bins, np.float32(1))
    # Break ties with each line's lowest-hash n-gram.
    counts[bins[offsets[:-1]]] += 0.5
    counts = counts.reshape(n_lines, 2, SKETCH_BITS)
    return counts[:, 1] - counts[:, 0]


def max_edit_distance(n_chars: np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum edit distance between similar lines, where the longer has length ``n_chars``."""
    return ((1 - threshold) * n_chars + 1e-9).astype(np.int64)


def max_similar_length(n_chars: np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum length of a line that can be similar to one of length ``n_chars``."""
    return (n_chars / threshold + 1e-6).astype(np.int64)


def max_sketch_distances(n_chars: np.ndarray) -> np.ndarray:
    """Return the maximum sketch Hamming distance for a pair whose longer line has length ``n_chars``."""
    return SKETCH_RADII[np.searchsorted(CLASS_ENDS, n_chars)]
