"""Text normalization and SimHash signatures (Charikar, 2002) for a batch of lines."""

from __future__ import annotations

from typing import NamedTuple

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

SPACE = ord(" ")
GRAM_BYTES = 6
GRAM_HASH_BITS = 36
WIDE_CHARACTER_LEAD = 0xE0
MAX_BYTE_COUNT = 255
WORD_COUNT_BITS = 4
LOW_BITS = np.uint64(0x0101010101010101)

ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NON_ASCII_SEPARATOR_PATTERN = r"[^\pL\pN\pM\x00-\x7F]+"
ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    ASCII_SEPARATORS, b" " * len(ASCII_SEPARATORS)
).lower()


class _Features(NamedTuple):
    """Distinct n-gram ``hashes`` per line, the line offsets (``bounds``), and each n-gram's first and last position."""

    hashes: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Normalize lines to lowercase alphanumeric tokens, each followed by one space. A line may have no tokens."""
    is_non_ascii = pc.invert(pc.string_is_ascii(lines))
    non_ascii = pc.replace_substring_regex(
        pc.utf8_lower(lines.filter(is_non_ascii)), NON_ASCII_SEPARATOR_PATTERN, " "
    )
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(
            pc.replace_with_mask(lines, is_non_ascii, non_ascii), " ", ""
        )
    )
    data = np.frombuffer(data.tobytes().translate(ASCII_NORMALIZATION_TABLE), np.uint8)
    is_extra_space = data == SPACE
    is_extra_space[1:] &= data[:-1] == SPACE
    return cut(
        data[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def compute_simhashes(
    lines: pa.Array,
    n_bits: int,
    tolerance: float,
    n_blocks: int = 0,
    block_bits: int = 0,
) -> np.ndarray:
    """Return one row of bits per normalized line: the bitwise majority of its distinct feature hashes.

    The first ``n_bits`` cover the whole line and are followed by the blocks. The line is covered by ``n_blocks``
    segments and each block excludes one, so edits within that segment do not change the block. A segment longer than
    the fraction ``tolerance`` of its line is not excluded, because dissimilar lines would collide in one bucket.

    Lines must be non-empty. If digits make up at most ``tolerance`` of a line, all digits are treated as equal, so
    lines that differ only in a date or number get the same signature.
    """
    data, offsets = get_utf8_buffers(lines)
    ngrams = _extract_ngrams(data, offsets, tolerance)
    features = _extract_features(data, offsets, ngrams)
    sizes = np.diff(features.bounds)
    columns = (features.hashes, features.firsts, features.lasts)
    # Reserve each line's last feature slot for the excluded segment's left context, which varies by block.
    context_slots = features.bounds[1:] + np.arange(len(sizes))
    hashes, first_pos, last_pos = (
        np.insert(column, features.bounds[1:], 0) for column in columns
    )
    vote_counter = _BitVoteCounter(sizes + 1)
    is_included = np.ones(len(hashes), bool)
    is_included[context_slots] = False
    bits = [vote_counter.majorities(hashes, is_included, n_bits, seed=0)]
    for block_index, (starts, ends) in enumerate(
        _find_short_segments(data, offsets, n_blocks, tolerance)
    ):
        is_included = (first_pos <= np.repeat(starts - GRAM_BYTES, sizes + 1)) | (
            last_pos >= np.repeat(ends, sizes + 1)
        )
        # N-grams that overlap the segment are also excluded, so add the bytes just before it as a feature.
        is_included[context_slots] = has_context = starts > offsets[:-1]
        context_hashes = _hash_ngrams(
            ngrams,
            np.maximum(starts - GRAM_BYTES, offsets[:-1])[has_context],
            starts[has_context],
        )
        hashes[context_slots[has_context]] = ~context_hashes
        bits.append(
            vote_counter.majorities(
                hashes, is_included, block_bits, seed=n_bits + block_index * block_bits
            )
        )
    return np.concatenate(bits, axis=1)


class _BitVoteCounter:
    """Count bitwise votes across each line's features. ``sizes`` gives the number of features per line."""

    def __init__(self, sizes: np.ndarray) -> None:
        # Eight counters are packed into each 64-bit word, so sum each line in chunks that cannot overflow a byte.
        n_chunks = -(-sizes // MAX_BYTE_COUNT)
        self._bounds = lengths_to_offsets(sizes)
        self._firsts = lengths_to_offsets(n_chunks)[:-1]
        self._stretches = ranges(self._bounds[:-1], n_chunks, MAX_BYTE_COUNT)
        self._long = np.flatnonzero(n_chunks > 1)
        self._of_long = ranges(self._firsts[self._long], n_chunks[self._long])
        self._long_firsts = lengths_to_offsets(n_chunks[self._long])[:-1]

    def majorities(
        self, features: np.ndarray, is_included: np.ndarray, n_bits: int, seed: int
    ) -> np.ndarray:
        """Return ``n_bits`` majority bits per line. To break ties, the first included feature counts twice."""
        excluded = np.flatnonzero(~is_included)
        offsets = self._bounds - np.searchsorted(excluded, self._bounds)
        sizes = np.diff(offsets)
        even_sized = np.flatnonzero(sizes % 2 == 0)
        tiebreakers = offsets[even_sized] + np.searchsorted(
            excluded - np.arange(len(excluded)), offsets[even_sized], "right"
        )
        sums = np.empty((len(self._stretches), -(-n_bits // 8)), np.uint64)
        tiebreak_votes = np.zeros((len(sizes), sums.shape[1]), np.uint64)
        for start_column in range(0, sums.shape[1], 8):
            hashes = hash_integers(features, seed + start_column)
            hashes[excluded] = 0
            for column in range(start_column, min(start_column + 8, sums.shape[1])):
                votes = hashes & LOW_BITS
                sums[:, column], tiebreak_votes[even_sized, column] = (
                    np.add.reduceat(votes, self._stretches),
                    votes[tiebreakers],
                )
                hashes >>= np.uint64(1)
        chunk_counts = sums.view(np.uint8)
        bit_counts = chunk_counts[self._firsts].astype(np.int32)
        bit_counts[self._long] = np.add.reduceat(
            chunk_counts[self._of_long], self._long_firsts, dtype=np.int32
        )
        bit_counts += tiebreak_votes.view(np.uint8)
        return (bit_counts > (sizes // 2).astype(np.int32)[:, None])[:, :n_bits]


def _find_short_segments(
    data: np.ndarray, offsets: np.ndarray, n_segments: int, max_fraction: float
) -> np.ndarray:
    """Return each segment's start and end in every line. Oversized segments become empty ranges at the line start.

    Segments are evenly spaced word spans that cover the line. The number of words outside a segment is rounded
    down, so in a long line those words usually stay the same when a word is inserted or deleted within the segment.
    """
    word_offsets = np.append(0, np.flatnonzero(data == SPACE) + 1).astype(np.int32)
    first_words = np.searchsorted(word_offsets, offsets)
    n_gaps = max(n_segments - 1, 1)
    n_outside = np.diff(first_words) * n_gaps // (n_gaps + 1)
    n_outside -= n_outside % (
        1 << np.maximum(np.frexp(n_outside)[1] - WORD_COUNT_BITS, 0)
    )
    n_before = np.arange(n_segments)[:, None] * n_outside // n_gaps
    starts = word_offsets[first_words[:-1] + n_before]
    ends = word_offsets[first_words[1:] - n_outside + n_before]
    is_short = ends - starts - 1 <= max_fraction * (np.diff(offsets) - 1) + 1e-9
    return np.where(is_short[:, None], np.stack([starts, ends], axis=1), offsets[:-1])


def _extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, max_digit_fraction: float
) -> np.ndarray:
    """Return the eight bytes at each position as an integer, replacing digits with "0" in lines with few digits."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    digit_positions = np.flatnonzero(data - np.uint8(ord("0")) < 10)
    n_digits = np.diff(np.searchsorted(digit_positions, offsets))
    padded[
        digit_positions[
            np.repeat(n_digits <= max_digit_fraction * np.diff(offsets), n_digits)
        ]
    ] = ord("0")
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def _hash_ngrams(
    ngrams: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    n_unused_bits = 64 - 8 * np.minimum(limits - starts, GRAM_BYTES)
    return (ngrams[starts] >> n_unused_bits.astype(np.uint64)) * GOLDEN >> np.uint64(
        64 - GRAM_HASH_BITS
    )


def _extract_features(
    data: np.ndarray, offsets: np.ndarray, ngrams: np.ndarray
) -> _Features:
    """Return each line's distinct six-byte n-grams, sorted by hash.

    An n-gram starts at every word, at every wide character, and every six bytes within a longer word. An edit
    therefore changes few n-grams, and a short common word only counts together with the text that follows it.
    """
    is_anchor = data >= WIDE_CHARACTER_LEAD
    is_anchor[1:] |= data[:-1] == SPACE
    is_anchor[0] = True
    anchors = np.flatnonzero(is_anchor)
    starts = ranges(
        anchors,
        (np.diff(anchors, append=len(data)) + GRAM_BYTES - 2) // GRAM_BYTES,
        GRAM_BYTES,
    )
    ngram_offsets = np.searchsorted(starts, offsets)
    line_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(ngram_offsets))
    hashes = _hash_ngrams(ngrams, starts, offsets[1:][line_indices])

    keys = line_indices.view(np.uint64) << np.uint64(GRAM_HASH_BITS) | hashes
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    positions = starts[order].astype(np.int32)
    first_pos = np.minimum.reduceat(positions, run_starts)
    last_pos = np.maximum.reduceat(positions, run_starts)
    return _Features(
        hashes[order[run_starts]],
        np.searchsorted(run_starts, ngram_offsets),
        first_pos,
        last_pos,
    )
