"""Levenshtein distance for verifying that two lines are near-duplicates."""

from __future__ import annotations

from itertools import compress, count, product
from operator import ne

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

ANCHOR_CHARS = 8
SHORT_CHARS = 32
CHARACTER_CELLS = 64

_WORD_BITS = 64
_FEWEST_PAIRS = 48
_FEWEST_SCREENED = 16
_BAND_CELLS_AT_ONCE = 600_000


def are_similar(a: str, b: str, threshold: float) -> bool:
    """Return whether the similarity ``1 - distance / max(len(a), len(b))`` is at least ``threshold``."""
    max_edits = int((1 - threshold) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > max_edits:
        return False
    gaps = _find_unaligned_segments(a, b)
    upper_bound = sum(max(map(len, gap)) for gap in gaps)
    if upper_bound > 3 * max_edits:
        # Trimming equal-length suffixes never increases the distance, so prefixes can reject dissimilar lines early.
        n_trimmed = max(min(len(a), len(b)) - 2 * max_edits, 0)
        if edit_distance(a[: len(a) - n_trimmed], b[: len(b) - n_trimmed]) > max_edits:
            return False
    while upper_bound > max_edits and gaps:
        gap = gaps.pop()
        upper_bound -= max(map(len, gap)) - edit_distance(*gap)
    return (
        upper_bound <= max_edits
        or edit_distance(*_strip_common_affixes(a, b)) <= max_edits
    )


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance, encoding each DP matrix column as integer bit vectors (Myers, 1999)."""
    match_masks: dict[str, int] = {}
    for i, char in enumerate(a):
        match_masks[char] = match_masks.get(char, 0) | 1 << i
    column_mask = (1 << len(a)) - 1
    vert_pos, vert_neg = column_mask, 0
    for char in b:
        eq_mask = match_masks.get(char, 0) | vert_neg
        diag_zero = ((eq_mask & vert_pos) + vert_pos ^ vert_pos) | eq_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        vert_neg = diag_zero & horiz_pos & column_mask
        vert_pos = (
            (diag_zero & vert_pos) << 1 | ~(diag_zero | horiz_pos)
        ) & column_mask
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()


def bucket_code_points(code_points: np.ndarray) -> np.ndarray:
    """Hash code points into ``CHARACTER_CELLS`` buckets. Collisions can only reduce the edit distance."""
    return (code_points % CHARACTER_CELLS).astype(np.uint8)


def may_be_within(
    cells: np.ndarray, bounds: np.ndarray, pairs: np.ndarray, n_edits: np.ndarray
) -> np.ndarray:
    """Prefilter candidate pairs, returning a mask that is false only where the distance exceeds ``n_edits``.

    ``cells`` is the output of ``bucket_code_points``, with one text between each two consecutive ``bounds``. The two
    rows of ``pairs`` hold text indices. Pairs of similar length are batched together, and batches too small to
    benefit from vectorization pass unchecked.
    """
    lengths = np.diff(bounds)
    pairs = np.where(lengths[pairs[0]] <= lengths[pairs[1]], pairs, pairs[::-1])
    passes = lengths[pairs[1]] - lengths[pairs[0]] <= n_edits
    size_classes = np.frexp(n_edits + _WORD_BITS)[1]
    for size_class, filter_fn in product(
        np.unique(size_classes).tolist(), (_passes_lcs_filter, _stay_in_band)
    ):
        candidates = np.flatnonzero(passes & (size_classes == size_class))
        for batch in np.array_split(
            candidates[np.argsort(n_edits[candidates])],
            (len(candidates) << size_class) // _BAND_CELLS_AT_ONCE + 1,
        ):
            if len(batch) >= _FEWEST_PAIRS or (
                filter_fn is _passes_lcs_filter and len(batch) >= _FEWEST_SCREENED
            ):
                passes[batch] = filter_fn(
                    cells,
                    bounds[pairs[:, batch]],
                    lengths[pairs[:, batch]],
                    n_edits[batch],
                )
    return passes


def _passes_lcs_filter(
    cells: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_edits: np.ndarray
) -> np.ndarray:
    """Apply a cheaper longest common subsequence (LCS) filter (Hyyrö, 2004) on the band reachable within ``n_edits``.

    Each character of the longer text outside the LCS costs one edit. The same bound holds for prefixes ending on the
    DP matrix's final diagonal. Each machine word holds 63 characters and a carry bit. Once only a few pairs remain
    active, they pass without further checks.
    """
    block_height = _WORD_BITS - 1
    length_diff = lengths[1] - lengths[0]
    band_width = int(n_edits.max()) + block_height
    bits = np.uint64(1) << np.arange(block_height, dtype=np.uint64)
    windows = sliding_window_view(np.pad(cells, band_width), band_width)
    positions = np.arange(band_width, dtype=np.int32)
    band_offset, passes, active = (
        (n_edits - length_diff) // 2,
        np.ones(len(n_edits), bool),
        np.arange(len(n_edits)),
    )
    # DP row above the current block: its first LCS length and its horizontal deltas.
    corner_lcs = np.zeros(len(active), np.int64)
    carries = np.zeros((band_width, len(active)), np.uint8)
    column_mask = np.array(bits.sum())
    carry_shift = np.array(block_height, np.uint64)

    def read_chars(side: int, offset: np.ndarray | int, n_chars: int) -> np.ndarray:
        chars = windows[starts[side, active] + offset + band_width, :n_chars]
        chars[
            positions[:n_chars]
            >= (lengths[side, active] - offset).astype(np.int32)[:, None]
        ] = CHARACTER_CELLS
        return chars

    for block_start in range(0, lengths[0].max(), block_height):
        table_offsets = np.arange(len(active)) * (CHARACTER_CELLS + 1)
        match_masks = np.zeros(len(active) * (CHARACTER_CELLS + 1), np.uint64)
        np.add.at(
            match_masks,
            (read_chars(0, block_start, block_height) + table_offsets[:, None]).ravel(),
            np.tile(bits, len(active)),
        )
        unmatched = np.full(len(active), column_mask)
        n_columns = n_edits[active].max() + block_height
        for chars, carry in zip(
            read_chars(1, block_start - band_offset[active], n_columns).T.copy(),
            carries,
        ):
            matched = match_masks.take(table_offsets + chars)
            matched &= unmatched
            sums = unmatched + matched
            sums += carry
            unmatched ^= matched
            unmatched |= sums
            unmatched &= column_mask
            carry[:] = sums >> carry_shift
        corner_lcs += carries[:block_height].sum(axis=0, dtype=np.uint8)
        is_before_diagonal = positions[: band_width - block_height, None] < (
            band_offset + length_diff
        )[active].astype(np.int32)
        lcs_length = corner_lcs + (carries[block_height:] & is_before_diagonal).sum(
            axis=0, dtype=np.int32
        )
        passes[active] = (
            block_start + block_height + length_diff[active] - lcs_length
            <= n_edits[active]
        )
        still_active = passes[active] & (
            block_start + block_height < lengths[0, active]
        )
        if len(active := active[still_active]) < _FEWEST_SCREENED:
            break
        corner_lcs = corner_lcs[still_active]
        padding = np.zeros((block_height, len(active)), np.uint8)
        carries = np.vstack(
            [carries[block_height:].compress(still_active, axis=1), padding]
        )
    return passes


def _stay_in_band(
    cells: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_edits: np.ndarray
) -> np.ndarray:
    """Run Myers' algorithm on the band reachable within ``n_edits``, in 64-character blocks of each shorter text.

    Distances never decrease along the DP matrix's final diagonal, so a pair is rejected as soon as one exceeds the
    limit. Both texts are padded with the same sentinel, which preserves their distance.
    """
    band_width = int(n_edits.max()) + _WORD_BITS
    length_diff = lengths[1] - lengths[0]
    windows = sliding_window_view(np.pad(cells, band_width), band_width)
    positions = np.arange(band_width)
    band_offset, passes, active = (
        (n_edits - length_diff) // 2,
        np.ones(len(n_edits), bool),
        np.arange(len(n_edits)),
    )
    # DP row above the current block: its first distance and its positive and negative horizontal deltas.
    corner_distance = band_offset
    pos_carries = (positions[:, None] >= band_offset).astype(np.uint64)
    neg_carries = (positions[:, None] < band_offset).astype(np.uint64)

    def read_chars(side: int, offset: np.ndarray | int, n_chars: int) -> np.ndarray:
        chars = windows[starts[side, active] + offset + band_width, :n_chars]
        chars[positions[:n_chars] >= (lengths[side, active] - offset)[:, None]] = (
            CHARACTER_CELLS
        )
        return chars.T.copy()

    for block_start in range(0, lengths[0].max(), _WORD_BITS):
        table_offsets = np.arange(len(active)) * (CHARACTER_CELLS + 1)
        match_masks = np.zeros(len(active) * (CHARACTER_CELLS + 1), np.uint64)
        for bit, chars in enumerate(read_chars(0, block_start, _WORD_BITS)):
            match_masks[table_offsets + chars] |= np.uint64(1 << bit)
        vert_pos = ~np.zeros(len(active), np.uint64)
        vert_neg = np.zeros(len(active), np.uint64)
        for chars, pos_carry, neg_carry in zip(
            read_chars(1, block_start - band_offset[active], band_width),
            pos_carries,
            neg_carries,
        ):
            eq_mask = match_masks[table_offsets + chars] | vert_neg | neg_carry
            diag_zero = ((eq_mask & vert_pos) + vert_pos ^ vert_pos) | eq_mask
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
            shifted_horiz_pos = horiz_pos << 1 | pos_carry
            vert_pos = horiz_neg << 1 | neg_carry | ~(diag_zero | shifted_horiz_pos)
            vert_neg = diag_zero & shifted_horiz_pos
            np.right_shift(horiz_pos, _WORD_BITS - 1, out=pos_carry)
            np.right_shift(horiz_neg, _WORD_BITS - 1, out=neg_carry)
        deltas = (pos_carries - neg_carries).view(np.int64)
        corner_distance = corner_distance + _WORD_BITS + deltas[:_WORD_BITS].sum(axis=0)
        is_before_diagonal = (
            positions[: band_width - _WORD_BITS, None]
            < (band_offset + length_diff)[active]
        )
        passes[active] = (
            corner_distance + (deltas[_WORD_BITS:] * is_before_diagonal).sum(axis=0)
            <= n_edits[active]
        )
        still_active = passes[active] & (block_start + _WORD_BITS < lengths[0, active])
        if not len(active := active[still_active]):
            break
        corner_distance = corner_distance[still_active]
        padding = np.zeros((_WORD_BITS, len(active)), np.uint64)
        pos_carries = np.vstack(
            [pos_carries[_WORD_BITS:].compress(still_active, axis=1), padding + 1]
        )
        neg_carries = np.vstack(
            [neg_carries[_WORD_BITS:].compress(still_active, axis=1), padding]
        )
    return passes


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    """Strip the common prefix and suffix from both strings, which preserves their edit distance."""
    prefix_len = next(compress(count(), map(ne, a, b)), min(len(a), len(b)))
    a, b = a[prefix_len:], b[prefix_len:]
    suffix_len = next(
        compress(count(), map(ne, reversed(a), reversed(b))), min(len(a), len(b))
    )
    return a[: len(a) - suffix_len], b[: len(b) - suffix_len]


def _find_unaligned_segments(a: str, b: str) -> list[tuple[str, str]]:
    """Align two strings on common substrings and return the unaligned segment pairs.

    The sum of the segments' edit distances is an upper bound on the distance between the strings.
    """
    if a == b:
        return []
    if min(len(a), len(b)) > SHORT_CHARS:
        for start in (len(a) // 2, len(a) // 3, 2 * len(a) // 3):
            anchor = a[start : start + ANCHOR_CHARS]
            next_match = b.find(anchor, start)
            prev_match = b.rfind(anchor, 0, start + ANCHOR_CHARS)
            match_start = (
                next_match
                if prev_match < 0 or 0 <= next_match < 2 * start - prev_match
                else prev_match
            )
            if match_start >= 0:
                return _find_unaligned_segments(
                    a[:start], b[:match_start]
                ) + _find_unaligned_segments(
                    a[start + ANCHOR_CHARS :], b[match_start + ANCHOR_CHARS :]
                )
    return [_strip_common_affixes(a, b)]
