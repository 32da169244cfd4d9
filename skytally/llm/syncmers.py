"""Document fingerprints from closed syncmers (Edgar, 2021), using only DataFrame functions.

A k-mer is a ``k``-byte substring of UTF-8 text. It is a closed syncmer if its first or last s-mer (``s``-byte
substring) has the minimum hash of all its s-mers. Selection depends only on the k-mer, so a passage has the same
anchors wherever it is copied. About 2 in ``k - s + 1`` k-mers are selected, and texts that share ``2k - s - 1``
consecutive bytes are guaranteed to share an anchor.

A fingerprint is a sorted array with one integer per distinct anchor: its 32-bit hash, followed by the byte
position of its first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import let

KMER_BYTES = 48
SMER_BYTES = 8
FALLBACK_SYNCMER_SIZES = ((24, 8), (12, 4), (6, 3), (3, 2), (1, 0))
GUARANTEED_MATCH_BYTES = 2 * KMER_BYTES - SMER_BYTES - 1
KMER_CHUNK_SIZE = 8192
POSITION_BITS = 32
OTHER_SIDE_FLAG = 1 << 31


def with_fingerprints(
    docs: DataFrame, k: int = KMER_BYTES, s: int = SMER_BYTES
) -> DataFrame:
    """Add a ``fingerprint`` of each full ``text``. Rows are independent, so IDs and duplicates have no effect."""
    return docs.withColumn("fingerprint", fingerprint("text", k, s))


def fingerprint(text: Column | str, k: int = KMER_BYTES, s: int = SMER_BYTES) -> Column:
    """Return a text's anchors. A text too short to contain a syncmer is hashed whole as a single anchor.

    Null is treated as empty text. Hash ties count as minima. Long texts are processed in overlapping chunks.
    """
    if not 0 < s < k:
        raise ValueError(
            "the inner runs must be shorter than the k-mers, and not empty"
        )
    return _compute_fingerprint(text, k, s)


def fingerprint_for_passage_length(text: Column | str, passage_bytes: Column) -> Column:
    """Fingerprint a text using the longest k-mers guaranteed to detect a shared passage of ``passage_bytes``.

    At ``GUARANTEED_MATCH_BYTES`` or above, this is the default fingerprint. Compared texts must use the same value.
    """

    def make_sizes(k: int, s: int) -> Column:
        return F.struct(F.lit(k).alias("k"), F.lit(s).alias("s"))

    selected = F.when(
        passage_bytes >= GUARANTEED_MATCH_BYTES, make_sizes(KMER_BYTES, SMER_BYTES)
    )
    for k, s in FALLBACK_SYNCMER_SIZES[:-1]:
        selected = selected.when(passage_bytes >= 2 * k - s - 1, make_sizes(k, s))
    return let(
        selected.otherwise(make_sizes(*FALLBACK_SYNCMER_SIZES[-1])),
        lambda sizes: _compute_fingerprint(text, sizes["k"], sizes["s"]),
    )


def _compute_fingerprint(
    text: Column | str, k: Column | int, s: Column | int
) -> Column:
    def compute_anchors(data: Column) -> Column:
        def process_chunk(offset: Column) -> Column:
            return let(
                F.substring(data, offset + 1, KMER_CHUNK_SIZE + k - 1),
                lambda chunk: _extract_anchors(chunk, offset, k, s),
            )

        offsets = F.sequence(F.lit(0), F.length(data) - k, F.lit(KMER_CHUNK_SIZE))
        sorted_anchors = F.when(
            F.length(data) >= k,
            F.sort_array(F.flatten(F.transform(offsets, process_chunk))),
        )
        fallback = F.array(_encode_anchor(data, F.lit(0)))
        return let(
            sorted_anchors,
            lambda anchors: F.when(
                F.size(anchors) > 0, _dedup_anchors(anchors)
            ).otherwise(fallback),
        )

    return let(F.coalesce(text, F.lit("")).cast("binary"), compute_anchors)


def format_fingerprint(anchors: Column | str) -> Column:
    """Format a fingerprint as space-separated ``hash:position`` pairs (hexadecimal hash, decimal position)."""

    def format_anchor(anchor: Column) -> Column:
        return F.concat(
            F.hex(F.shiftrightunsigned(anchor, POSITION_BITS)),
            F.lit(":"),
            _get_anchor_position(anchor),
        )

    return F.array_join(F.transform(anchors, format_anchor), " ")


def find_matching_anchors(left: Column | str, right: Column | str) -> Column:
    """Return the ``position`` in ``left`` and ``other_position`` in ``right`` of every shared anchor."""

    def match_adjacent(merged: Column) -> Column:
        def build_match(i: Column) -> Column:
            return F.struct(
                _get_anchor_position(merged[i - 1]).alias("position"),
                _get_anchor_position(merged[i]).alias("other_position"),
            )

        match_indices = F.filter(
            F.sequence(F.lit(1), F.size(merged) - 1),
            lambda i: _is_same_kmer(merged[i - 1], merged[i]),
        )
        return F.transform(match_indices, build_match)

    return let(
        F.sort_array(
            F.concat(left, F.transform(right, lambda anchor: anchor + OTHER_SIDE_FLAG))
        ),
        match_adjacent,
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the position-aware Jaccard similarity of two fingerprints: 1 for identical texts, 0 for unrelated ones.

    A shared anchor counts if its position shift is zero or equals another anchor's shift, as in a copied passage.
    """

    def count_aligned(shifts: Column) -> Column:
        return F.size(
            F.filter(
                shifts,
                lambda shift, i: shift.isin(
                    0, F.get(shifts, i - 1), F.get(shifts, i + 1)
                ),
            )
        )

    position_shifts = F.transform(
        find_matching_anchors(left, right),
        lambda match: match["other_position"] - match["position"],
    )
    return let(
        let(F.sort_array(position_shifts), count_aligned),
        lambda n: n / (F.size(left) + F.size(right) - n),
    )


def _extract_anchors(
    data: Column, offset: Column, k: Column | int, s: Column | int
) -> Column:
    """Return the syncmer anchors in a chunk of at least ``k`` bytes that starts at ``offset`` in its text."""
    smer_hashes = F.transform(
        F.sequence(F.lit(1), F.length(data) - s + 1),
        lambda i: F.hash(F.substring(data, i, s)),
    )
    starts = let(
        smer_hashes, lambda hashes: _find_closed_syncmer_starts(hashes, k - s + 1)
    )
    return F.transform(
        starts,
        lambda start: _encode_anchor(F.substring(data, start + 1, k), offset + start),
    )


def _find_closed_syncmer_starts(hashes: Column, width: Column | int) -> Column:
    """Return the start indices of windows of ``width`` hashes whose first or last hash is the minimum.

    Hashes are grouped into half-window blocks, so a window fully contains a block adjacent to each endpoint's block.
    A minimal endpoint therefore cannot exceed both adjacent block minima, and one comparison prunes most positions.
    """
    block_size = F.shiftright(F.lit(width), 1)
    n_hashes = F.size(hashes)

    def find_candidates(minima: Column) -> Column:
        def filter_block(_: Column, block_index: Column) -> Column:
            positions = F.sequence(
                block_index * block_size,
                F.least(block_index * block_size + block_size, n_hashes) - 1,
            )
            threshold = F.greatest(
                F.get(minima, block_index - 1), F.get(minima, block_index + 1)
            )
            return let(
                threshold,
                lambda max_hash: F.filter(positions, lambda i: hashes[i] <= max_hash),
            )

        return F.flatten(F.transform(minima, filter_block))

    def is_window_min(endpoint: Column, start: Column) -> Column:
        return hashes[endpoint] == F.array_min(F.slice(hashes, start + 1, width))

    def find_window_starts(candidates: Column) -> Column:
        starts = F.filter(
            candidates, lambda i: (i + width <= n_hashes) & is_window_min(i, i)
        )
        ends = F.filter(
            candidates, lambda i: (i >= width - 1) & is_window_min(i, i - (width - 1))
        )
        return F.concat(starts, F.transform(ends, lambda i: i - (width - 1)))

    block_starts = F.sequence(F.lit(1), n_hashes, F.lit(block_size))
    block_minima = F.transform(
        block_starts, lambda start: F.array_min(F.slice(hashes, start, block_size))
    )
    return let(let(block_minima, find_candidates), find_window_starts)


def _encode_anchor(kmer: Column, position: Column) -> Column:
    return F.shiftleft(F.xxhash64(kmer), POSITION_BITS) + position


def _get_anchor_position(anchor: Column) -> Column:
    return anchor.bitwiseAND(OTHER_SIDE_FLAG - 1)


def _is_same_kmer(left: Column, right: Column) -> Column:
    return F.shiftright(left.bitwiseXOR(right), POSITION_BITS) == 0


def _dedup_anchors(sorted_anchors: Column) -> Column:
    return F.filter(
        sorted_anchors,
        lambda anchor, i: (i == 0)
        | ~_is_same_kmer(anchor, F.get(sorted_anchors, i - 1)),
    )
