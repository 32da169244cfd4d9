"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard similarity: the sum of
the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from skytally.llm.batches import GOLDEN, lengths_to_offsets, hash_integers
from skytally.llm.shingles import WeightedShingles

TABLE_BITS = 12
ELEMENT_CHUNK_SIZE = 256


class WeightedSampler:
    """Draw ``n_samples`` from weighted sets whose elements are 64-bit hashes.

    For each element and sample, the algorithm needs ``r`` and ``c`` from Gamma(2, 1) and ``beta`` from Uniform(0, 1).
    Generating them would dominate the runtime, so separate bit ranges of the element index precomputed lookup
    tables. ``r`` is the sum of two exponentials, which gives it the long tail needed for large sets.
    """

    def __init__(self, n_samples: int) -> None:
        bits = hash_integers(np.arange(5 * n_samples << TABLE_BITS)) >> np.uint64(12)
        uniforms = ((bits + 0.5) / 2**52).reshape(5, 1 << TABLE_BITS, n_samples)
        self._exponentials = -np.log(uniforms[:2]).astype(np.float32)
        self._log_c = np.log(-np.log(uniforms[2] * uniforms[3])).astype(np.float32)
        self._beta = uniforms[4].astype(np.float32)
        self._shifts = np.arange(0, 4 * TABLE_BITS, TABLE_BITS)[:, None]
        self._samples = np.arange(n_samples)

    def __call__(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: one hash per sample, combining an element and its quantized log weight."""
        min_log_a = np.full(len(self._samples), np.inf)
        signature = np.zeros(len(self._samples), np.uint64)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        table_indices = (elements.view(np.int64) >> self._shifts) & (
            (1 << TABLE_BITS) - 1
        )
        for start in range(0, len(elements), ELEMENT_CHUNK_SIZE):
            chunk = slice(start, start + ELEMENT_CHUNK_SIZE)
            tables = (*self._exponentials, self._log_c, self._beta)
            r, r_second_term, log_c, beta = (
                table.take(indices, axis=0)
                for table, indices in zip(tables, table_indices[:, chunk])
            )
            r += r_second_term
            t = np.floor(log_weights[chunk] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=0), self._samples
            candidates = (
                elements[chunk][min_idx[0]]
                + t[min_idx].astype(np.int64).view(np.uint64) * GOLDEN
            )
            signature = np.where(log_a[min_idx] < min_log_a, candidates, signature)
            min_log_a = np.minimum(min_log_a, log_a[min_idx])
        return signature


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per band for each row of ``signatures``."""
    positional_hashes = hash_integers(
        signatures + hash_integers(np.arange(signatures.shape[1]), seed=2)
    )
    return (
        positional_hashes.reshape(len(signatures), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def weighted_jaccard(
    query: WeightedShingles, candidates: Sequence[WeightedShingles]
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of ``query`` to each candidate. All sets must be non-empty."""
    elements, weights = query
    candidate_elements, candidate_weights = map(np.concatenate, zip(*candidates))
    starts = lengths_to_offsets([len(shingles) for shingles, _ in candidates])[:-1]
    indices = np.searchsorted(elements[:-1], candidate_elements)
    intersection = np.add.reduceat(
        np.minimum(weights[indices], candidate_weights)
        * (elements[indices] == candidate_elements),
        starts,
    )
    return intersection / (
        weights.sum() + np.add.reduceat(candidate_weights, starts) - intersection
    )
