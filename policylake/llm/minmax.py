"""Shingle sets and min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased estimators per
permutation. They are negatively correlated, so the estimate has lower variance than plain MinHash.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from policylake.llm.words import mix64, split_words, group_offsets


class Banding(NamedTuple):
    """LSH parameters: a signature of ``2 * permutations`` values, in bands of ``rows`` values."""

    permutations: int
    rows: int

    @classmethod
    def to_find(cls, similarity: float, miss_probability: float, rows: int) -> Banding:
        """Choose enough bands to miss a pair at ``similarity`` with at most ``miss_probability``."""
        collision_probability = similarity**rows
        bands = (
            math.log(miss_probability) / math.log1p(-collision_probability)
            if collision_probability < 1
            else 1
        )
        return cls(rows * math.ceil(bands / 2), rows)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes."""
    words = split_words(pc.ascii_lower(texts))
    *_, ngrams = words.ngrams(shingle_words)
    text_indices = words.owners()
    is_complete = (
        words.places() >= np.minimum(words.counts, shingle_words)[text_indices] - 1
    )
    shingles = ngrams[is_complete]
    text_indices = text_indices[is_complete]
    for text_shingles in np.split(shingles, np.flatnonzero(np.diff(text_indices)) + 1):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, permutations: int
) -> np.ndarray:
    """Return each set's per-permutation minima followed by its maxima. Empty sets get zeros."""
    seeds = mix64(np.arange(1, permutations + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | 1
    increments = (seeds >> np.uint64(32)).astype(np.uint32)
    non_empty = sizes > 0
    values = mix64(shingles).astype(np.uint32)
    starts = group_offsets(sizes)[non_empty]
    extrema = np.zeros((2, permutations, len(sizes)), np.uint32)
    permuted = np.empty_like(values)
    for i, (multiplier, increment) in enumerate(zip(multipliers, increments)):
        np.multiply(values, multiplier, out=permuted)
        permuted += increment
        extrema[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        extrema[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return extrema.reshape(2 * permutations, -1).T


def compute_band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """Hash each signature band to a 64-bit key. A permutation's min and max never share a band."""
    bands = signatures.reshape(len(signatures), -1, rows)
    keys = np.arange(1, bands.shape[1] + 1, dtype=np.uint64)
    for row in range(rows):
        keys = mix64(keys) + bands[:, :, row]
    return keys.astype(np.int64)
