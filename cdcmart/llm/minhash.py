"""Compute shingle sets and the half keys that form the hash tables of tensored MinHash banding.

Standard banding computes new minhashes for each of its L tables. Tensoring computes two collections of
sqrt(L) half keys, and keys each table by a pair with one half from each collection (Andoni and Indyk 2006;
Christiani, "Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor Search", 2019).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cdcmart.llm.arrays import lengths_to_bounds, concat_ranges, mix64, window_hashes
from cdcmart.llm.words import split_words

_MIN_PARITY_BITS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `min_percent`. A half key combines `half_key_hashes` minhashes. A pair exactly at the threshold shares no
    table key with probability at most `miss_chance`, and more similar pairs are missed far less often.
    """

    min_percent: int = 80
    shingle_words: int = 5
    half_key_hashes: int = 3
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 50 <= self.min_percent <= 100:
            raise ValueError("min_percent must be between 50 and 100")

    @property
    def collection_size(self) -> int:
        """The number of half keys per collection. A pair is missed if either collection has no matching key."""
        mismatch_probability = 1 - (self.min_percent / 100) ** self.half_key_hashes
        return (
            math.ceil(math.log(self.miss_chance / 2, mismatch_probability))
            if mismatch_probability
            else 1
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A non-blank text under `width` words is one shingle."""
    words = split_words(texts, lower=True)
    padded_lengths = np.maximum(words.counts, width)
    bounds = lengths_to_bounds(padded_lengths)
    padded = np.zeros(bounds[-1], np.uint64)
    padded[concat_ranges(bounds[:-1], words.counts)] = words.hashes()
    shingles = window_hashes(padded, width)
    counts = np.where(words.counts > 0, padded_lengths - width + 1, 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(bounds, counts)
    ]


def half_keys(sets: list[np.ndarray], config: SimilarityConfig) -> np.ndarray:
    """Return one row per shingle set with both collections of half keys. Equal keys only occur in the same column."""
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_bounds(sizes)[non_empty]
    # Shingle hashes are already uniform, so multiplying by an odd number serves as a random permutation.
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    seeds = mix64(np.arange(2 * config.collection_size * config.half_key_hashes))
    minhashes = np.zeros((len(sets), len(seeds)), np.uint64)
    for column, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
        minhashes[non_empty, column] = np.minimum.reduceat(values * multiplier, starts)
    return (
        mix64(minhashes + seeds)
        .reshape(len(sets), -1, config.half_key_hashes)
        .sum(axis=2)
        .view(np.int64)
    )


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a sketch of four to eight bits per shingle, setting each bit that an odd number of shingles hash to.

    The Hamming distance between two sketches is at most the size of their sets' symmetric difference. The
    number of bits is a power of two, and XORing a sketch's halves gives the sketch with half as many bits.
    """
    n_bits = max(_MIN_PARITY_BITS, 4 << (len(shingles) - 1).bit_length())
    counts = np.bincount(
        (shingles & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(counts & 1).view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
