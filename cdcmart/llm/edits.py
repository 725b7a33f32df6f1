"""Hashed blocking keys for matching word sequences within a small edit distance."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np

from cdcmart.llm.arrays import mix64

_HASH_BASE = 0x9E3779B97F4A7C15


def deletion_variants(
    hashes: np.ndarray, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a key and a pattern for each distinct variant of a line with up to `max_edits` words deleted.

    Lines within that edit distance share a key (Bocek et al., "Fast Similarity Search in Large
    Dictionaries", 2007). The pattern is a hash of all sets of deleted positions that produce the variant.
    If a line is within `max_edits` of another via a key, it is also within `max_edits` of every
    line that has the other's key and pattern.
    """
    n_words = len(hashes)
    sums = _prefix_sums(hashes * np.cumprod(np.full(n_words, _HASH_BASE, np.uint64)))
    keys, position_hashes = [], []
    for n_deleted in range(min(max_edits, n_words) + 1):
        bounds = np.array(
            [
                (-1, *positions, n_words)
                for positions in combinations(range(n_words), n_deleted)
            ]
        )
        # Each deletion shifts later words left by one position, which divides their hash terms by the base.
        inverse_powers = np.array(
            [pow(_HASH_BASE, -shift, 1 << 64) for shift in range(n_deleted + 1)],
            np.uint64,
        )
        keys.append(
            ((sums[bounds[:, 1:]] - sums[bounds[:, :-1] + 1]) * inverse_powers).sum(
                axis=1
            )
        )
        position_hashes.append(mix64(bounds[:, :-1]).sum(axis=1))
    unique_keys, variant_idx = np.unique(np.concatenate(keys), return_inverse=True)
    patterns = np.zeros(len(unique_keys), np.uint64)
    np.add.at(patterns, variant_idx, np.concatenate(position_hashes))
    return unique_keys.view(np.int64), patterns.view(np.int64)


def segment_keys(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return one row of blocking keys per line, such that lines within `max_edits` always share a key.

    That many edits leave one of the shorter line's `max_edits + 1` segments intact, shifted by a
    bounded offset (Li et al., "Pass-Join", 2011). Lines must have more than `2 * max_edits` words.
    """
    sums = _prefix_sums(hashes)
    n_segments = max_edits + 1
    keys = []
    for length_diff in range(n_segments):
        short_len = lengths - length_diff
        for segment in range(n_segments):
            start = starts + segment * short_len // n_segments
            end = starts + (segment + 1) * short_len // n_segments
            remaining = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining),
                min(segment, length_diff + remaining) + 1,
            ):
                keys.append(
                    sums[end + shift]
                    - sums[start + shift]
                    + mix64(short_len * n_segments + segment)
                )
    return np.column_stack(keys).view(np.int64)


def end_keys(
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    max_edits: int,
    min_words: int,
) -> np.ndarray:
    """Like `segment_keys`, but return fewer, length-independent keys for lines of at least `min_words` words.

    One end of a line has at most half of the edits. They leave one of its segments intact, shifted
    by no more words than there are segments between it and that end.
    """
    sums = _prefix_sums(hashes)
    n_segments = max_edits // 2 + 1
    keys = []
    width = min_words // (2 * n_segments)
    salts = mix64(np.arange(2 * n_segments)).reshape(-1, 2)
    for segment, (head_salt, tail_salt) in enumerate(salts):
        for offset in range(segment * (width - 1), segment * (width + 1) + 1):
            head = starts + offset
            tail = starts + lengths - offset
            keys += [
                sums[head + width] - sums[head] + head_salt,
                sums[tail] - sums[tail - width] + tail_salt,
            ]
    return np.column_stack(keys).view(np.int64)


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_edits`."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if mismatch is None:
        return True
    edits = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[mismatch + a :], right[mismatch + b :], max_edits - 1
        )
        for a, b in edits
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
