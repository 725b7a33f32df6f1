"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def count_per_sequence(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most `max_weight`. An oversized element gets its own slice."""
    bounds, start = lengths_to_bounds(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_weight, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and sequence offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Permute 64-bit values so that every bit depends on all others (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive 64-bit hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    weights = mix64(np.arange(window_size)) | np.uint64(1)
    return mix64(
        sum(
            hashes[offset : offset + num_windows] * weight
            for offset, weight in enumerate(weights)
        )
    )
