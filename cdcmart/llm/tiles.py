"""Find near-duplicate edges between the two sides of a tile, within a single task.

A tile has one row per document and side, with its `group`, the `size` of its shingle set, its `parity`
sketch and, where needed, the `shingles`. Rows flagged as `probe` are compared with the non-probe rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def has_candidate_edge(tile: pa.Table, min_percent: int) -> np.ndarray:
    """Return a mask of the rows that have a candidate edge to another group, based on their sketches."""
    has_candidate = np.zeros(len(tile), np.bool_)
    for probe, candidates in _find_candidates(
        tile, tile["group"].to_numpy(), min_percent
    ):
        has_candidate[candidates] = has_candidate[probe] = True
    return has_candidate


def find_spanning_edges(tile: pa.Table, min_percent: int) -> Iterator[tuple[int, int]]:
    """Yield group pairs that form a spanning forest of the edges verified by exact Jaccard similarity."""
    groups = tile["group"].to_numpy().copy()
    shingles = _to_numpy_arrays(tile["shingles"])
    for probe, candidates in _find_candidates(tile, groups, min_percent):
        while len(candidates := candidates[groups[candidates] != groups[probe]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = len(
                np.intersect1d(shingles[probe], shingles[candidate], assume_unique=True)
            )
            if (100 + min_percent) * overlap >= min_percent * (
                len(shingles[probe]) + len(shingles[candidate])
            ):
                yield groups[probe], groups[candidate]
                groups[groups == groups[probe]] = groups[candidate]


def _find_candidates(
    tile: pa.Table, groups: np.ndarray, min_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the rows from other groups that pass the sketch filter, closest first."""
    sizes = tile["size"].to_numpy()
    parities = _to_numpy_arrays(tile["parity"])
    is_probe = tile["probe"].to_numpy()
    widths = np.array([len(parity) for parity in parities])
    for width in np.unique(widths):
        # Matching sets differ in size by at most a factor of two, and so do their sketches.
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        sketches = np.stack(
            [np.bitwise_xor.reduce(parities[row].reshape(-1, width)) for row in rows]
        ).view(np.uint64)
        targets = rows[~is_probe[rows]]
        target_sketches = sketches[~is_probe[rows]]
        for probe, probe_sketch in zip(rows[is_probe[rows]], sketches[is_probe[rows]]):
            eligible = (groups[targets] != groups[probe]) & (
                np.minimum(widths[targets], widths[probe]) == width
            )
            candidates = targets[eligible]
            distances = np.bitwise_count(target_sketches[eligible] ^ probe_sketch).sum(
                axis=1, dtype=np.int64
            )
            distances = np.maximum(distances, np.abs(sizes[candidates] - sizes[probe]))
            is_close = (100 + min_percent) * distances <= (100 - min_percent) * (
                sizes[candidates] + sizes[probe]
            )
            if is_close.any():
                yield probe, candidates[is_close][np.argsort(distances[is_close])]


def _to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    list_array = column.combine_chunks()
    return np.split(
        list_array.flatten().to_numpy(), np.cumsum(list_array.value_lengths())[:-1]
    )
