"""Word probabilities under a unigram subword model, summed over all segmentations.

See Kudo, "Subword Regularization" (2018). Words are matched as UTF-8 bytes with a leading space.
Every single byte is a piece (byte fallback), so every word has a segmentation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cdcmart.llm.arrays import lengths_to_bounds, sequence_indices, concat_ranges
from cdcmart.llm.words import text_bytes

_NO_PIECE = -1
# Edges are kept in memory for one chunk of this many bytes per word, so words may have any length.
_STRETCH_BYTES = 4096


@dataclass(frozen=True)
class PieceVocabulary:
    """A fixed subword vocabulary whose `scores` are the natural log probabilities of its pieces.

    Pieces are stored in a trie rooted at node 0. A node's child for a given byte is one plus the
    index of `256 * node + byte` in `steps`, and `piece_at` maps each node to the piece that ends there.
    """

    scores: np.ndarray
    steps: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, scores: Mapping[bytes, float]) -> PieceVocabulary:
        """Build a vocabulary with normalised scores. Missing single bytes are added with the minimum score."""
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        transitions, terminal_nodes = {}, []
        for piece in scores:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, _NO_PIECE)
        piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        values = np.array(list(scores.values()))
        return cls(
            values - np.logaddexp.reduce(values), pd.Index(list(transitions)), piece_at
        )

    @classmethod
    def from_file(cls, model_file: str) -> PieceVocabulary:
        """Load the vocabulary from a SentencePiece model file.

        Unigram scores are used directly. BPE scores are integers that only encode the merge
        order, so BPE pieces are weighted by applying Zipf's law to their merge rank.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in piece_ids])
        if np.array_equal(scores, np.round(scores)):
            scores = -np.log(1 + np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for i in piece_ids
        )
        return cls.of(dict(zip(pieces, scores)))


class _Edges(NamedTuple):
    """Piece occurrences. Edges that start at the same offset in their words form a level and are relaxed together."""

    words: np.ndarray
    pieces: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    levels: list[slice]


class Lattice:
    """The segmentation lattice for a batch of words. States are byte positions in a word, and edges are pieces."""

    def __init__(self, words: pa.Array, vocab: PieceVocabulary) -> None:
        data, bounds = text_bytes(words)
        data, bounds = np.insert(data, bounds[:-1], ord(" ")), bounds + np.arange(
            len(bounds)
        )
        state_bounds = bounds + np.arange(len(bounds))
        self._firsts = state_bounds[:-1]
        self._lasts = state_bounds[1:] - 1
        self._stretches = range(0, np.diff(bounds).max(), _STRETCH_BYTES)
        self._edges = lru_cache(1)(
            lambda offset: _find_edges(offset, data, bounds, vocab)
        )
        self._vocabulary_size = len(vocab.scores)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        return self._forward()[self._lasts]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by `word_counts`."""
        forward = self._forward()
        backward = self._starting_at(self._lasts)
        counts = np.zeros(self._vocabulary_size)
        for edges in map(self._edges, reversed(self._stretches)):
            for level in reversed(edges.levels):
                np.logaddexp.at(
                    backward,
                    edges.sources[level],
                    backward[edges.targets[level]] + edges.weights[level],
                )
            log_joint = forward[edges.sources] + edges.weights + backward[edges.targets]
            posteriors = np.exp(log_joint - forward[self._lasts[edges.words]])
            counts += np.bincount(
                edges.pieces, posteriors * word_counts[edges.words], len(counts)
            )
        return counts

    def _forward(self) -> np.ndarray:
        """Return each state's forward log probability, summed over all paths from the start of its word."""
        log_probs = self._starting_at(self._firsts)
        for edges in map(self._edges, self._stretches):
            for level in edges.levels:
                np.logaddexp.at(
                    log_probs,
                    edges.targets[level],
                    log_probs[edges.sources[level]] + edges.weights[level],
                )
        return log_probs

    def _starting_at(self, initial_states: np.ndarray) -> np.ndarray:
        log_probs = np.full(self._lasts[-1] + 1, -np.inf)
        log_probs[initial_states] = 0
        return log_probs


def _find_edges(
    offset: int, data: np.ndarray, bounds: np.ndarray, vocab: PieceVocabulary
) -> _Edges:
    """Find pieces that start in each word's chunk at `offset`, traversing the trie from all its bytes at once."""
    lengths = np.clip(np.diff(bounds) - offset, 0, _STRETCH_BYTES)
    word_idx = sequence_indices(lengths)
    levels = concat_ranges(0, lengths)
    starts = bounds[word_idx] + offset + levels
    word_ends = bounds[word_idx + 1]
    start_idx, ends, nodes, matches = (
        np.arange(len(starts)),
        starts,
        np.zeros(len(starts), np.int64),
        [],
    )
    while len(start_idx):
        nodes = vocab.steps.get_indexer(256 * nodes + data[ends]) + 1
        ends = ends + 1
        terminal = np.flatnonzero(vocab.piece_at[nodes] != _NO_PIECE)
        matches.append(
            (start_idx[terminal], ends[terminal], vocab.piece_at[nodes[terminal]])
        )
        active = np.flatnonzero((nodes > 0) & (ends < word_ends[start_idx]))
        start_idx, ends, nodes = start_idx[active], ends[active], nodes[active]

    start_idx, ends, piece_ids = map(np.concatenate, zip(*matches))
    order = np.argsort(levels[start_idx].astype(np.uint16), kind="stable")
    start_idx, ends, piece_ids = start_idx[order], ends[order], piece_ids[order]
    words = word_idx[start_idx]
    by_level = [
        slice(*level)
        for level in pairwise(lengths_to_bounds(np.bincount(levels[start_idx])))
    ]
    return _Edges(
        words,
        piece_ids,
        starts[start_idx] + words,
        ends + words,
        vocab.scores[piece_ids],
        by_level,
    )
