"""A small character-level CNN over a value and its surrounding context, implemented in numpy.

Characters are embedded and passed through a 1D convolution. Activations are max- and mean-pooled
over three zones: left context, value and right context. A hidden layer maps the pooled features to
a logit. Values may have any length, since inputs are concatenated and convolved in chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cdcmart.llm.arrays import sequence_indices
from cdcmart.llm.calibration import sigmoid

# (left context, value, right context)
Snippet = tuple[str, str, str]

_NUM_ZONES = 3
# ASCII plus one out-of-vocabulary id for all other characters.
_VOCAB_SIZE = 129
_EMBEDDING_DIM = 12
_KERNEL_SIZE = 5
_NUM_FILTERS = 32
_HIDDEN_UNITS = 32
_PADDING = "\0" * (_KERNEL_SIZE // 2)
_BATCH_CHARS = 1 << 15


@dataclass(frozen=True)
class _Input:
    """Encoded snippets: a window of character ids and a zone index per character, plus each zone's length."""

    windows: np.ndarray
    zones: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, snippets: Sequence[Snippet]) -> _Input:
        # Padding stops the convolution from reading into a neighbouring snippet.
        parts = [
            part
            for before, value, after in snippets
            for part in (_PADDING + before, value, after + _PADDING)
        ]
        code_points = np.frombuffer(
            "".join([_PADDING, *parts, _PADDING]).encode("utf-32-le"), "<u4"
        )
        lengths = np.array([len(part) for part in parts])
        windows = sliding_window_view(
            np.minimum(code_points, _VOCAB_SIZE - 1), _KERNEL_SIZE
        )
        return cls(
            windows,
            sequence_indices(lengths),
            np.maximum(lengths, 1).astype(np.float32)[:, None],
        )

    def slices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(self.zones), _BATCH_CHARS):
            yield self.windows[start : start + _BATCH_CHARS], self.zones[
                start : start + _BATCH_CHARS
            ]


@dataclass(frozen=True)
class CharNetwork:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, seed: int = 0) -> CharNetwork:
        rng = np.random.default_rng(seed)
        layer_shapes = {
            "filters": (_KERNEL_SIZE * _EMBEDDING_DIM, _NUM_FILTERS),
            "hidden": (2 * _NUM_ZONES * _NUM_FILTERS, _HIDDEN_UNITS),
            "output": (_HIDDEN_UNITS, 1),
        }
        weights = {"embedding": rng.normal(0, 0.5, (_VOCAB_SIZE, _EMBEDDING_DIM))}
        for name, (fan_in, fan_out) in layer_shapes.items():
            weights[name] = rng.normal(0, np.sqrt(1 / fan_in), (fan_in, fan_out))
            weights[f"{name}_bias"] = np.zeros(fan_out)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(
        cls,
        snippets: Sequence[Snippet],
        labels: np.ndarray,
        epochs: int = 6,
        batch_size: int = 32,
        lr: float = 0.01,
    ) -> CharNetwork:
        """Minimise the logistic loss with Adam, decaying the learning rate to zero. Training is deterministic."""
        network = cls.untrained()
        rng = np.random.default_rng(0)
        moment1, moment2 = (
            {name: np.zeros_like(param) for name, param in network.weights.items()}
            for _ in range(2)
        )
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
        for step, start in enumerate(range(0, len(order), batch_size), 1):
            batch_idx = order[start : start + batch_size]
            step_size = (
                lr
                * (1 - start / len(order))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in network.gradients(
                [snippets[i] for i in batch_idx], labels[batch_idx]
            ).items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.001 * (gradient**2 - moment2[name])
                network.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return network

    def margins(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the logit (log odds) of each snippet."""
        return (
            self._decide(*self._pool(_Input.of(snippets)))[-1]
            if snippets
            else np.empty(0)
        )

    def gradients(
        self, snippets: Sequence[Snippet], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean logistic loss with respect to each weight."""
        weights = self.weights
        inputs = _Input.of(snippets)
        maxima, means = self._pool(inputs)
        pooled, hidden, logits = self._decide(maxima, means)
        d_logits = ((sigmoid(logits) - labels) / len(labels))[:, None]
        d_hidden = d_logits @ weights["output"].T * (hidden > 0)
        d_maxima, d_means = np.hsplit(
            (d_hidden @ weights["hidden"].T).reshape(-1, 2 * _NUM_FILTERS), 2
        )
        grads = {name: np.zeros_like(param) for name, param in weights.items()}
        grads |= {"output": hidden.T @ d_logits, "output_bias": d_logits.sum(axis=0)}
        grads |= {"hidden": pooled.T @ d_hidden, "hidden_bias": d_hidden.sum(axis=0)}
        for windows, zones in inputs.slices():
            embedded, activations = self._filter(windows)
            d_activations = (
                d_maxima[zones] * (activations == maxima[zones])
                + (d_means / inputs.lengths)[zones]
            )
            d_activations *= activations > 0
            grads["filters"] += embedded.T @ d_activations
            grads["filters_bias"] += d_activations.sum(axis=0)
            char_ids = windows.ravel().astype(np.intp)
            for dim, values in enumerate(
                (d_activations @ weights["filters"].T).reshape(-1, _EMBEDDING_DIM).T
            ):
                grads["embedding"][:, dim] += np.bincount(char_ids, values, _VOCAB_SIZE)
        return grads

    def _filter(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        return embedded, np.maximum(
            embedded @ self.weights["filters"] + self.weights["filters_bias"], 0
        )

    def _pool(self, inputs: _Input) -> tuple[np.ndarray, np.ndarray]:
        """Max- and mean-pool each filter's activations per zone."""
        maxima, sums = np.zeros(
            (2, len(inputs.lengths), _NUM_FILTERS), self.weights["filters"].dtype
        )
        for windows, zones in inputs.slices():
            activations = self._filter(windows)[1]
            starts = np.flatnonzero(np.diff(zones, prepend=-1))
            maxima[zones[starts]] = np.maximum(
                maxima[zones[starts]], np.maximum.reduceat(activations, starts)
            )
            sums[zones[starts]] += np.add.reduceat(activations, starts)
        return maxima, sums / inputs.lengths

    def _decide(
        self, maxima: np.ndarray, means: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pooled = np.hstack([maxima, means]).reshape(-1, 2 * _NUM_ZONES * _NUM_FILTERS)
        hidden = np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return (
            pooled,
            hidden,
            (hidden @ self.weights["output"] + self.weights["output_bias"]).ravel(),
        )
