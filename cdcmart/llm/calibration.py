"""Calibrate classifier margins into probabilities and choose a threshold that meets a target recall."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# One in this many labelled texts is held out from training for calibration.
CALIBRATION_FOLDS = 4
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Calibration:
    """Maps a margin to a probability with `sigmoid(slope * margin + intercept)`."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit Platt scaling. Smoothed targets keep the slope finite when the classes are separable."""
        num_positives = labels.sum()
        num_negatives = (~labels).sum()
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])
        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ weights)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
            weights -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return cls(*weights.tolist())

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins.astype(np.float64) + self.intercept)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def threshold_for_recall(positive_probs: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold that achieves `min_recall` on the positive examples, capped at 0.5."""
    if not len(positive_probs):
        return 0.5
    min_true_positives = max(1, math.ceil(min_recall * len(positive_probs)))
    return min(0.5, float(np.sort(positive_probs)[-min_true_positives]))


def require_both_classes(labels: np.ndarray, calibration_mask: np.ndarray) -> None:
    if any(
        len(set(labels[mask])) < 2 for mask in (calibration_mask, ~calibration_mask)
    ):
        raise ValueError(
            "too few labelled texts: fitting and calibrating each need true and false candidates"
        )
