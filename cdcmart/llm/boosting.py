"""Gradient-boosted trees that are fitted on a bounded sample and then run as one SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from cdcmart.llm.calibration import sigmoid

_SPLITS_PER_FEATURE = 24
_LEAF_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Split:
    """Rows whose feature is at most `cut` go to `low`. A leaf is the number that it adds to the margin."""

    feature: int
    cut: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        count: int = 40,
        depth: int = 4,
        rate: float = 0.4,
    ) -> BoostedTrees:
        """Each tree takes a Newton step, shortened by `rate`, on the logistic loss of those before it."""
        shares = np.linspace(0, 1, _SPLITS_PER_FEATURE + 1)
        cuts = [
            (feature, float(cut))
            for feature, values in enumerate(features.T)
            for cut in np.unique(np.quantile(values, shares, method="lower"))
        ]
        goes_low = np.column_stack(
            [features[:, feature] <= cut for feature, cut in cuts]
        ).astype(np.float64)

        def grow(rows: np.ndarray, slopes: np.ndarray, levels: int) -> Split | float:
            total = slopes[:, rows].sum(axis=1)
            if levels:
                low = slopes[:, rows] @ goes_low[rows]
                gains = (
                    _leaf_gain(low)
                    + _leaf_gain(total[:, None] - low)
                    - _leaf_gain(total)
                )
                if gains[best := int(gains.argmax())] > _MIN_GAIN:
                    sides = (rows[goes_low[rows, best] == side] for side in (1, 0))
                    return Split(
                        *cuts[best], *(grow(side, slopes, levels - 1) for side in sides)
                    )
            return float(-rate * total[0] / (total[1] + _LEAF_PENALTY))

        trees, margins = [], np.zeros(len(labels))
        for _ in range(count):
            predicted = sigmoid(margins)
            slopes = np.stack([predicted - labels, predicted * (1 - predicted)])
            trees.append(grow(np.arange(len(labels)), slopes, depth))
            margins += _predict(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """The log odds of each row."""
        return sum(
            (_predict(tree, features) for tree in self.trees), np.zeros(len(features))
        )

    def margin(self, features: Column) -> Column:
        """The same for a column that holds the features as an array."""
        columns: dict[int, Column] = {}

        def branch(tree: Split | float) -> Column | float:
            if not isinstance(tree, Split):
                return tree
            if tree.feature not in columns:
                columns[tree.feature] = features[tree.feature]
            return when(columns[tree.feature] <= tree.cut, branch(tree.low)).otherwise(
                branch(tree.high)
            )

        return sum(map(branch, self.trees), lit(0.0))


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """How much a leaf lowers the loss, given the sums of its rows' first and second derivatives."""
    return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.cut,
        _predict(tree.low, features),
        _predict(tree.high, features),
    )
