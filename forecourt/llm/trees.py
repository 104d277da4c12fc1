"""Decision trees and gradient boosting, fitted on small tables and stored as flat arrays for vectorised scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_SPLIT_CANDIDATES = 63
_MIN_SPLIT_GAIN = 1e-9


@dataclass(frozen=True)
class Forest:
    """An additive tree ensemble, stored as one array per node attribute.

    A row moves to child ``left``, or to ``left + 1`` if its ``feature`` exceeds the ``threshold``. Leaves point to
    themselves, so all rows can traverse all trees in ``depth`` vectorised steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return ``base`` plus the sum of leaf values for each row."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.left[nodes] + goes_right
        return self.base + self.value[nodes].sum(axis=1)


def _cuts(column: np.ndarray) -> np.ndarray:
    """Return split thresholds at midpoints between adjacent values, forming roughly equal-frequency bins."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) <= _MAX_SPLIT_CANDIDATES:
        return midpoints
    quantiles = np.quantile(
        column, np.linspace(0, 1, _MAX_SPLIT_CANDIDATES, endpoint=False)
    )
    return midpoints[
        np.unique(np.searchsorted(midpoints, quantiles).clip(max=len(midpoints) - 1))
    ]


class _TreeBuilder:
    """Builds trees from gradient and Hessian histograms (Chen and Guestrin, "XGBoost", 2016)."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: Sequence[int],
        max_depth: int,
        least_weight: float,
        ridge: float,
        ask_first: int | None = None,
    ):
        self._cuts = [_cuts(column) for column in features.T]
        self._bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._cuts, features.T)
            ]
        )
        self._directions = np.array(monotone_constraints)
        self._depth = max_depth
        self._least_weight = least_weight
        self._ridge = ridge
        self._ask_first = ask_first
        self._nodes: list[tuple[int, float, int, float] | None] = []
        self._roots: list[int] = []

    def _best_split(
        self, rows: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple
    ) -> tuple | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None if there is no gain."""
        bins = self._bins[:, rows]
        left_g, left_h = (
            np.stack(
                [
                    np.bincount(column, weights, _MAX_SPLIT_CANDIDATES + 1)
                    for column in bins
                ]
            ).cumsum(axis=1)
            for weights in (gradient[rows], hessian[rows])
        )
        g = np.stack([left_g, left_g[:, -1:] - left_g])
        h = np.stack([left_h, left_h[:, -1:] - left_h])
        values = np.clip(-g / (h + self._ridge), *bounds)
        loss = (g * values + (h + self._ridge) * values**2 / 2).sum(axis=0)
        is_valid = (h >= self._least_weight).all(axis=0) & (
            (values[1] - values[0]) * self._directions[:, None] >= 0
        )
        gain = np.where(is_valid, loss[:, -1:] - loss, 0.0)
        best_gain = gain.max(axis=1)
        feature = (
            self._ask_first
            if self._ask_first is not None
            and best_gain[self._ask_first] > _MIN_SPLIT_GAIN
            else best_gain.argmax()
        )
        if best_gain[feature] <= _MIN_SPLIT_GAIN:
            return None
        # Thresholds separated by empty bins tie on gain. Pick the middle one to maximize the margin on both sides.
        tied_bins = np.flatnonzero(gain[feature] == best_gain[feature])
        split_bin = tied_bins[len(tied_bins) // 2]
        return feature, split_bin, values[:, feature, split_bin].mean()

    def add_tree(
        self, gradient: np.ndarray, hessian: np.ndarray, shrinkage: float
    ) -> np.ndarray:
        """Add a tree to the ensemble and return its prediction for each training row."""
        predictions = np.zeros(len(gradient))
        self._roots.append(len(self._nodes))
        self._nodes.append(None)
        stack = [
            (self._roots[-1], np.arange(len(gradient)), self._depth, (-np.inf, np.inf))
        ]
        while stack:
            node, rows, remaining_depth, bounds = stack.pop()
            split = (
                self._best_split(rows, gradient, hessian, bounds)
                if remaining_depth
                else None
            )
            if split is None:
                value = shrinkage * np.clip(
                    -gradient[rows].sum() / (hessian[rows].sum() + self._ridge), *bounds
                )
                self._nodes[node], predictions[rows] = (0, np.inf, node, value), value
                continue
            feature, split_bin, mid = split
            left = len(self._nodes)
            direction = self._directions[feature]
            self._nodes[node] = (feature, self._cuts[feature][split_bin], left, 0.0)
            self._nodes += [None, None]
            # Enforce the monotonic constraint: no leaf in the lower subtree may exceed a leaf in the upper one.
            child_bounds = (
                [(bounds[0], mid), (mid, bounds[1])][::direction]
                if direction
                else [bounds, bounds]
            )
            goes_left = self._bins[feature, rows] <= split_bin
            stack.append((left, rows[goes_left], remaining_depth - 1, child_bounds[0]))
            stack.append(
                (left + 1, rows[~goes_left], remaining_depth - 1, child_bounds[1])
            )
        return predictions

    def forest(self, base: float) -> Forest:
        """Return the trees built so far as a ``Forest``."""
        return Forest(
            np.array(self._roots), *map(np.array, zip(*self._nodes)), self._depth, base
        )


def fit_decision_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
    ask_first: int,
) -> Forest:
    """Fit a single tree using Gini impurity. Each leaf predicts its fraction of positive labels.

    Splits use the feature ``ask_first`` whenever it has positive gain, and fall back to the other features otherwise.
    """
    builder = _TreeBuilder(
        features,
        [0] * features.shape[1],
        max_depth,
        min_samples_leaf,
        ridge=1e-9,
        ask_first=ask_first,
    )
    builder.add_tree(-labels.astype(float), np.ones(len(labels)), shrinkage=1.0)
    return builder.forest(0.0)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    n_trees: int = 40,
    max_depth: int = 4,
) -> Forest:
    """Fit gradient-boosted trees that predict the log odds of label 1, or 0 if the training set is empty.

    Predictions are non-decreasing in features with a constraint of 1, and non-increasing in those with -1.
    """
    builder = _TreeBuilder(
        features, monotone_constraints, max_depth, least_weight=0.25, ridge=1.0
    )
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), base)
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        log_odds += builder.add_tree(probs - labels, probs * (1 - probs), shrinkage=0.3)
    return builder.forest(base)


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability without overflowing on extreme values."""
    return (1 + np.tanh(log_odds / 2)) / 2
