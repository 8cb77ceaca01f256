"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. A leaf needs at least ``min_leaf_rows`` rows and ``min_leaf_share`` of all rows."""

    n_trees: int = 40
    depth: int = 3
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 2.0
    min_leaf_rows: int = 3
    min_leaf_share: float = 0.005


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble in flat node arrays. Leaves point to themselves, so every row can take ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row, vectorized across rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


class _Split(NamedTuple):
    feature: int
    threshold: float
    middle: float


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit boosted trees to labels in [0, 1] using Newton steps on the logistic loss.

    ``constraints`` gives each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing and
    0 for unconstrained. After a split on a constrained feature, the midpoint of the two child values bounds
    the values in both subtrees, which makes every tree, and therefore the ensemble, monotonic. With no
    training rows, the model always predicts 0.5.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    log_odds = np.full(len(labels), prior)
    min_leaf = max(
        config.min_leaf_rows, math.ceil(config.min_leaf_share * len(labels)), 1
    )
    nodes: list[tuple] = []

    def find_best_split(
        rows: np.ndarray, parent_gain: float, low: float, high: float
    ) -> _Split | None:
        values = np.take_along_axis(features.T, rows, axis=1)
        g = np.cumsum(gradient[rows], axis=1)
        h = np.cumsum(hessian[rows], axis=1)
        last = slice(min_leaf - 1, -min_leaf)
        first = slice(min_leaf, rows.shape[1] - min_leaf + 1)
        left, left_gain = _newton_step(g[:, last], h[:, last] + config.l2, low, high)
        right, right_gain = _newton_step(
            g[:, -1:] - g[:, last], h[:, -1:] - h[:, last] + config.l2, low, high
        )
        is_valid = (values[:, last] < values[:, first]) & (
            constraints[:, None] * (right - left) >= 0
        )
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, -np.inf)
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < config.min_gain:
            return None
        return _Split(
            best[0],
            (values[:, last][best] + values[:, first][best]) / 2,
            (left[best] + right[best]) / 2,
        )

    def grow_tree(rows: np.ndarray, depth: int, low: float, high: float) -> int:
        """Build the subtree for ``rows`` (row indices presorted by each feature) and return its root index."""
        value, gain = _newton_step(
            gradient[rows[0]].sum(), hessian[rows[0]].sum() + config.l2, low, high
        )
        split = (
            find_best_split(rows, gain, low, high)
            if depth and rows.shape[1] >= 2 * min_leaf
            else None
        )
        if split is None:
            log_odds[rows[0]] += config.learning_rate * value
            nodes.append((0, 0.0, len(nodes), len(nodes), config.learning_rate * value))
        else:
            goes_left = features[rows, split.feature] <= split.threshold
            bounds = {1: (low, split.middle), -1: (split.middle, high), 0: (low, high)}
            left = grow_tree(
                rows[goes_left].reshape(len(rows), -1),
                depth - 1,
                *bounds[constraints[split.feature]],
            )
            right = grow_tree(
                rows[~goes_left].reshape(len(rows), -1),
                depth - 1,
                *bounds[-constraints[split.feature]],
            )
            nodes.append((split.feature, split.threshold, left, right, 0.0))
        return len(nodes) - 1

    sorted_rows = np.argsort(features.T, axis=1, kind="stable")
    roots = []
    for _ in range(config.n_trees):
        probability = sigmoid(log_odds)
        gradient, hessian = probability - labels, probability * (1 - probability)
        roots.append(grow_tree(sorted_rows, config.depth, -math.inf, math.inf))
    return BoostedTrees(
        *map(np.array, zip(*nodes)), np.array(roots), config.depth, prior
    )


def _newton_step(gradient, hessian, low: float, high: float) -> tuple:
    """Return the optimal leaf value within the bounds and its gain (twice the loss reduction)."""
    value = np.clip(-gradient / hessian, low, high)
    return value, -value * (2 * gradient + hessian * value)
