"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

RISING, FREE, FALLING = 1, 0, -1


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``penalty`` is the L2 leaf penalty; ``bins`` caps the candidate splits per feature."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.5
    bins: int = 64


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted ensemble. Node ``n`` routes a row to ``left[n]`` if its ``feature[n]`` value is at most
    ``threshold[n]``, else to ``left[n] + 1``. A leaf points to itself and adds ``value[n]`` to the log-odds.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict log-odds. Traversal is vectorised over all rows and trees, one level per iteration."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
        return self.bias + self.value[nodes].sum(axis=1)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the positive-class log-odds, smoothed with one 0.9 pseudo-label so an untrained filter keeps all rows."""
    return float(np.log((labels.sum() + 0.9) / (len(labels) - labels.sum() + 0.1)))


def _compute_split_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return split thresholds, half at quantiles and half evenly spaced, snapped midway between adjacent values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(0)
    fractions = np.linspace(0, 1, bins // 2)
    candidates = np.concatenate(
        [np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)]
    )
    upper_idx = np.unique(
        np.clip(
            np.searchsorted(distinct, candidates, side="right"), 1, len(distinct) - 1
        )
    )
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


class _TreeBuilder:
    """Builds trees from gradient histograms, appending their nodes to a shared list."""

    def __init__(
        self, rows: np.ndarray, constraints: Sequence[int], settings: BoostingParams
    ):
        self.directions = constraints
        self.settings = settings
        self.thresholds = [
            _compute_split_thresholds(values, settings.bins) for values in rows.T
        ]
        self.bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.thresholds, rows.T, strict=True)
        ]
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def add_tree(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Fit one tree and return its contribution to each row's log-odds.

        A split on a constrained feature divides the allowed range of leaf values between its two subtrees.
        """
        updates = np.zeros(len(gradient))
        stack = [(len(self.nodes), np.arange(len(gradient)), 0, -np.inf, np.inf)]
        self.nodes.append(None)
        while stack:
            node, row_idx, depth, low, high = stack.pop()
            grad_hess = (gradient[row_idx], hessian[row_idx])
            split = (
                self._best_split(row_idx, *grad_hess, low, high)
                if depth < self.settings.depth
                else None
            )
            if split is None:
                value = (
                    self.settings.learning_rate
                    * self._leaf(grad_hess[0].sum(), grad_hess[1].sum(), low, high)[0]
                )
                self.nodes[node], updates[row_idx] = (0, np.inf, node, value), value
                continue
            feature, split_bin, midpoint = split
            ranges = {
                RISING: [(low, midpoint), (midpoint, high)],
                FALLING: [(midpoint, high), (low, midpoint)],
            }
            left_range, right_range = ranges.get(
                self.directions[feature], [(low, high)] * 2
            )
            left = len(self.nodes)
            left_mask = self.bins[feature][row_idx] <= split_bin
            self.nodes[node] = (feature, self.thresholds[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            stack.append((left, row_idx[left_mask], depth + 1, *left_range))
            stack.append((left + 1, row_idx[~left_mask], depth + 1, *right_range))
        return updates

    def _leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> tuple:
        """Return the optimal leaf value within ``[low, high]`` and the resulting loss reduction."""
        regularised_hessian = hessian + self.settings.penalty
        value = np.clip(-gradient / regularised_hessian, low, high)
        return value, -(gradient * value + regularised_hessian * value**2 / 2)

    def _best_split(
        self,
        row_idx: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        best = None
        best_gain = (
            self._leaf(gradient.sum(), hessian.sum(), low, high)[1]
            + self.settings.min_gain
        )
        for feature, edges in enumerate(self.thresholds):
            bins = self.bins[feature][row_idx]
            counts, g, h = (
                np.bincount(bins, w, len(edges) + 1).cumsum()
                for w in (None, gradient, hessian)
            )
            left_value, left_gain = self._leaf(g, h, low, high)
            right_value, right_gain = self._leaf(g[-1] - g, h[-1] - h, low, high)
            is_valid = (
                np.minimum(counts, counts[-1] - counts) >= self.settings.min_leaf_rows
            )
            is_valid &= self.directions[feature] * (right_value - left_value) >= 0
            gains = np.where(is_valid, left_gain + right_gain, -np.inf)
            if gains[best_bin := int(gains.argmax())] > best_gain:
                best = (
                    feature,
                    best_bin,
                    (left_value[best_bin] + right_value[best_bin]) / 2,
                )
                best_gain = gains[best_bin]
        return best


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingParams,
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting on the logistic loss. With all other features fixed, predictions are
    non-decreasing in each ``RISING`` feature and non-increasing in each ``FALLING`` feature.
    """
    builder = _TreeBuilder(rows, constraints, settings)
    roots = []
    bias = prior_log_odds(labels)
    log_odds = np.full(len(labels), bias)
    for _ in range(settings.trees):
        probs = logistic(log_odds)
        roots.append(len(builder.nodes))
        log_odds += builder.add_tree(probs - labels, probs * (1 - probs))
    return TreeEnsemble(
        bias,
        settings.depth,
        np.array(roots),
        *map(np.array, zip(*builder.nodes, strict=True)),
    )
