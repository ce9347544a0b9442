"""Gradient-boosted trees on small integer features, with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from claimsieve.llm.logistic import fit_logistic, sigmoid

# Number of histogram bins. Larger feature values are clipped to the last bin.
N_BINS = 48
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree in heap order. A row goes right at node `n` if feature `columns[n]` exceeds `limits[n]`."""

    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def values(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf value. Evaluating every split on uint8 arrays is faster than per-row traversal."""
        goes_right = (
            features.T[self.columns] > self.limits[:, None].astype(np.uint8)
        ).view(np.uint8)
        leaf_ids = np.arange(
            len(self.leaves), dtype=np.min_scalar_type(len(self.leaves))
        )[:, None]
        while n_nodes := len(leaf_ids) // 2:
            leaf_ids = leaf_ids[::2] + goes_right[n_nodes - 1 : 2 * n_nodes - 1] * (
                leaf_ids[1::2] - leaf_ids[::2]
            )
        return self.leaves.take(leaf_ids[0])


@dataclass(frozen=True)
class BoostedTrees:
    """A classifier whose log-odds are `scale` times the sum of its tree outputs, plus `shift`."""

    trees: list[Tree]
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the raw margin (sum of tree outputs) for each row."""
        features = np.minimum(features, N_BINS - 1).astype(np.uint8, order="F")
        return sum(
            (tree.values(features) for tree in self.trees), np.zeros(len(features))
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.scale * self.margins(features) + self.shift)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated with Platt scaling. The given rows should be held out from training."""
        scale, shift = fit_logistic(
            np.column_stack([self.margins(features), np.ones(len(labels))]), labels
        )
        return replace(self, scale=scale, shift=shift)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss (Friedman, 2001), using histogram-based splits."""
    features = np.minimum(features, N_BINS - 1)
    margins, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _fit_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += trees[-1].values(features)
    return BoostedTrees(trees)


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold from 0.50 to 0.99 that achieves `min_precision`, or infinity if none does."""
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return float("inf")


def _fit_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    rows, nodes = np.arange(len(features)), np.zeros(len(features), np.intp)
    columns, thresholds = [], []
    for n_nodes in 1 << np.arange(depth):
        bin_ids = nodes * N_BINS + features.T
        histograms = [
            np.bincount(ids, stat, n_nodes * N_BINS)
            for stat in (residuals, hessians)
            for ids in bin_ids
        ]
        left = np.reshape(histograms, (2, len(bin_ids), n_nodes, N_BINS)).cumsum(
            axis=-1
        )
        gains = sum(
            residual**2 / (hessian + _L2_PENALTY)
            for residual, hessian in (left, left[..., -1:] - left)
        )
        column, threshold = np.divmod(
            gains.swapaxes(0, 1).reshape(n_nodes, -1).argmax(axis=1), N_BINS
        )
        columns.append(column)
        thresholds.append(threshold)
        nodes = 2 * nodes + (features[rows, column[nodes]] > threshold[nodes])
    residual, hessian = (
        np.bincount(nodes, stat, 1 << depth) for stat in (residuals, hessians)
    )
    return Tree(
        np.concatenate(columns),
        np.concatenate(thresholds),
        learning_rate * residual / (hessian + _L2_PENALTY),
    )
