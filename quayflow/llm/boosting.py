"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Each tree is a complete binary tree in heap order: node `i` has children `2i` and `2i + 1`.
This vectorizes traversal across all rows and trees, with one array operation per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted trees, stored with one row per tree and one column per node. Values above a threshold go right."""

    baseline: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        n_trees, n_leaves = self.leaves.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.ones((len(samples), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.baseline + self.leaves[tree_ids, node_ids - n_leaves].sum(axis=1)
        )


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient boosting trainer. Each tree takes a Newton step on the current ensemble's logistic loss."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_weight: float = 0.2

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble. It predicts 0.5 if trained on no rows, and close to the label if trained on one class."""
        n_leaves = 1 << self.depth
        baseline = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        shape = self.trees if len(samples) else 0, n_leaves
        ensemble = TreeEnsemble(
            baseline, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
        )
        bin_edges = np.array([self._edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T, strict=True)
            ]
        )

        margins = np.full(len(samples), baseline)
        row_ids = np.arange(len(samples))
        for tree in range(shape[0]):
            predictions = _sigmoid(margins)
            gradients = predictions - labels
            hessians = predictions * (1 - predictions)
            node_ids = np.zeros(len(samples), np.intp)
            for level_start in 1 << np.arange(self.depth):
                features, split_bins = self._best_splits(
                    binned, node_ids, level_start, gradients, hessians
                )
                ensemble.features[tree, level_start : 2 * level_start] = features
                ensemble.thresholds[tree, level_start : 2 * level_start] = bin_edges[
                    features, split_bins
                ]
                node_ids = 2 * node_ids + (
                    binned[features[node_ids], row_ids] > split_bins[node_ids]
                )
            steps = np.bincount(node_ids, gradients, n_leaves) / (
                np.bincount(node_ids, hessians, n_leaves) + self.l2
            )
            ensemble.leaves[tree] = -self.learning_rate * steps
            margins += ensemble.leaves[tree, node_ids]
        return ensemble

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, midway between adjacent values. The last edge is infinite."""
        unique_values, counts = np.unique(column, return_counts=True)
        edge_indices = np.searchsorted(
            np.cumsum(counts), np.arange(1, self.bins + 1) * len(column) / self.bins
        )
        return np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)[
            edge_indices
        ]

    def _best_splits(
        self,
        binned: np.ndarray,
        node_ids: np.ndarray,
        n_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best feature and last left-child bin per node in a level. With no gain, all bins go left."""
        left = np.empty((2, n_nodes, len(binned), self.bins))
        node_offsets = node_ids * self.bins
        for feature, bins in enumerate(binned):
            hist_indices = node_offsets + bins
            for stat, weights in enumerate((gradients, hessians)):
                left[stat, :, feature] = np.bincount(
                    hist_indices, weights, n_nodes * self.bins
                ).reshape(n_nodes, -1)
        left = left.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left

        def score_node(stats: np.ndarray) -> np.ndarray:
            return stats[0] ** 2 / (stats[1] + self.l2)

        is_valid = np.minimum(left[1], right[1]) >= self.min_leaf_weight
        gains = np.where(
            is_valid, score_node(left) + score_node(right) - score_node(parent), 0
        ).reshape(n_nodes, -1)
        return np.divmod(
            np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), self.bins - 1),
            self.bins,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
