"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays for vectorized inference."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of complete binary trees of equal depth. Each array has one row per tree.

    The children of node i are 2i + 1 and 2i + 2, and a sample goes right if its feature exceeds the threshold. A node
    that doesn't split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample, traversing all trees together one level at a time."""
        n_trees, n_splits = self.features.shape
        tree_idx = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_idx, nodes])
        return _sigmoid(self.base + self.leaves[tree_idx, nodes - n_splits].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Trains a ``TreeEnsemble``. ``penalty`` is the L2 regularization term, which shrinks poorly supported leaves."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    penalty: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit trees sequentially to the logistic loss residuals. With no samples, the model always predicts 0.5."""
        n_splits = 2**self.depth - 1
        ensemble = TreeEnsemble(
            base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            features=np.zeros((self.trees, n_splits), np.intp),
            thresholds=np.full((self.trees, n_splits), np.inf),
            leaves=np.zeros((self.trees, n_splits + 1)),
        )
        if not len(samples):
            return ensemble
        edges = np.quantile(samples, np.arange(1, self.bins) / self.bins, axis=0).T
        binned = np.array(
            [
                np.searchsorted(col_edges, col)
                for col_edges, col in zip(edges, samples.T, strict=True)
            ]
        )
        margins = np.full(len(samples), ensemble.base)
        for features, thresholds, leaves in zip(
            ensemble.features, ensemble.thresholds, ensemble.leaves, strict=True
        ):
            probs = _sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(samples), np.intp)
            for width in 2 ** np.arange(self.depth):
                gains = self._gains(binned, nodes, width, residuals, hessians)
                feature, edge = np.unravel_index(gains.argmax(axis=1), edges.shape)
                threshold = np.where(
                    gains.max(axis=1) > 1e-6, edges[feature, edge], np.inf
                )
                (
                    features[width - 1 : 2 * width - 1],
                    thresholds[width - 1 : 2 * width - 1],
                ) = (feature, threshold)
                nodes = 2 * nodes + (
                    samples[np.arange(len(samples)), feature[nodes]] > threshold[nodes]
                )
            resid_sum, hess_sum = (
                np.bincount(nodes, values, n_splits + 1)
                for values in (residuals, hessians)
            )
            leaves[:] = self.learning_rate * resid_sum / (hess_sum + self.penalty)
            margins += leaves[nodes]
        return ensemble

    def _gains(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        width: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        """Compute the split gain at every bin boundary of every feature, for each node in a tree level."""

        def cumulative_histograms(values: np.ndarray) -> np.ndarray:
            sums = np.array(
                [
                    np.bincount(indices, values, width * self.bins)
                    for indices in bin_indices
                ]
            )
            return (
                sums.reshape(len(binned), width, self.bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )

        def score(resid_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
            return resid_sum**2 / (hess_sum + self.penalty)

        bin_indices = binned + nodes * self.bins
        resid_sum = cumulative_histograms(residuals)
        hess_sum = cumulative_histograms(hessians)
        left = (resid_sum[..., :-1], hess_sum[..., :-1])
        total = (resid_sum[..., -1:], hess_sum[..., -1:])
        return (
            score(*left) + score(total[0] - left[0], total[1] - left[1]) - score(*total)
        ).reshape(width, -1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
