"""Gradient-boosted trees and isotonic calibration, fitted on a bounded in-memory sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """An additive ensemble of complete binary trees. Node ``n`` has children ``2n`` and ``2n + 1``; the root is 1."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
        l2_penalty: float = 2.0,
        min_gain: float = 2.0,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, growing each tree level by level from histograms."""
        edges = np.array([_bin_edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, samples.T)
            ]
        )
        flat_bins = binned + _BINS * np.arange(len(edges))[:, None]
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        shape = num_trees, 1 << depth
        model = cls(bias, np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape))
        margins = np.full(len(labels), bias)
        for tree in range(num_trees):
            probs = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.ones(len(labels), int)
            for level in range(depth):
                width = 1 << level
                hist_indices = flat_bins + (nodes - width) * edges.size
                cum_residual, cum_hessian = (
                    _cumulative_histograms(hist_indices, values, width)
                    for values in (residuals, hessians)
                )
                left_score = cum_residual**2 / (cum_hessian + l2_penalty)
                right_score = (cum_residual[..., -1:] - cum_residual) ** 2 / (
                    cum_hessian[..., -1:] - cum_hessian + l2_penalty
                )
                gains = (left_score + right_score - left_score[..., -1:]).reshape(
                    width, -1
                )
                best_split = gains.argmax(axis=1)
                should_split = gains.max(axis=1) > min_gain
                model.features[tree, width : 2 * width] = best_split // _BINS
                model.thresholds[tree, width : 2 * width] = np.where(
                    should_split, edges.flat[best_split], np.inf
                )
                nodes = model._descend(tree, nodes, samples)
            leaf_indices = nodes - shape[1]
            leaf_sums = (
                np.bincount(leaf_indices, values, shape[1])
                for values in (residuals, hessians)
            )
            model.leaves[tree] = (
                learning_rate * next(leaf_sums) / (next(leaf_sums) + l2_penalty)
            )
            margins += model.leaves[tree, leaf_indices]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each sample."""
        num_trees, num_leaves = self.leaves.shape
        margins = np.full(len(samples), self.bias)
        for tree in range(num_trees):
            nodes = np.ones(len(samples), int)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = self._descend(tree, nodes, samples)
            margins += self.leaves[tree, nodes - num_leaves]
        return margins

    def _descend(self, tree: int, nodes: np.ndarray, samples: np.ndarray) -> np.ndarray:
        values = samples[np.arange(len(samples)), self.features[tree, nodes]]
        return 2 * nodes + (values > self.thresholds[tree, nodes])


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Maps scores to probabilities by isotonic regression, interpolating linearly between steps."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm (PAVA). Tied scores are pooled first."""
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        pools: list[tuple[float, float, float, float]] = []
        for score, total, count in zip(
            unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            min_score = score
            while pools and pools[-1][2] * count >= total * pools[-1][3]:
                min_score, _, prev_total, prev_count = pools.pop()
                total = total + prev_total
                count = count + prev_count
            pools.append((min_score, score, total, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def _cumulative_histograms(
    hist_indices: np.ndarray, values: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the cumulative sum of ``values`` over the bins of each node and feature."""
    sums = np.bincount(
        hist_indices.ravel(),
        np.tile(values, len(hist_indices)),
        num_nodes * len(hist_indices) * _BINS,
    )
    return sums.reshape(num_nodes, len(hist_indices), _BINS).cumsum(axis=2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway between distinct values, so sparse features get as many as dense ones."""
    unique_values = np.unique(values)
    midpoints = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]
