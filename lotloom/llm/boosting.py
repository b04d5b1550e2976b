"""Gradient-boosted trees for binary classification, small enough to train on a bounded sample and score in a task."""

from typing import NamedTuple

import numpy as np

from lotloom.llm.arrays import sigmoid

_HISTOGRAM_BINS = 32


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` has children ``2n`` and ``2n + 1``, and the root is 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(samples), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.cuts[trees, nodes])
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> TreeEnsemble:
    """Fit trees by Newton boosting on the logistic loss, splitting each level using histograms over quantile bins."""
    n_features = samples.shape[1]
    edges = np.quantile(
        samples, np.linspace(0, 1, _HISTOGRAM_BINS), axis=0, method="lower"
    ).T
    for feature_edges, column in zip(edges, samples.T):
        if len(values := np.unique(column)) <= _HISTOGRAM_BINS:
            feature_edges[:] = values[
                np.minimum(np.arange(_HISTOGRAM_BINS), len(values) - 1)
            ]
    binned = np.column_stack(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, samples.T)
        ]
    )
    flat_bins = binned + _HISTOGRAM_BINS * np.arange(n_features)
    row_indices = np.arange(len(samples))

    ensemble = TreeEnsemble(
        np.zeros((n_trees, 1 << depth), np.intp), *np.zeros((2, n_trees, 1 << depth))
    )
    margins = np.zeros(len(samples))
    for features, thresholds, leaves in zip(*ensemble):
        probs = sigmoid(margins)
        nodes = np.zeros(len(samples), np.intp)
        residuals, hessians = labels - probs, probs * (1 - probs)
        hist_weights = [np.repeat(stat, n_features) for stat in (residuals, hessians)]
        for width in (1 << level for level in range(depth)):
            hist_indices, shape = (
                flat_bins + (nodes * n_features * _HISTOGRAM_BINS)[:, None]
            ).ravel(), (width, n_features, _HISTOGRAM_BINS)
            cum_resid, cum_hess = (
                np.bincount(hist_indices, weights, np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for weights in hist_weights
            )
            gains = cum_resid**2 / (cum_hess + 1) + (
                cum_resid[..., -1:] - cum_resid
            ) ** 2 / (cum_hess[..., -1:] - cum_hess + 1)
            feature, split_bin = np.divmod(
                gains.reshape(width, -1).argmax(axis=1), _HISTOGRAM_BINS
            )
            features[width : 2 * width], thresholds[width : 2 * width] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (binned[row_indices, feature[nodes]] > split_bin[nodes])
        leaves[:] = (
            learning_rate
            * np.bincount(nodes, residuals, len(leaves))
            / (np.bincount(nodes, hessians, len(leaves)) + 1)
        )
        margins += leaves[nodes]
    return ensemble


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map held-out margins to calibrated log-odds."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    prior_coefs = np.array([1.0, 0.0])
    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
        coefs += np.linalg.solve(
            hessian, inputs.T @ (targets - probs) + prior_coefs - coefs
        )
    return tuple(coefs.tolist())
