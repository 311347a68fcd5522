"""Small gradient-boosted trees with calibrated probabilities, for scoring inside a task."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per row; a value above the cut goes right."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 4,
        rate: float = 0.3,
    ) -> BoostedTrees:
        """Minimise the logistic loss by Newton steps, with splits found on histograms."""
        edges = np.quantile(
            rows, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
        ).T
        binned = np.column_stack(
            [each.searchsorted(column) for each, column in zip(edges, rows.T)]
        )
        cells = binned + np.arange(rows.shape[1]) * _NUM_BINS
        margins = np.zeros(len(rows))
        splits = []
        leaves = []
        for _ in range(trees):
            chances = _logistic(margins)
            slopes = chances - labels, chances * (1 - chances)
            node, levels = np.zeros(len(rows), np.int64), []
            for level in range(depth):
                levels.append(_find_best_splits(node, 2**level, cells, *slopes))
                feature, last_left = np.divmod(levels[-1][node], _NUM_BINS)
                node = 2 * node + (binned[np.arange(len(rows)), feature] > last_left)
            gradient, curvature = (np.bincount(node, each, 2**depth) for each in slopes)
            leaves.append(-rate * gradient / (curvature + _L2_PENALTY))
            splits.append(np.concatenate(levels))
            margins += leaves[-1][node]
        return cls(
            np.array(splits) // _NUM_BINS, edges.ravel()[splits], np.array(leaves)
        )

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """The same trees with Platt scaling, fitted on rows that they were not grown on."""
        positives = labels.sum()
        targets = np.where(
            labels, 1 - 1 / (positives + 2), 1 / (len(labels) - positives + 2)
        )
        design = np.column_stack([self._margins(rows), np.ones(len(rows))])
        weights = np.zeros(2)
        for _ in range(30):
            chances = _logistic(design @ weights)
            curvature = design.T * (chances * (1 - chances)) @ design + 1e-6 * np.eye(2)
            weights -= np.linalg.solve(curvature, design.T @ (chances - targets))
        return replace(self, slope=weights[0], intercept=weights[1])

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row's label is true."""
        return _logistic(self.slope * self._margins(rows) + self.intercept)

    def _margins(self, rows: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(rows))
        each_row = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(cuts).bit_length()):
                node = 2 * node + 1 + (rows[each_row, features[node]] > cuts[node])
            margins += leaves[node - len(cuts)]
        return margins


def _find_best_splits(
    node: np.ndarray, nodes: int, cells: np.ndarray, *slopes: np.ndarray
) -> np.ndarray:
    """For each node of a level, the cell (feature and bin) after which a split gains most."""
    width = cells.shape[1]
    slots = (node[:, None] * width * _NUM_BINS + cells).ravel()
    gradient, curvature = (
        np.bincount(slots, np.repeat(each, width), nodes * width * _NUM_BINS)
        .reshape(nodes, width, _NUM_BINS)
        .cumsum(axis=2)
        for each in slopes
    )
    left = gradient**2 / (curvature + _L2_PENALTY)
    right = (gradient[..., -1:] - gradient) ** 2 / (
        curvature[..., -1:] - curvature + _L2_PENALTY
    )
    return (left + right).reshape(nodes, -1).argmax(axis=1)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
