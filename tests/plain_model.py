"""NumPy reference implementations used to validate the models fitted in Spark."""

import math

import numpy as np
import pandas as pd

from rollbook.scoring.preparation import FeatureSpec


class ReferenceModel:
    def __init__(self, training: pd.DataFrame, features: FeatureSpec) -> None:
        self.training, self.features = training, features
        inputs = self.inputs(training)
        x = inputs.to_numpy()
        y = training[features.label].to_numpy()
        weights = len(y) / (2 * np.bincount(y)[y])
        penalty = np.diag((inputs.columns != "intercept").astype(float))
        coefs = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ coefs))
            gradient = x.T @ (weights * (p - y)) + penalty @ coefs
            coefs -= np.linalg.solve(
                (x.T * weights * p * (1 - p)) @ x + penalty, gradient
            )
        assert np.abs(gradient).max() < 1e-6, "Newton's method did not converge"
        self.coefficients = pd.Series(coefs, inputs.columns)

    def inputs(self, df: pd.DataFrame) -> pd.DataFrame:
        train = self._filled(self.training)
        numeric = self._filled(df)
        inputs = (numeric - train.mean()) / train.std(ddof=0).where(
            train.nunique() > 1, 1.0
        )
        missing = self.features.missing_category
        for name in self.features.categorical:
            for value in sorted(set(self.training[name].fillna(missing))):
                inputs[f"{name}_{value}"] = (df[name].fillna(missing) == value).astype(
                    float
                )
        return inputs.assign(intercept=1.0)

    def score(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (
            1 + np.exp(-(self.inputs(df) * self.coefficients).sum(axis=1).to_numpy())
        )

    def _filled(self, df: pd.DataFrame) -> pd.DataFrame:
        train, numeric = (
            x[list(self.features.numeric)].astype(float) for x in (self.training, df)
        )
        indicators = (
            numeric.isna().loc[:, train.isna().any()].add_prefix("missingindicator_")
        )
        medians = train.dropna(axis=1, how="all").median()
        return numeric[medians.index].fillna(medians).join(indicators.astype(float))


def reference_forest_scores(
    model: ReferenceModel, df: pd.DataFrame, num_trees: int
) -> np.ndarray:
    """Score ``df`` with a random forest trained on the inputs of ``model``.

    Trees are fully grown and use an exhaustive search over split thresholds.
    """
    x, x_test = (model.inputs(data).to_numpy()[:, :-1] for data in (model.training, df))
    y = model.training[model.features.label].to_numpy()
    weights = np.eye(2)[y] / np.bincount(y)
    rng = np.random.default_rng(0)
    score_sums = np.zeros(len(x_test))

    def find_best_split(rows, column):
        rows = rows[np.argsort(x[rows, column])]
        values = x[rows, column]
        left = weights[rows].cumsum(axis=0)
        child_weights = left[:-1], left[-1] - left[:-1]
        gini = sum(child.prod(axis=1) / child.sum(axis=1) for child in child_weights)
        best = np.where(values[:-1] < values[1:], gini, np.inf).argmin()
        return gini[best], column, (values[best] + values[best + 1]) / 2, values[best]

    def grow_tree(rows, test_rows):
        if not len(test_rows):
            return
        non_constant = np.flatnonzero(np.ptp(x[rows], axis=0))
        if not len(non_constant) or not np.ptp(y[rows]):
            score_sums[test_rows] += weights[rows, 1].sum() / weights[rows].sum()
            return
        candidates = rng.permutation(non_constant)[: math.isqrt(x.shape[1])]
        _, column, threshold, left_max = min(
            find_best_split(rows, column) for column in candidates
        )
        train_left = x[rows, column] <= left_max
        test_left = x_test[test_rows, column] <= threshold
        grow_tree(rows[train_left], test_rows[test_left])
        grow_tree(rows[~train_left], test_rows[~test_left])

    for _ in range(num_trees):
        grow_tree(rng.integers(len(x), size=len(x)), np.arange(len(x_test)))
    return score_sums / num_trees


def reference_auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2
