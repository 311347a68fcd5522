"""Logistic regression with balanced class weights and L2 regularization."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import literal_frame
from rollbook.operators.joins import lookup_join
from rollbook.scoring.labels import balanced_weight
from rollbook.scoring.preparation import FeatureSpec, Preparation

_MAX_ITERATIONS = 1000
# MLlib's default of 1e-6 stops before the coefficients of rare categories have converged.
_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A fitted preprocessor with coefficients for numeric terms by name and categories by index."""

    preparation: Preparation
    numeric: dict[str, float]
    categorical: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, preprocessor: Preparation) -> LogisticModel:
        """Minimise the weighted sum of log-losses plus half the sum of squared coefficients."""
        label = preprocessor.features.label
        counts = preprocessor.label_counts
        weight = balanced_weight(label, counts).alias("weight")
        model = LogisticRegression(
            labelCol=label,
            weightCol="weight",
            # MLlib averages the losses instead of summing them, so scale the penalty to match.
            regParam=1 / sum(counts.values()),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(preprocessor.with_vector(preprocessor.training, label, weight))
        terms = preprocessor.fill.terms
        intercept = model.intercept
        numeric, categorical = np.split(
            np.array(model.coefficients.toArray()), [len(terms)]
        )

        # Moving a feature's mean coefficient into the intercept preserves training scores and
        # minimises the penalty. On large datasets, the solver stops early in that flat direction.
        for span in preprocessor.one_hot.spans.values():
            shift = float(categorical[span].mean())
            categorical[span] -= shift
            intercept += shift
        numeric_by_term = dict(zip(terms, numeric.tolist(), strict=True))
        return cls(preprocessor, numeric_by_term, categorical, intercept)

    @property
    def features(self) -> FeatureSpec:
        """The specification of the model's input columns."""
        return self.preparation.features

    def coefficients(self) -> DataFrame:
        """Return every ``term`` with its ``coefficient``."""
        schema = "term string, coefficient double"
        numeric = literal_frame(
            self._by_index.sparkSession, self.numeric.items(), schema
        )
        categorical = self.preparation.one_hot.terms.join(self._by_index, "term_index")
        return numeric.union(categorical.select(*numeric.columns))

    def score(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``score``, the probability of label 1."""
        return self.effects(df, *keep_cols).select(
            *keep_cols, self.probability().alias("score")
        )

    def probability(self) -> Column:
        """Compute the probability of label 1 from the output columns of :meth:`effects`."""
        names = (*self.features.numeric, *self.features.categorical)
        return 1 / (1 + F.exp(-sum(map(F.col, names), F.lit(self.intercept))))

    def effects(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and each feature's log-odds effect, in a column named after it."""
        effects = dict.fromkeys(self.features.numeric, F.lit(0.0))
        for term, name in self.preparation.fill.terms.items():
            effects[name] = effects[name] + F.col(term) * self.numeric[term]
        indexed = self.preparation.one_hot.indexed(df, self.features.id)
        for name in self.features.categorical:
            coefficients = self._by_index.toDF(name, f"_effect_{name}")
            indexed = lookup_join(
                indexed, coefficients, name, [self.features.id], "left"
            )
            effects[name] = F.coalesce(f"_effect_{name}", F.lit(0.0))
        columns = [effect.alias(name) for name, effect in effects.items()]
        return self.preparation.scale_numbers(indexed).select(*keep_cols, *columns)

    def explain(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols``, ``score`` and feature contributions relative to the training mean.

        ``base_log_odds`` is the mean training log-odds. ``contributions`` lists each ``feature``
        and its ``contribution`` by descending magnitude. Together they sum to the row's log-odds.
        """
        training_effects = self.effects(self.preparation.training)
        means = dict(
            zip(
                training_effects.columns,
                training_effects.groupBy().avg().first(),
                strict=True,
            )
        )

        def build_contribution(name: str) -> Column:
            contribution = F.col(name) - means[name]
            return F.struct(
                (-F.abs(contribution)).alias("order"),
                F.lit(name).alias("feature"),
                contribution.alias("contribution"),
            )

        return self.effects(df, *keep_cols).select(
            *keep_cols,
            self.probability().alias("score"),
            F.lit(self.intercept + sum(means.values())).alias("base_log_odds"),
            F.sort_array(F.array(*map(build_contribution, means))).alias(
                "contributions"
            ),
        )

    @cached_property
    def _by_index(self) -> DataFrame:
        spark = self.preparation.training.sparkSession
        schema = "term_index int, coefficient double"
        return literal_frame(spark, enumerate(self.categorical.tolist()), schema)
