"""Feature preprocessing. Each step is fitted on training data and can be applied to any data.

MLlib's imputer and scaler use an approximate median and the sample standard deviation; these steps
use the exact median and the population standard deviation. Each is fitted for all training sets in
one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.quantiles import median_summary
from rollbook.runtime import run_concurrently
from rollbook.scoring.categories import OneHot
from rollbook.scoring.labels import count_labels_per_set
from rollbook.scoring.training import SET_COLUMN, TrainingSets

INDICATOR_PREFIX = "missingindicator_"

# Differences this small relative to the mean are rounding error, which scaling must not amplify.
_EPSILON = 1e-9


@dataclass(frozen=True)
class FeatureSpec:
    """The id, label and feature columns of a modelling table. The label is 0 or 1."""

    id: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    missing_category: str


@dataclass(frozen=True)
class MedianImputer:
    """Imputes nulls with the training median, adding missing indicators where training had nulls.

    A feature that is entirely null in training has no median and produces only its indicator.
    """

    medians: Mapping[str, float]
    flagged: tuple[str, ...]

    @classmethod
    def fit_each(
        cls, sets: TrainingSets, columns: Sequence[str]
    ) -> list[MedianImputer]:
        """Fit one imputer per training set."""
        unpivoted = sets.stacked.unpivot(SET_COLUMN, list(columns), "feature", "cell")
        stats = {
            row[:2]: row
            for row in median_summary(
                unpivoted, [SET_COLUMN, "feature"], "cell"
            ).collect()
        }

        def build_imputer(set_index: int) -> MedianImputer:
            rows = [
                stats[set_index, name] for name in columns if (set_index, name) in stats
            ]
            return cls(
                medians={row.feature: row.median for row in rows if row["values"]},
                flagged=tuple(row.feature for row in rows if row["values"] < row.rows),
            )

        return [build_imputer(set_index) for set_index in sets.numbers]

    @property
    def terms(self) -> dict[str, str]:
        """A mapping from each output column of :meth:`apply` to its source feature."""
        indicators = {INDICATOR_PREFIX + name: name for name in self.flagged}
        return {name: name for name in self.medians} | indicators

    @property
    def values(self) -> dict[str, Column]:
        """The column expression for each term."""
        imputed = {
            name: F.coalesce(name, F.lit(median))
            for name, median in self.medians.items()
        }
        indicators = {
            INDICATOR_PREFIX + name: F.isnull(name).cast("double")
            for name in self.flagged
        }
        return imputed | indicators

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute nulls and add the missing-indicator columns."""
        return df.withColumns(self.values)


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes columns to zero training mean and unit variance. Constants are only centred."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit_each(
        cls, sets: TrainingSets, imputers: Sequence[MedianImputer]
    ) -> list[FeatureScaler]:
        """Fit one scaler per training set on the output of that set's imputer."""
        values = (
            F.when(
                F.col(SET_COLUMN) == set_index,
                F.array(*imputer.values.values()).cast("array<double>"),
            )
            for set_index, imputer in enumerate(imputers)
        )
        moments = (
            sets.stacked.select(SET_COLUMN, F.posexplode(F.coalesce(*values)))
            .groupBy(SET_COLUMN, "pos")
            .agg(F.avg("col"), F.stddev_pop("col"))
        )
        stats = {row[:2]: row[2:] for row in moments.collect()}
        return [
            cls(
                {
                    term: stats[set_index, term_index]
                    for term_index, term in enumerate(imputer.terms)
                }
            )
            for set_index, imputer in enumerate(imputers)
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each term with its z-score."""
        return df.withColumns({name: self._z_score(name) for name in self.moments})

    def _z_score(self, name: str) -> Column:
        mean, stddev = self.moments[name]
        centred = F.col(name) - mean
        tolerance = _EPSILON * abs(mean)
        if stddev > tolerance:
            return centred / stddev
        # MLlib rescales its inputs, so a column of pure rounding error would stall its solver.
        return F.when(F.abs(centred) > tolerance, centred).otherwise(0.0)


@dataclass(frozen=True)
class Preparation:
    """A training set with its label counts and fitted imputer, scaler and one-hot encoder.

    Numeric features are imputed and scaled, then categorical features are encoded.
    """

    features: FeatureSpec
    training: DataFrame
    label_counts: Mapping[int, int]
    fill: MedianImputer
    scaling: FeatureScaler
    one_hot: OneHot

    @classmethod
    def fit(cls, training_df: DataFrame, features: FeatureSpec) -> Preparation:
        """Fit a preprocessor on a single training set."""
        return cls.fit_each(TrainingSets.whole(training_df), features)[0]

    @classmethod
    def fit_each(cls, sets: TrainingSets, features: FeatureSpec) -> list[Preparation]:
        """Fit one preprocessor per set. Materialize ``sets.table`` first; it is read repeatedly."""

        def fit_numeric_steps() -> list[tuple[MedianImputer, FeatureScaler]]:
            imputers = MedianImputer.fit_each(sets, features.numeric)
            return list(
                zip(imputers, FeatureScaler.fit_each(sets, imputers), strict=True)
            )

        counts, numeric_steps, encoders = run_concurrently(
            sets.table.sparkSession,
            lambda: count_labels_per_set(sets, features.label),
            fit_numeric_steps,
            lambda: OneHot.fit_each(
                sets, features.categorical, features.missing_category
            ),
        )
        return [
            cls(
                features,
                sets.rows(set_index),
                counts[set_index],
                *numeric_steps[set_index],
                encoders[set_index],
            )
            for set_index in sets.numbers
        ]

    def scale_numbers(self, df: DataFrame) -> DataFrame:
        """Impute and scale the numeric features, producing one column per numeric input."""
        return self.scaling.apply(self.fill.apply(df))

    def with_vector(self, df: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols`` and the MLlib ``features`` vector (numeric, then categorical)."""
        encoded = self.one_hot.apply(self.scale_numbers(df), self.features.id)
        input_cols = [*self.fill.terms, *self.one_hot.spans]
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(encoded)
        return assembled.select(*keep_cols, "features")
