"""Admission propensity scoring and model evaluation."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.measures import Bands, round_half_even
from rollbook.operators.frames import literal_frame, union_by_name, union_with_label
from rollbook.operators.histogram import histogram
from rollbook.operators.joins import flag_matches
from rollbook.operators.ordering import with_position
from rollbook.plans.features import FEATURES, student_features
from rollbook.runtime import materialize
from rollbook.school.dataset import Source, open_school
from rollbook.school.students import school_years_enrolled
from rollbook.school.tables import LAST_YEAR
from rollbook.scoring.forest import Forest
from rollbook.scoring.importance import compute_auc_drops
from rollbook.scoring.labels import FOLDS, SEED, label_counts
from rollbook.scoring.logistic import LogisticModel
from rollbook.scoring.preparation import Preparation
from rollbook.scoring.validation import CrossValidation, auc_over_folds
from rollbook.sources import files
from rollbook.sources.parquet import write_table

# Low, medium and high propensity.
SCORE_BANDS = Bands((-math.inf, 0.33, 0.66, math.inf), ("Baixa", "Média", "Alta"))
DEFAULT_FOREST = Forest()

# A feature is highlighted if permuting it reduces AUC by more than this.
_AUC_DROP_THRESHOLD = 0.01


class ModelEvaluation:
    """Model outputs for one dataset, with shared intermediate results computed lazily and cached.

    Fitting requires both classes, and cross-validation requires at least as many students in each
    class as there are folds. Otherwise, the affected outputs are empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        forest: Forest = DEFAULT_FOREST,
        folds: int = FOLDS,
        seed: int = SEED,
    ) -> None:
        self.spark = spark
        self.forest = forest
        self.folds = folds
        self.seed = seed
        self.students = materialize(student_features(spark, source))
        self._rarer_label = min(label_counts(self.students, FEATURES.label).values())
        self._fold_models: dict[int, LogisticModel] = {}

    @cached_property
    def model(self) -> LogisticModel | None:
        """The logistic model fitted on all students, or ``None`` if either class is missing."""
        if not self._rarer_label:
            return None
        return LogisticModel.fit(Preparation.fit(self.students, FEATURES))

    @cached_property
    def logistic_probabilities(self) -> DataFrame:
        """Each student's fold and unrounded out-of-fold ``score`` from the logistic model."""
        return self._held_out_scores(
            lambda fold, df: self._fold_model(fold).score(
                df, FEATURES.id, FEATURES.label
            )
        )

    @cached_property
    def forest_probabilities(self) -> DataFrame:
        """Each student's fold and unrounded out-of-fold ``score`` from the random forest."""
        return self._held_out_scores(
            lambda fold, df: self.forest.scores(self._validation.preparations[fold], df)
        )

    def auc(self, models: Sequence[str] = ("logistic", "forest")) -> DataFrame:
        """Return each model's per-fold AUC on shared folds, with mean and standard deviation."""
        scores = {name: getattr(self, f"{name}_probabilities") for name in models}
        summary = auc_over_folds(
            union_with_label("model", scores), ["model"], FEATURES.label
        )
        return summary.withColumnRenamed("rows", "students")

    def scores(self) -> DataFrame:
        """Return out-of-fold scores, highest first, banded and then rounded to three decimals."""
        score = F.col("score")
        output_columns = {
            "score": round_half_even(score, 3),
            "band": SCORE_BANDS.label(score),
        }
        return self.logistic_probabilities.withColumns(output_columns).orderBy(
            score.desc(), FEATURES.id
        )

    def explanations(self) -> DataFrame:
        """Return feature contributions to each out-of-fold score, relative to the training mean."""
        if self._validation is None:
            return self._no_rows(
                f"{FEATURES.id} string, feature string, fold int, band string, "
                "base_log_odds double, contribution double, impact_rank int"
            )
        explained = self._validation.held_out(
            lambda fold, df: self._fold_model(fold).explain(df, FEATURES.id)
        )
        return explained.select("*", F.posexplode("contributions")).select(
            FEATURES.id,
            "col.feature",
            "fold",
            SCORE_BANDS.label(F.col("score")).alias("band"),
            "base_log_odds",
            "col.contribution",
            (F.col("pos") + 1).alias("impact_rank"),
        )

    def segments(self) -> DataFrame:
        """Return the student count and actual admission rate for each score band."""
        score = F.col("score")
        band = SCORE_BANDS.label(score)
        order = SCORE_BANDS.order(score)
        return (
            self.logistic_probabilities.groupBy(
                band.alias("band"), order.alias("band_order")
            )
            .agg(
                F.count("*").alias("students"),
                F.sum(FEATURES.label).alias("admitted_students"),
                round_half_even(F.avg(FEATURES.label), 2).alias("actual_rate"),
            )
            .orderBy("band_order")
        )

    def histogram(self, bins: int = 12) -> DataFrame:
        """Count out-of-fold scores in equal-width bins over each class's own score range."""
        counts = histogram(self.logistic_probabilities, [FEATURES.label], "score", bins)
        return counts.withColumnRenamed("values", "students")

    def coefficients(self) -> DataFrame:
        """Return coefficients and odds ratios, ranked by magnitude, followed by the intercept."""
        intercepts = [("intercept", self.model.intercept, None)] if self.model else []
        schema = "term string, coefficient double, position long"
        terms = literal_frame(self.spark, intercepts, schema)
        if self.model:
            with_sort_key = self.model.coefficients().withColumn(
                "smallness", -F.abs("coefficient")
            )
            terms = union_by_name(
                [with_position(with_sort_key, ["smallness", "term"]), terms]
            )
        rank = (F.col("position") + 1).cast("int")
        return terms.orderBy(F.asc_nulls_last("position")).select(
            "term",
            "coefficient",
            F.exp("coefficient").alias("odds_ratio"),
            rank.alias("magnitude_rank"),
            F.coalesce(rank <= 10, F.lit(False)).alias("top_ten"),
        )

    def importance(self, repeats: int = 30) -> DataFrame:
        """Return the mean and standard deviation of the in-sample AUC drop per permuted feature."""
        if self.model:
            auc_drops = compute_auc_drops(self.students, self.model, repeats, self.seed)
        else:
            auc_drops = self._no_rows(
                "feature string, baseline_auc double, drop double"
            )
        return (
            auc_drops.groupBy("feature", "baseline_auc")
            .agg(
                round_half_even(F.avg("drop"), 4).alias("auc_drop"),
                round_half_even(F.stddev_pop("drop"), 4).alias("drop_std"),
            )
            .withColumn("highlighted", F.col("auc_drop") > _AUC_DROP_THRESHOLD)
            .orderBy(F.desc("auc_drop"), "feature")
        )

    def publish(self, folder: files.Path) -> dict[str, DataFrame]:
        """Write every output as a Parquet table under its own name, and return those tables."""
        output_fns = (
            self.auc,
            self.scores,
            self.explanations,
            self.segments,
            self.histogram,
            self.coefficients,
            self.importance,
        )
        return {
            fn.__name__: write_table(fn(), folder, fn.__name__) for fn in output_fns
        }

    @cached_property
    def _validation(self) -> CrossValidation | None:
        if self._rarer_label < self.folds:
            return None
        return CrossValidation(self.students, FEATURES, self.folds, self.seed)

    def _fold_model(self, fold: int) -> LogisticModel:
        if fold not in self._fold_models:
            self._fold_models[fold] = LogisticModel.fit(
                self._validation.preparations[fold]
            )
        return self._fold_models[fold]

    def _held_out_scores(
        self, score: Callable[[int, DataFrame], DataFrame]
    ) -> DataFrame:
        if self._validation is None:
            schema = (
                f"{FEATURES.id} string, {FEATURES.label} int, fold int, score double"
            )
            return self._no_rows(schema)
        return self._validation.held_out(score).select(
            FEATURES.id, FEATURES.label, "fold", "score"
        )

    def _no_rows(self, schema: str) -> DataFrame:
        return literal_frame(self.spark, [], schema)


def score_students(spark: SparkSession, source: Source) -> DataFrame:
    """Return every active student's out-of-fold logistic regression score and band."""
    return ModelEvaluation(spark, source).scores()


def explain_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feature contributions to each student's score, ranked by magnitude."""
    return ModelEvaluation(spark, source).explanations()


def random_forest_scores(
    spark: SparkSession, source: Source, forest: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Return every active student's out-of-fold random forest score."""
    return ModelEvaluation(spark, source, forest).forest_probabilities


def cross_validated_auc(
    spark: SparkSession, source: Source, forest: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Compare the logistic model and the random forest by AUC on the same five held-out folds."""
    return ModelEvaluation(spark, source, forest).auc()


def score_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the actual admission rate per score band, to check that it rises from low to high."""
    return ModelEvaluation(spark, source).segments()


def score_histogram(spark: SparkSession, source: Source, bins: int = 12) -> DataFrame:
    """Return the score distributions for admitted and non-admitted students."""
    return ModelEvaluation(spark, source).histogram(bins)


def model_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the logistic model's signed coefficients, ranked by magnitude."""
    return ModelEvaluation(spark, source).coefficients()


def permutation_importance(
    spark: SparkSession, source: Source, repeats: int = 30
) -> DataFrame:
    """Rank the original features by their permutation importance in the logistic model."""
    return ModelEvaluation(spark, source).importance(repeats)


def score_new_cohort(
    spark: SparkSession, source: Source, entry_year: int = LAST_YEAR
) -> DataFrame:
    """Score students who first enrolled in ``entry_year``, lowest first to prioritize mentoring.

    The model is trained on all other students, so the cohort's labels cannot leak into its scores.
    """
    school = open_school(spark, source)
    new_students = school_years_enrolled(school).filter(
        F.array_min("years") == entry_year
    )
    students = materialize(
        flag_matches(
            student_features(spark, school), new_students, [FEATURES.id], "is_new"
        )
    )
    training_set = students.filter(~F.col("is_new"))
    cohort = students.filter("is_new")
    preprocessor = Preparation.fit(training_set, FEATURES)
    if all(preprocessor.label_counts.values()):
        scores = LogisticModel.fit(preprocessor).score(cohort, FEATURES.id)
    else:
        scores = literal_frame(spark, [], f"{FEATURES.id} string, score double")
    banded_scores = scores.withColumn("band", SCORE_BANDS.label(F.col("score")))
    return banded_scores.orderBy("score", FEATURES.id)
