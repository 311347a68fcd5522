"""Cross-validation: every row is scored by a model that was not trained on it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.auc import roc_auc
from rollbook.operators.frames import union_by_name
from rollbook.runtime import parallel_map, materialize
from rollbook.scoring.labels import FOLDS, SEED, assign_stratified_folds
from rollbook.scoring.preparation import FeatureSpec, Preparation
from rollbook.scoring.training import TrainingSets


class CrossValidation:
    """Stratified folds, each with a preprocessor fitted on the remaining folds.

    This prevents held-out rows from leaking into the medians, scales, categories and weights.
    """

    def __init__(
        self,
        table: DataFrame,
        features: FeatureSpec,
        num_folds: int = FOLDS,
        seed: int = SEED,
    ) -> None:
        self._folded = materialize(
            assign_stratified_folds(table, features.id, features.label, num_folds, seed)
        )
        training_sets = TrainingSets(
            self._folded, [F.col("fold") != fold for fold in range(num_folds)]
        )
        self.preparations = Preparation.fit_each(training_sets, features)

    def held_out(self, evaluate: Callable[[int, DataFrame], DataFrame]) -> DataFrame:
        """Run ``evaluate(fold, held_out_df)`` in parallel; union the results, adding ``fold``."""

        def evaluate_fold(fold: int) -> DataFrame:
            held_out_df = self._folded.filter(F.col("fold") == fold)
            return evaluate(fold, held_out_df).withColumn("fold", F.lit(fold))

        return union_by_name(
            parallel_map(
                self._folded.sparkSession, evaluate_fold, range(len(self.preparations))
            )
        )


def auc_over_folds(
    scores: DataFrame, group_cols: Sequence[str], label: str
) -> DataFrame:
    """Return per-group ``rows``, ``positives``, ``fold_aucs``, AUC mean and population stddev."""
    return (
        roc_auc(scores, [*group_cols, "fold"], "score", label)
        .groupBy(*group_cols)
        .agg(
            F.sum(F.col("positives") + F.col("negatives")).alias("rows"),
            F.sum("positives").alias("positives"),
            F.sort_array(F.collect_list(F.struct("fold", "auc")))["auc"].alias(
                "fold_aucs"
            ),
            F.avg("auc").alias("mean_auc"),
            F.stddev_pop("auc").alias("std_auc"),
        )
    )
