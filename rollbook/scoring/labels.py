"""Balanced class weights and stratified folds for a binary label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ordering import with_position
from rollbook.scoring.training import TrainingSets

FOLDS = 5
SEED = 42


def label_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows with label 0 and with label 1."""
    return count_labels_per_set(TrainingSets.whole(df), label)[0]


def count_labels_per_set(sets: TrainingSets, label: str) -> list[dict[int, int]]:
    """Count the labels in each training set in a single pass over the source table."""
    counts = (
        F.array(*(F.count_if(predicate & (F.col(label) == value)) for value in (0, 1)))
        for predicate in sets.choices
    )
    return [dict(enumerate(pair)) for pair in sets.table.agg(*counts).first()]


def balanced_weight(label: str, counts: Mapping[int, int]) -> Column:
    """Return sample weights that give each class equal total weight and sum to the row count."""
    num_classes = sum(1 for count in counts.values() if count)
    class_size = F.when(F.col(label) == 1, float(counts[1])).otherwise(float(counts[0]))
    return F.try_divide(F.lit(float(sum(counts.values()))), class_size * num_classes)


def add_shuffled_position(
    df: DataFrame, id_column: str, seed: int, *leading_sort_cols: str
) -> DataFrame:
    """Add a zero-based ``position``, ordered by ``leading_sort_cols``, then a seeded id hash.

    The result is deterministic regardless of input order or cluster size.
    """
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), id_column))
    return with_position(hashed, [*leading_sort_cols, "_draw", id_column]).drop("_draw")


def assign_stratified_folds(
    df: DataFrame, id_column: str, label: str, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, assigned round-robin to rows sorted by label and randomized within each label.

    Fold sizes differ by at most one, both within each label and overall.
    """
    numbered = add_shuffled_position(df, id_column, seed, label)
    return numbered.withColumn(
        "fold", (F.col("position") % num_folds).cast("int")
    ).drop("position")
