"""Permutation importance: how much AUC a model loses when one feature is permuted."""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.auc import roc_auc_with_splits
from rollbook.runtime import materialize, get_shuffle_partitions
from rollbook.scoring.labels import SEED, add_shuffled_position
from rollbook.scoring.logistic import LogisticModel


def compute_auc_drops(
    df: DataFrame, model: LogisticModel, repeats: int, seed: int = SEED
) -> DataFrame:
    """Return ``baseline_auc`` and its ``drop`` after permutation, per ``feature`` and ``repeat``.

    The log-odds are a sum of one effect per feature, so permuting a feature just swaps that effect
    for another row's. One join therefore covers all features and repeats, with no rescoring.
    """
    id_column = model.features.id
    label = model.features.label
    names = [*model.features.numeric, *model.features.categorical]
    numbered = add_shuffled_position(
        model.effects(df, id_column, label), id_column, seed
    )
    # Effects are never null. Marking them non-nullable avoids null checks in the many sums below.
    original_effects = (
        F.coalesce(name, F.lit(0.0)).alias(f"own_{name}") for name in names
    )
    effects_df = numbered.select("position", label, *original_effects)
    # Each row explodes into hundreds, so set the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    effects_df = materialize(effects_df.repartition(num_partitions, "position"))

    def compute_log_odds(permuted_feature: str) -> Column:
        # Keep the summation order fixed so that rows with equal effects tie exactly.
        return F.expr(
            " + ".join(
                f"`{'lent' if n == permuted_feature else 'own'}_{n}`" for n in names
            )
        )

    def score_permutations(target_positions: list[Column]) -> DataFrame:
        permuted_df = effects_df.select(
            F.posexplode(F.array(*target_positions)).alias("repeat", "position"),
            *(F.col(f"own_{name}").alias(f"lent_{name}") for name in names),
        )
        scores = F.array(*map(compute_log_odds, names)).alias("scores")
        return effects_df.join(permuted_df, "position").select("repeat", label, scores)

    # Repeat 0 is the identity permutation, which gives the baseline AUC.
    position = F.col("position")
    target_positions = [
        position,
        *_permutations(position, effects_df.count(), repeats, seed),
    ]
    scores_df = score_permutations(target_positions)
    # All repeats have similar score distributions, so estimate split points from the first two.
    probabilities = [step / num_partitions for step in range(num_partitions + 1)]
    sample_scores = score_permutations(target_positions[:2]).select(
        F.explode("scores").alias("score")
    )
    splits = sample_scores.approxQuantile(
        "score", probabilities, 1 / (4 * num_partitions)
    )
    baseline = F.min_by("auc", "repeat").over(Window.partitionBy("index"))
    drops = roc_auc_with_splits(scores_df, ["repeat"], "scores", label, splits).select(
        F.get(F.lit(names), "index").alias("feature"),
        "repeat",
        baseline.alias("baseline_auc"),
        (baseline - F.col("auc")).alias("drop"),
    )
    return drops.filter(F.col("repeat") > 0)


def _permutations(position: Column, size: int, count: int, seed: int) -> list[Column]:
    """Return the permuted position for each of ``count`` random permutations.

    ``(a × position + b) mod size`` is one-to-one when ``a`` and ``size`` are coprime. The
    positions are already in random order, so this permutes them without another sort.
    """
    rng, permutations = random.Random(seed), []
    while len(permutations) < count:
        multiplier = rng.randint(1, min(size, 2**62 // size))
        if math.gcd(multiplier, size) == 1:
            permutations.append((position * multiplier + rng.randrange(size)) % size)
    return permutations
