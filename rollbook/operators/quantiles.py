"""Exact quantiles and box plot statistics without collecting a group's values in one task.

Spark's ``percentile`` buffers every distinct value of a group in a single aggregate. Here values
are counted and ranked across the cluster, so a quantile is an ordinary aggregate over the ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import with_group_aggregates
from rollbook.operators.ordering import running_total

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# IQR multiplier for Tukey's fences, and a tolerance so that values on a fence are not outliers.
_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def rank_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct ``value``, with its number of ``occurrences``.

    ``before`` counts the group's smaller values and ``total`` counts all of them. Nulls are only
    counted in ``rows``, which keeps all-null groups in the result.
    """
    counts_df = (
        df.select(*group_cols, F.col(value_col).cast("double").alias("value"))
        .groupBy(*group_cols, "value")
        .agg(F.count("value").alias("occurrences"), F.count("*").alias("rows"))
    )
    return running_total(counts_df, group_cols, ["value"], F.col("occurrences"))


def quantile(probability: float) -> Column:
    """Aggregate :func:`rank_values` rows to the value interpolated at ``probability * (n - 1)``."""
    position = (F.col("total") - 1) * float(probability)
    lower, upper = (
        F.max(F.when(F.col("before") <= rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)


def mean() -> Column:
    """Aggregate :func:`rank_values` rows to the mean of the original values."""
    return F.try_divide(
        F.sum(F.col("value") * F.col("occurrences")), F.sum("occurrences")
    )


def median_summary(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count ``rows`` and non-null ``values`` per group, with the ``mean`` and exact ``median``."""
    ranked_df = rank_values(df, group_cols, value_col)
    return ranked_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"),
        F.sum("occurrences").alias("values"),
        mean().alias("mean"),
        quantile(0.5).alias("median"),
    )


def numeric_summary(
    df: DataFrame, group_cols: Sequence[str], value_col: str, threshold: float
) -> DataFrame:
    """Return the ``mean``, sample ``std``, ``min``, quartiles and ``max`` per group.

    ``values`` counts non-null values, and ``above`` counts those greater than ``threshold``.
    """
    ranked_df = rank_values(df, group_cols, value_col)
    value = F.col("value")
    occurrences = F.col("occurrences")
    count = F.sum(occurrences)
    sum_squares = F.sum(occurrences * (value - F.col("mean")) ** 2)
    return (
        with_group_aggregates(ranked_df, group_cols, "value", mean().alias("mean"))
        .groupBy(*group_cols)
        .agg(
            count.alias("values"),
            F.max("mean").alias("mean"),
            F.when(count > 1, F.sqrt(sum_squares / (count - 1))).alias("std"),
            F.min(value).alias("min"),
            *_quartile_columns(),
            F.max(value).alias("max"),
            F.sum(F.when(value > threshold, occurrences).otherwise(0)).alias("above"),
        )
    )


def box_summary(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute box plot statistics for each group with non-null values.

    Returns the number of ``values``, the quartiles, ``whisker_low`` and ``whisker_high`` at the
    most extreme values within Tukey's fences, and the number of ``outliers`` beyond them.
    """
    ranked_df = rank_values(df, group_cols, value_col).filter(F.col("occurrences") > 0)
    value, occurrences, q1, q3 = map(F.col, ("value", "occurrences", "q1", "q3"))
    fence_offset = (q3 - q1) * _IQR_MULTIPLIER
    is_inlier = value.between(
        q1 - fence_offset - _FENCE_TOLERANCE, q3 + fence_offset + _FENCE_TOLERANCE
    )
    return (
        with_group_aggregates(ranked_df, group_cols, "value", *_quartile_columns())
        .groupBy(*group_cols)
        .agg(
            F.sum(occurrences).alias("values"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(F.least(F.when(is_inlier, value), q1)).alias("whisker_low"),
            F.max(F.greatest(F.when(is_inlier, value), q3)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(occurrences)).alias("outliers"),
        )
    )


def _quartile_columns() -> list[Column]:
    return [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
