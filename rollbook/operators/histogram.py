"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import with_group_aggregates


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Return ``lower_edge``, ``upper_edge`` and a ``values`` count per group and ``bin_number``.

    Bins are numbered from 1 and span the group's minimum to maximum, padded by 0.5 on each side
    if the two are equal. Each bin includes its lower edge, and the last also includes its upper
    edge. Empty bins have a count of 0.
    """
    counts_df = (
        df.filter(F.isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    )
    padding = F.when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    bounds = (F.min(value_col) - padding).alias("_low"), (
        F.max(value_col) + padding
    ).alias("_high")
    low = F.col("_low")
    high = F.col("_high")
    bin_number = F.col("bin_number")
    bucket = F.least(
        F.width_bucket(value_col, low, high, F.lit(num_bins)), F.lit(num_bins)
    )

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == num_bins, high).otherwise(
            low + (high - low) * index / num_bins
        )

    return (
        with_group_aggregates(counts_df, group_cols, value_col, *bounds)
        .groupBy(*group_cols, low, high, bucket.alias("bin_number"))
        .agg(F.sum("count").alias("values"))
        .groupBy(*group_cols, low, high)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_number, "values"))).alias(
                "_filled"
            )
        )
        .withColumn("bin_number", F.explode(F.sequence(F.lit(1), F.lit(num_bins))))
        .select(
            *group_cols,
            bin_number,
            get_bin_edge(bin_number - 1).alias("lower_edge"),
            get_bin_edge(bin_number).alias("upper_edge"),
            F.coalesce(F.try_element_at("_filled", bin_number), F.lit(0)).alias(
                "values"
            ),
        )
    )
