"""Ranking and ordered aggregations that scale to groups of any size.

A plain window sorts each group in one task, which fails when a group is a large part of the
table. These operators either reduce each group before the shuffle or range-partition it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from rollbook.runtime import materialize

SLICE = "_slice"


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based rank.

    Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def first_and_last(
    df: DataFrame, group_cols: Sequence[str], value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each group's ``first`` and ``last`` non-null value and non-null ``values`` count.

    Groups with only null values are omitted, and nulls in the ``order_by`` columns sort last.
    Uses an aggregation to avoid sorting entire groups.
    """
    sort_key = [expr for name in order_by for expr in (F.isnull(name), F.col(name))]
    sortable_value = F.when(
        F.isnotnull(value_col), F.struct(*sort_key, F.col(value_col).alias("_value"))
    )
    first_last_df = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("values"),
        F.min(sortable_value)["_value"].alias("first"),
        F.max(sortable_value)["_value"].alias("last"),
    )
    return first_last_df.filter(F.col("values") > 0)


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Repartition into similarly sized ``order_by`` ranges, adding the partition ID as ``SLICE``.

    Range boundaries are sampled, so the result must be materialized if it is read more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())


def sum_before(weight: Column, window: WindowSpec) -> Column:
    """Return the exclusive running sum of a non-null weight over an ordered window."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(cumulative_window) - weight


def running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` as ``before``, and its sum as ``total``.

    Each range partition computes a local running sum, offset by the totals of earlier partitions.
    """
    # A struct join key matches null group values and also works when there are no group columns.
    group_key = F.struct(*group_cols, F.lit(True).alias("_any"))
    partitioned_df = materialize(
        range_partition(df, [*group_cols, *order_by]).withColumn("_group", group_key)
    )
    group_window = Window.partitionBy("_group")
    offsets_df = (
        partitioned_df.groupBy("_group", SLICE)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_group",
            SLICE,
            sum_before(F.col("_weight"), group_window.orderBy(SLICE)).alias("_carried"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    partition_window = Window.partitionBy("_group", SLICE).orderBy(*order_by)
    running_sum = (F.col("_carried") + sum_before(weight, partition_window)).alias(
        "before"
    )
    return partitioned_df.join(offsets_df, ["_group", SLICE]).select(
        *df.columns, running_sum, "total"
    )


def with_position(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 0-based row index ordered by ``order_by``, which must have no ties."""
    return (
        running_total(df, [], order_by, F.lit(1))
        .withColumnRenamed("before", output_col)
        .drop("total")
    )
