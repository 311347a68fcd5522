"""Profile string columns: value frequencies, missing values and cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.measures import distinct_estimate
from rollbook.functions.text import blank_if_null
from rollbook.operators.frames import aggregate_per_column


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and exact ``spelling``, treating null as ``''``.

    Metrics that depend only on a single value are much cheaper to compute from these counts
    than from the original rows.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "spelling")
    return unpivoted_df.groupBy(
        "column_name", blank_if_null("spelling").alias("spelling")
    ).agg(F.count("*").alias("row_count"))


def blank_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``blank_cells`` (null or exactly ``''``) and total ``rows`` per ``column_name``."""
    return aggregate_per_column(
        df,
        columns,
        lambda col: F.count_if(blank_if_null(col) == ""),
        "blank_cells",
        rows=F.count("*"),
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``null_cells`` and total ``rows`` per ``column_name``."""
    non_null_counts_df = aggregate_per_column(
        df, columns, F.count, "_filled", rows=F.count("*")
    )
    return non_null_counts_df.withColumn(
        "null_cells", F.col("rows") - F.col("_filled")
    ).drop("_filled")


def distinct_estimates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``distinct_estimate`` (null equals ``''``) and total ``rows`` per ``column_name``."""
    return aggregate_per_column(
        df,
        columns,
        lambda col: distinct_estimate(blank_if_null(col)),
        "distinct_estimate",
        rows=F.count("*"),
    )
