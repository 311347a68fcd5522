"""Helpers for creating, unioning and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like :func:`union_by_name`, prepending ``label_col`` with each DataFrame's key."""
    return union_by_name(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(values), struct_type)


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[Column], Column],
    output_col: str,
    **table_aggs: Column,
) -> DataFrame:
    """Aggregate each column in a single pass, returning one row per ``column_name``.

    ``table_aggs`` are table-level aggregates, repeated in every row.
    """
    aggregated_df = df.agg(
        F.struct(*(agg_func(column(name)).alias(name) for name in columns)).alias(
            "_by_column"
        ),
        *(expr.alias(name) for name, expr in table_aggs.items()),
    )
    return aggregated_df.unpivot(
        list(table_aggs), "_by_column.*", "column_name", output_col
    )
