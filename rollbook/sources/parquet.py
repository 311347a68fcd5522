"""Utilities for named Parquet tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.sources import files


def table_path(folder: files.Path, name: str) -> str:
    """Return the path ``<folder>/<name>.parquet``."""
    return files.join(folder, f"{name}.parquet")


def rebalance_by_key(df: DataFrame, key: str) -> DataFrame:
    """Cluster rows by key for writing by rebalancing and sorting within partitions.

    Unlike a plain repartition, a rebalance lets Spark split a hot key across evenly sized files.
    """
    return df.hint("rebalance", key).sortWithinPartitions(key)


def write_table(df: DataFrame, folder: files.Path, name: str) -> DataFrame:
    """Overwrite ``<folder>/<name>.parquet`` and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
