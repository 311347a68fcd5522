"""Deduplication and parsing of raw tables. No other imputation or repair is applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.dedup import (
    KeyStats,
    drop_marked,
    keep_first,
    keep_first_low_shuffle,
)
from rollbook.operators.frames import column
from rollbook.operators.standardize import ID, standardize
from rollbook.school.schema import POSITION, Table


def clean(raw_df: DataFrame, table: Table, columns: Sequence[str] = ()) -> DataFrame:
    """Clean a raw table into one typed row per key, optionally selecting only the given columns.

    Undeclared columns pass through unchanged. Values are parsed after the single deduplication
    shuffle, so no work is spent on discarded duplicates.
    """
    return read_cells(
        deduplicate_records(raw_df, table),
        table,
        columns or cleaned_columns(raw_df, table),
    )


def clean_all_columns(
    raw_df: DataFrame, table: Table, key_stats: KeyStats | None = None
) -> DataFrame:
    """Like :func:`clean` for all columns, but shuffle only the rows with duplicate keys.

    Passing ``key_stats`` for the raw keys, standardized as ids, saves one pass over the table.
    """
    records_df = standardize(drop_marked_duplicates(raw_df, table), {table.key: ID})
    deduplicated_df = keep_first_low_shuffle(
        records_df, [table.key], POSITION, census=key_stats
    )
    return read_cells(deduplicated_df, table, cleaned_columns(raw_df, table))


def cleaned_columns(raw_df: DataFrame, table: Table) -> list[str]:
    """Return the names of the raw columns retained in the cleaned table."""
    dropped_columns = {
        POSITION,
        *(field.name for field in table.fields if field.redundant),
    }
    return [name for name in raw_df.columns if name not in dropped_columns]


def deduplicate_records(raw_df: DataFrame, table: Table) -> DataFrame:
    """Drop marked duplicates, then keep the first record per key in source file order."""
    return keep_first(
        standardize(drop_marked_duplicates(raw_df, table), {table.key: ID}),
        [table.key],
        POSITION,
    )


def drop_marked_duplicates(raw_df: DataFrame, table: Table) -> DataFrame:
    """Drop the raw records that staff have marked as duplicates."""
    return (
        drop_marked(raw_df, *table.duplicate_marker)
        if table.duplicate_marker
        else raw_df
    )


def require_positions(raw_df: DataFrame, table: Table) -> DataFrame:
    """Add a check that fails the job on a null position, which deduplication cannot order."""
    error = F.raise_error(f"{table.name}: a record has no valid {POSITION}")
    return raw_df.filter(F.when(F.isnotnull(POSITION), True).otherwise(error))


def read_cells(raw_df: DataFrame, table: Table, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and parse each according to its declared kind."""
    kinds = {field.name: field.kind for field in table.fields if field.name in columns}
    return standardize(raw_df.select(*map(column, columns)), kinds)
