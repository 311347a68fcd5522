"""A single interface for reading tables from raw exports or an already cleaned dataset."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.contracts import find_schema_mismatches
from rollbook.operators.dedup import KeyStats, compute_key_stats
from rollbook.operators.frames import literal_frame, union_with_label
from rollbook.operators.joins import lookup_join
from rollbook.runtime import parallel_map, materialize, scratch_folder
from rollbook.school.cleaning import (
    clean,
    clean_all_columns,
    read_cells,
    drop_marked_duplicates,
)
from rollbook.school.schema import POSITION, Table
from rollbook.sources import files
from rollbook.sources.csv import csv_path, read_numbered_csv
from rollbook.sources.parquet import table_path


class MissingTablesError(FileNotFoundError):
    """Raised when tables or files required by a job are missing."""


class UncleanedTableError(ValueError):
    """Raised when a table has no position column but its typed columns are still strings."""


class SchoolData:
    """Tables loaded from a folder (``<name>.parquet``, else ``<name>.csv``) or from DataFrames.

    A table with the position column ``linha`` is raw and gets cleaned as part of each query; one
    without it must have the cleaned types. Every report therefore runs on both raw exports and
    curated data, where it skips the deduplication shuffle and the parsing.
    """

    def __init__(
        self, spark: SparkSession, source: files.Path | Mapping[str, DataFrame]
    ) -> None:
        self.spark = spark
        is_mapping = isinstance(source, Mapping)
        self.folder = None if is_mapping else source
        self._stored: dict[str, DataFrame] = dict(source) if is_mapping else {}
        self._cleaned: dict[Table, DataFrame] = {}
        self._cleaned_sizes: dict[Table, int] = {}
        self._censuses: dict[Table, KeyStats] = {}

    def present(self, tables: Iterable[Table]) -> list[Table]:
        """Open the given tables concurrently and return those that exist."""
        tables = list(tables)
        unopened = [table for table in tables if table.name not in self._stored]
        parallel_map(self.spark, self._open, unopened)
        return [table for table in tables if table.name in self._stored]

    def require(self, *tables: Table) -> SchoolData:
        """Return this dataset, or raise an error listing all of the missing tables."""
        present = self.present(tables)
        if missing := [table.name for table in tables if table not in present]:
            location = self.folder or "the given frames"
            raise MissingTablesError(
                f"tables missing from {location}: {', '.join(missing)}"
            )
        return self

    def stored(self, table: Table) -> DataFrame:
        """Return the table as stored in the source, whether raw or cleaned."""
        if table.name not in self._stored:
            self.require(table)
        return self._stored[table.name]

    def is_raw(self, table: Table) -> bool:
        """Return whether the stored table is raw, as indicated by the position column."""
        return POSITION in self.stored(table).columns

    def raw(self, table: Table) -> DataFrame:
        """Return all raw records, with their positions and unparsed string columns."""
        if not self.is_raw(table):
            raise ValueError(
                f"this job reads raw tables, but {table.name} has no {POSITION}"
            )
        return self.stored(table)

    def cleaned(self, table: Table, *columns: str) -> DataFrame:
        """Return the cleaned table, optionally selecting only the given columns."""
        if not self.is_raw(table):
            mismatches = find_schema_mismatches(self.stored(table), table.contract)
            if unparsed_columns := [
                name for name, _, actual_type in mismatches if actual_type == "string"
            ]:
                raise UncleanedTableError(
                    f"{table.name} has no {POSITION}, which raw records need, and is not cleaned "
                    f"either: it holds {', '.join(unparsed_columns)} as text"
                )
        return self.unchecked(table, *columns)

    def cleaned_whole(self, table: Table) -> DataFrame:
        """Like :meth:`cleaned`, but minimize shuffled rows for jobs that use every column."""
        if self.needs_cleaning(table):
            return clean_all_columns(self.stored(table), table)
        return self.cleaned(table)

    def unchecked(self, table: Table, *columns: str) -> DataFrame:
        """Like :meth:`cleaned`, but skip the type check so validation can report mismatches."""
        if self.needs_cleaning(table):
            return clean(self.stored(table), table, columns)
        df = self._cleaned[table] if table in self._cleaned else self.stored(table)
        return df.select(*columns) if columns else df

    def needs_cleaning(self, table: Table) -> bool:
        """Return whether the table is available only in raw form."""
        return table not in self._cleaned and self.is_raw(table)

    def census(self, table: Table) -> KeyStats:
        """Return the raw table's row count and duplicate key stats, cached after the first call."""
        if table not in self._censuses:
            keys_df = read_cells(self.raw(table), table, [table.key])
            self._censuses[table] = compute_key_stats(keys_df, [table.key])
        return self._censuses[table]

    def raw_count(self, table: Table) -> DataFrame:
        """Return the raw ``row_count`` as a single row, using cached key stats if available."""
        if table in self._censuses:
            return self._known_count(self._censuses[table].row_count)
        return self.raw(table).agg(F.count("*").alias("row_count"))

    def cleaned_size(self, table: Table) -> int | None:
        """Return the cleaned table's row count, if one was passed to :meth:`using_cleaned`."""
        return self._cleaned_sizes.get(table)

    def cleaned_count(self, table: Table) -> DataFrame:
        """Return the cleaned ``row_count`` as a single row, without deduplicating full records."""
        if table in self._cleaned_sizes:
            return self._known_count(self._cleaned_sizes[table])
        if not self.needs_cleaning(table):
            return self.cleaned(table).agg(F.count("*").alias("row_count"))
        keys_df = read_cells(
            drop_marked_duplicates(self.stored(table), table), table, [table.key]
        )
        return keys_df.agg(F.count_distinct(table.key).alias("row_count"))

    def stored_ids(self, table: Table, column_name: str) -> DataFrame:
        """Return an id column of all stored records, including duplicates, without a shuffle."""
        return read_cells(self.stored(table), table, [column_name])

    def with_parent(
        self,
        df: DataFrame,
        table: Table,
        parent: Table,
        *columns: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join columns of the cleaned ``parent`` onto rows of ``table``, salting hot join keys.

        ``df`` must include the position column or the table's key, from which the salt is derived.
        """
        return lookup_join(
            df,
            self.cleaned(parent, parent.key, *columns),
            parent.key,
            spread_by=[POSITION if POSITION in df.columns else table.key],
            how=how,
            key_source=self.stored_ids(table, parent.key),
        )

    def per_table(
        self, tables: Collection[Table], job: Callable[[Table], DataFrame]
    ) -> DataFrame:
        """Run ``job`` for each table and union the results with a leading ``table_name`` column."""
        self.require(*tables)
        dfs = parallel_map(self.spark, job, tables)
        names = (table.name for table in tables)
        return union_with_label("table_name", dict(zip(names, dfs, strict=True)))

    def using_cleaned(
        self,
        cleaned_dfs: Mapping[Table, DataFrame],
        row_counts: Mapping[Table, int] | None = None,
    ) -> SchoolData:
        """Return a copy that uses the given DataFrames instead of cleaning those tables again.

        ``row_counts`` holds any row counts that the caller has already computed for them.
        """
        dataset = copy(self)
        dataset._cleaned = {**self._cleaned, **cleaned_dfs}
        dataset._cleaned_sizes = dict(row_counts or {})
        return dataset

    def cleaned_once(self, columns: Mapping[Table, Sequence[str]]) -> SchoolData:
        """Return a copy with the given columns cleaned and checkpointed for repeated reads.

        No other cleaned columns are then available from the checkpointed tables.
        """
        tables = [table for table in columns if self.needs_cleaning(table)]
        dfs = parallel_map(
            self.spark,
            lambda table: materialize(self.cleaned(table, *columns[table])),
            tables,
        )
        return self.using_cleaned(dict(zip(tables, dfs, strict=True)))

    def register_views(self, *tables: Table) -> SchoolData:
        """Register the cleaned tables as temp views and return a copy that reads from them."""
        self.require(*tables)
        for table in tables:
            self.cleaned(table).createOrReplaceTempView(table.name)
        return self.using_cleaned(
            {table: self.spark.table(table.name) for table in tables}
        )

    def output_folder(self, folder: files.Path | None, purpose: str) -> files.Path:
        """Return ``folder``, which must differ from the source, or a scratch folder if None."""
        if folder is None:
            return scratch_folder(self.spark, purpose)
        if self.folder is not None:
            files.require_distinct_folders(self.spark, self.folder, folder)
        return folder

    def _known_count(self, row_count: int) -> DataFrame:
        return literal_frame(self.spark, [(row_count,)], "row_count bigint")

    def _open(self, table: Table) -> None:
        if self.folder is None:
            return
        parquet = table_path(self.folder, table.name)
        csv = csv_path(self.folder, table.name)
        if files.exists(self.spark, parquet):
            self._stored[table.name] = self.spark.read.parquet(parquet)
        elif files.exists(self.spark, csv):
            self._stored[table.name] = read_numbered_csv(self.spark, csv, POSITION)


Source = files.Path | Mapping[str, DataFrame] | SchoolData


def open_school(spark: SparkSession, source: Source) -> SchoolData:
    """Return a dataset for ``source``: a folder, DataFrames by table name, or a dataset."""
    return source if isinstance(source, SchoolData) else SchoolData(spark, source)
