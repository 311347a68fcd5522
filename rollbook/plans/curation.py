"""Build the curated layer: typed tables for reports and models, plus a data quality report."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.contracts import is_invalid
from rollbook.operators.frames import column, literal_frame
from rollbook.plans.corrections import ROW_REMOVING_RULES, correction_counts
from rollbook.plans.quality import top_validation_failures
from rollbook.runtime import parallel_map, run_concurrently
from rollbook.school.cleaning import clean_all_columns
from rollbook.school.dataset import Source, open_school
from rollbook.school.schema import Table
from rollbook.school.tables import CLASSES, STUDENTS, TABLES
from rollbook.sources import files
from rollbook.sources.csv import read_csv, write_csv
from rollbook.sources.parquet import rebalance_by_key, write_table

REPORT_FOLDER = "report"

# Cleaning query plans contain large expressions, so building many at once is memory-intensive.
_MAX_CONCURRENT_TABLES = 3

_SUMMARY_SCHEMA = (
    "table_name string, raw_rows bigint, row_count bigint, column_count int, "
    "null_cells bigint, invalid_rows bigint, passed boolean"
)


class ContractError(ValueError):
    """Raised in strict mode when values violate the data contract."""


def curate_dataset(
    spark: SparkSession,
    source: Source,
    output_folder: files.Path | None = None,
    csv_copies: bool = True,
    strict: bool = False,
    by_student: bool = False,
    gzip_copies: bool = False,
) -> DataFrame:
    """Clean, write and validate the nine raw tables; return statistics for each output table.

    Writes ``<table>.parquet`` and ``<table>.csv`` to the output folder (a scratch folder by
    default), and ``shapes``, ``corrections`` and ``failures`` under ``report``. A rerun overwrites
    them all. Validation failures never block writes, because staff rely on the report to see them;
    ``strict`` raises :class:`ContractError` after writing, to stop downstream jobs.

    Each table is deduplicated and parsed once; the CSV export and validation read that output.
    ``by_student`` adds a shuffle to cluster rows by student. This pays off on large datasets,
    where downstream reports then shuffle one row per student instead of one per record.
    ``gzip_copies`` compresses the part files of the CSV copies.
    """
    school = open_school(spark, source).require(*TABLES)
    output_path = school.output_folder(output_folder, "curated")

    def write_cleaned(table: Table) -> DataFrame:
        cleaned_df = clean_all_columns(school.raw(table), table, school.census(table))
        if by_student and any(field.parent is STUDENTS for field in table.fields):
            cleaned_df = rebalance_by_key(cleaned_df, STUDENTS.key)
        return write_table(cleaned_df, output_path, table.name)

    dfs = parallel_map(spark, write_cleaned, TABLES, _MAX_CONCURRENT_TABLES)
    written_dfs = dict(zip(TABLES, dfs, strict=True))

    def export_and_profile(table: Table) -> _TableStats:
        if csv_copies:
            write_csv(written_dfs[table], output_path, table.name, gzip_copies)
        return _TableStats.of(written_dfs[table], table)

    table_stats = dict(
        zip(TABLES, parallel_map(spark, export_and_profile, TABLES), strict=True)
    )
    row_counts = {table: stats.row_count for table, stats in table_stats.items()}
    curated = school.using_cleaned(written_dfs, row_counts)
    report_path = files.join(output_path, REPORT_FOLDER)
    corrections, failures = run_concurrently(
        spark,
        lambda: write_table(correction_counts(curated), report_path, "corrections"),
        lambda: write_table(
            top_validation_failures(spark, curated), report_path, "failures"
        ),
    )
    summary = write_table(
        _build_summary(table_stats, corrections), report_path, "shapes"
    )
    if strict and (
        failed_tables := sorted({row.table_name for row in failures.collect()})
    ):
        raise ContractError(
            f"validation failed for {', '.join(failed_tables)}; see {report_path}"
        )
    return summary


def cleaning_audit(
    spark: SparkSession, source: Source, output_folder: files.Path | None = None
) -> DataFrame:
    """Count all cleaning corrections and write the counts to the ``corrections`` table."""
    school = open_school(spark, source)
    output_path = school.output_folder(output_folder, "audit")
    return write_table(correction_counts(school), output_path, "corrections")


def export_cleaned_csv(
    spark: SparkSession,
    source: Source,
    output_folder: files.Path | None = None,
    table: Table = CLASSES,
) -> DataFrame:
    """Export a cleaned table as CSV for other tools and return it read back as strings."""
    school = open_school(spark, source)
    output_path = school.output_folder(output_folder, "export")
    return read_csv(
        spark, write_csv(school.cleaned_whole(table), output_path, table.name)
    )


class _TableStats(NamedTuple):
    row_count: int
    column_count: int
    null_cells: int
    invalid_rows: int

    @classmethod
    def of(cls, df: DataFrame, table: Table) -> _TableStats:
        row_count, invalid_count, *non_null_counts = df.agg(
            F.count("*"),
            F.count_if(is_invalid(df, table.contract)),
            *(F.count(column(name)) for name in df.columns),
        ).first()
        return cls(
            row_count,
            len(non_null_counts),
            row_count * len(non_null_counts) - sum(non_null_counts),
            invalid_count,
        )


def _build_summary(
    table_stats: Mapping[Table, _TableStats], corrections: DataFrame
) -> DataFrame:
    """Summarize each table, deriving raw counts as written plus removed rows to avoid a rescan."""
    removed_counts = Counter()
    for table_name, rule_name, row_count in corrections.collect():
        if rule_name in ROW_REMOVING_RULES:
            removed_counts[table_name] += row_count
    rows = [
        (
            table.name,
            stats.row_count + removed_counts[table.name],
            *stats,
            stats.invalid_rows == 0,
        )
        for table, stats in table_stats.items()
    ]
    return literal_frame(corrections.sparkSession, rows, _SUMMARY_SCHEMA)
