"""Take in a delivery of CSV files, and refresh everything that is built from it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import literal_frame
from rollbook.plans.admissions import admission_rate_by_year
from rollbook.plans.curation import REPORT_FOLDER, curate_dataset
from rollbook.plans.exams import score_by_subject
from rollbook.runtime import parallel_map
from rollbook.school.dataset import MissingTablesError, SchoolData, open_school
from rollbook.school.schema import POSITION, Table
from rollbook.school.tables import TABLES
from rollbook.sources import files
from rollbook.sources.csv import read_numbered_csv, write_csv
from rollbook.sources.parquet import table_path, write_table
from rollbook.sources.progress import ProgressTracker

# A sample delivery's files are named with this prefix before the table name.
SAMPLE_PREFIX = "amostra_"

# The table that says which files were landed, and whether they were the full delivery or a sample.
SOURCE_TABLE = "source"

PUBLISHED_REPORTS = (admission_rate_by_year, score_by_subject)


def refresh_from_raw_files(
    spark: SparkSession,
    delivery_folder: files.Path,
    work_folder: files.Path,
    run_id: str | None = None,
    split_files: bool = False,
    **curation: bool,
) -> DataFrame:
    """Land, clean and publish a delivery; returns the rows that each stage wrote per table.

    The stages write ``landed``, ``cleaned`` and ``published`` in the work folder, and one that
    fails stops the run. Each reads only what the one before wrote and replaces its own output, so
    a stopped run is simply started again. Under the same ``run_id`` (the delivery's date, say), it
    then skips the stages that it had finished. Further options go to :func:`curate_dataset`.
    """
    landed, cleaned, published = (
        files.join(work_folder, stage) for stage in ("landed", "cleaned", "published")
    )
    files.require_distinct_folders(spark, delivery_folder, cleaned)
    validate_delivery(spark, delivery_folder)
    copies = SchoolData(spark, landed)

    def count(table: Table) -> int:
        # Cleaning starts from this census, so one reading of the copy serves both stages.
        return copies.census(table).row_count

    stages = {
        "landed": lambda: ingest_raw_dataset(
            spark, delivery_folder, landed, split_files, count
        ),
        "cleaned": lambda: curate_landed(spark, copies, cleaned, **curation),
        "published": lambda: publish_answers(spark, cleaned, published),
    }
    progress = ProgressTracker(spark, files.join(work_folder, "progress.json"), run_id)
    for stage, run in stages.items():
        if stage not in progress.finished:
            progress.record(stage, run().select("table_name", "row_count").collect())
    counts = [
        (stage, *row) for stage, rows in progress.finished.items() for row in rows
    ]
    return literal_frame(
        spark, counts, "stage string, table_name string, row_count bigint"
    )


def ingest_raw_dataset(
    spark: SparkSession,
    delivery_folder: files.Path,
    landing_folder: files.Path,
    split_files: bool = False,
    count_copy: Callable[[Table], int] | None = None,
) -> DataFrame:
    """Land the nine delivered files under their table names; returns the records in each copy.

    No cell changes. A copy consists of gzip part files, which can be read in parallel, and carries
    the position column so that the order of the delivered file is not lost. The returned rows are
    written beside the copies as ``source``. For ``split_files``, see :func:`read_csv`.

    Each copy is read back to count its records. A caller that has to read the copies anyway can
    give ``count_copy``, which is then asked for the number as soon as a table has landed.
    """
    files.require_distinct_folders(spark, delivery_folder, landing_folder)
    kind, delivered = validate_delivery(spark, delivery_folder)

    def land(table: Table) -> tuple:
        path = files.join(delivery_folder, delivered[table])
        records = read_numbered_csv(spark, path, POSITION, split_files)
        landed = write_csv(records, landing_folder, table.name, gzip=True)
        if count_copy:
            row_count = count_copy(table)
        else:
            row_count = read_numbered_csv(spark, landed, POSITION).count()
        return table.name, delivered[table], kind, row_count, len(records.columns) - 1

    summary = literal_frame(
        spark,
        parallel_map(spark, land, TABLES),
        "table_name string, source_file string, source_kind string, "
        "row_count bigint, column_count int",
    )
    write_table(summary.coalesce(1), landing_folder, SOURCE_TABLE)
    return summary


def curate_landed(
    spark: SparkSession,
    landing_folder: files.Path | SchoolData,
    cleaned_folder: files.Path,
    gzip_copies: bool = True,
    **curation: bool,
) -> DataFrame:
    """Curate a landed delivery, and add its ``source`` to the report, so that a sample says so.

    The records exist as text twice already, so the CSV copies are compressed by default. The
    landing folder may be given as an open dataset, whose censuses are then used again.
    """
    landed = open_school(spark, landing_folder)
    source = spark.read.parquet(table_path(landed.folder, SOURCE_TABLE))
    write_table(source, files.join(cleaned_folder, REPORT_FOLDER), SOURCE_TABLE)
    return curate_dataset(
        spark, landed, cleaned_folder, gzip_copies=gzip_copies, **curation
    )


def validate_delivery(
    spark: SparkSession, delivery_folder: files.Path
) -> tuple[str, dict[Table, str]]:
    """Whether the delivery is ``full`` or a ``sample``, and the file of each table.

    Sample files count only when no full file is there. Mixing the two would give tables that do
    not belong together, so a partial delivery is refused.
    """
    present = set(files.list_names(spark, delivery_folder))
    full = {table: f"{table.delivered_as or table.name}.csv" for table in TABLES}
    sample = {table: f"{SAMPLE_PREFIX}{table.name}.csv" for table in TABLES}
    is_sample = present.isdisjoint(full.values()) and not present.isdisjoint(
        sample.values()
    )
    kind, expected = ("sample", sample) if is_sample else ("full", full)
    if missing := sorted(set(expected.values()) - present):
        raise MissingTablesError(
            f"the {kind} delivery in {delivery_folder} lacks {', '.join(missing)}"
        )
    return kind, expected


def publish_answers(
    spark: SparkSession, cleaned_folder: files.Path, published_folder: files.Path
) -> DataFrame:
    """Write the standing answer tables from a complete base; returns the rows in each."""
    unfinished = [
        table.name
        for table in TABLES
        if not files.is_complete(spark, table_path(cleaned_folder, table.name))
    ]
    if unfinished:
        raise MissingTablesError(
            f"{cleaned_folder} has no finished {', '.join(unfinished)}"
        )

    def publish(answer) -> tuple[str, int]:
        name = answer.__name__
        return (
            name,
            write_table(answer(spark, cleaned_folder), published_folder, name).count(),
        )

    counts = parallel_map(spark, publish, PUBLISHED_REPORTS)
    return literal_frame(spark, counts, "table_name string, row_count bigint")
