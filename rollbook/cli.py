"""Clean, check, report on and score school records with Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.catalog import REPORTS
from rollbook.plans.comparison import compare_deliveries
from rollbook.plans.curation import ContractError, curate_dataset
from rollbook.plans.ingestion import ingest_raw_dataset, refresh_from_raw_files
from rollbook.plans.propensity import ModelEvaluation
from rollbook.school.dataset import MissingTablesError, SchoolData, UncleanedTableError
from rollbook.school.stored import StoredTable
from rollbook.school.tables import TABLES
from rollbook.scoring.forest import Forest
from rollbook.session import build_session
from rollbook.sources.keyed_table import BatchNumberError
from rollbook.sources.parquet import write_table
from rollbook.streaming.curation import CuratedStream, ValidatedStream
from rollbook.streaming.job import ArrivalJob
from rollbook.streaming.monitors import AttendanceMonitor, DailyScoreMonitor

_TABLES = {table.name: table for table in TABLES}
_STREAMS = {"curate": CuratedStream, "validate": ValidatedStream}
_MONITORS = {"attendance": AttendanceMonitor, "daily-scores": DailyScoreMonitor}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; returns the exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in REPORTS.items():
            print(f"{name:31} {_get_doc_summary(function)}")
        return 0
    try:
        result = options.run(build_session(options.master), options)
        result.show(options.show, truncate=False)
    except (
        MissingTablesError,
        UncleanedTableError,
        ContractError,
        BatchNumberError,
    ) as error:
        print(f"rollbook: {error}", file=sys.stderr)
        return 1
    return 0


def land(spark: SparkSession, options: Namespace) -> DataFrame:
    """Land a delivery of CSV files under their table names."""
    return ingest_raw_dataset(
        spark, options.delivery, options.output, options.split_files
    )


def curate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the cleaned base and its report from raw tables."""
    return curate_dataset(
        spark, options.source, options.output, **_get_curation_options(options)
    )


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Land, clean and publish a delivery in one go."""
    return refresh_from_raw_files(
        spark,
        options.delivery,
        options.output,
        options.run_id,
        options.split_files,
        **_get_curation_options(options),
    )


def compare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show how the answers from a sample differ from those from the full delivery."""
    return compare_deliveries(spark, options.full, options.sample, options.output)


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the reports that "list" names."""
    result = REPORTS[options.name](spark, options.source, **options.parameters)
    return (
        write_table(result, options.output, options.name) if options.output else result
    )


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query over the cleaned tables."""
    school = SchoolData(spark, options.source)
    school.register_views(*school.present(TABLES))
    return spark.sql(options.query)


def evaluate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Cross-validate the propensity models and write all their outputs."""
    forest = Forest(trees=options.trees, max_training_rows=options.max_training_rows)
    return ModelEvaluation(spark, options.source, forest).publish(options.output)["auc"]


def merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a further delivery of one raw table into its stored, cleaned table."""
    table = _TABLES[options.table]
    stored = StoredTable(spark, options.output, table)
    stored.merge(SchoolData(spark, options.source).raw(table), options.delivery)
    return stored.read_with_actions().groupBy("merge_action").count()


def stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean or validate the raw Parquet files of one table as they arrive."""
    return _run_stream(
        _STREAMS[options.job](spark, options.output, _TABLES[options.table]), options
    )


def monitor(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep attendance or daily exam figures current as raw Parquet files arrive."""
    return _run_stream(
        _MONITORS[options.job](spark, options.output, options.source), options
    )


def _get_curation_options(options: Namespace) -> dict[str, bool]:
    return {
        name: getattr(options, name) for name in ("csv_copies", "strict", "by_student")
    }


def _run_stream(job: ArrivalJob, options: Namespace) -> DataFrame:
    job.start(
        options.arrivals, options.every, options.files_per_batch
    ).awaitTermination()
    return job.read()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name and describe the reports.")

    def command(run: Callable, *positionals: str, **choices) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=_get_doc_summary(run), description=_get_doc_summary(run)
        )
        sub.set_defaults(run=run)
        for name in positionals:
            sub.add_argument(name, choices=choices.get(name), metavar=name.upper())
        return sub

    landing = command(land, "delivery", "output")
    curating = command(curate, "source", "output")
    refreshing = command(refresh, "delivery", "output")
    refreshing.add_argument(
        "--run-id", help="a name under which the run resumes after a stop"
    )
    for sub in (landing, refreshing):
        sub.add_argument(
            "--split-files", action="store_true", help="if no cell has a line break"
        )
    for sub in (curating, refreshing):
        sub.add_argument(
            "--strict", action="store_true", help="fail if validation does"
        )
        sub.add_argument(
            "--no-csv", action="store_false", dest="csv_copies", help="Parquet only"
        )
        sub.add_argument(
            "--by-student", action="store_true", help="store rows by student"
        )
    command(compare, "full", "sample", "output")
    sub = command(report, "name", "source", name=REPORTS)
    sub.add_argument("--output", help="folder to write the whole result to, as Parquet")
    sub.add_argument(
        "--parameters", type=json.loads, default={}, help='as in {"years": [2024]}'
    )
    command(sql, "source", "query")
    sub = command(evaluate, "source", "output")
    sub.add_argument("--trees", type=int, default=Forest.trees)
    sub.add_argument("--max-training-rows", type=int, default=Forest.max_training_rows)
    sub = command(merge, "table", "source", "output", table=_TABLES)
    sub.add_argument(
        "--delivery", type=int, required=True, help="its number, counted from 0"
    )
    for sub in (
        command(
            stream, "job", "table", "arrivals", "output", job=_STREAMS, table=_TABLES
        ),
        command(monitor, "job", "source", "arrivals", "output", job=_MONITORS),
    ):
        sub.add_argument(
            "--every", help='keep running and look this often, as in "5 minutes"'
        )
        sub.add_argument("--files-per-batch", type=int)
    return parser
