"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame

from rollbook.operators.frames import literal_frame
from rollbook.plans.catalog import REPORTS
from rollbook.plans.sql import SqlDefinitions
from rollbook.school.schema import POSITION, Table
from rollbook.school.tables import MANIFEST, TABLES

SQL = SqlDefinitions()

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def data_folder(scale: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(data_root, scale))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def make_raw_table(spark, table: Table, records: list[dict]) -> DataFrame:
    """Build a raw table from records. Omitted columns are null; positions default to list order."""
    columns = [POSITION, *table.columns]
    assert all(set(record) <= set(columns) for record in records)
    numbered = [
        {POSITION: position, **record}
        for position, record in enumerate(records, start=1)
    ]
    return literal_frame(
        spark, [[r.get(col) for col in columns] for r in numbered], table.raw_schema
    )


def make_raw_school(spark, records: dict[Table, list[dict]]) -> dict[str, DataFrame]:
    """Build all raw tables, leaving those without records empty."""
    return {
        t.name: make_raw_table(spark, t, records.get(t, []))
        for t in (*TABLES, MANIFEST)
    }


def run_duckdb_query(
    statement: str, data_dir
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the raw tables in ``data_dir`` and return its dtypes and rows."""
    with duckdb.connect() as connection:
        for table in (*TABLES, MANIFEST):
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(statement)
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes, strict=True)), result.fetchall()


def sql_rows(name: str, data_dir) -> list[dict]:
    """Run a named SQL definition and return its rows as dicts keyed by column name."""
    dtypes, records = run_duckdb_query(SQL.statement(name), data_dir)
    return [dict(zip(dict(dtypes), row, strict=True)) for row in records]


def assert_matches_sql(df: DataFrame, statement: str, data_dir) -> None:
    dtypes, expected = run_duckdb_query(statement, data_dir)
    assert df.dtypes == dtypes
    assert_same_rows(df, expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(rows(data) if isinstance(data, DataFrame) else data, key=_sort_key)
        for data in (actual, expected)
    )
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )


class ReportResult(NamedTuple):
    types: list[tuple[str, str]]
    rows: list[tuple]
    plan: str


def run_selected_reports(request, spark, source) -> dict[str, Future[ReportResult]]:
    """Concurrently run the reports for all selected tests that use the requesting fixture.

    Stage scheduling overhead dominates on tiny tables, so this is several times faster than
    running serially. An exception is captured in its future and fails only that report's test.
    """

    def run_report(name: str) -> ReportResult:
        report = REPORTS[name](spark, source)
        return ReportResult(report.dtypes, rows(report), physical_plan(report))

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in names}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame that has been collected."""

    def count_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_subtree(children.apply(i)) for i in range(children.size())
        )

    return count_subtree(collected_df._jdf.queryExecution().executedPlan())


def count_records_read(spark, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of records Spark tasks read from storage while it ran."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.dagScheduler().nextStageId()

    start = get_next_stage()
    job()
    stages = filter(
        spark.sparkContext.statusTracker().getStageInfo, range(start, get_next_stage())
    )
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def _sort_key(row) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
