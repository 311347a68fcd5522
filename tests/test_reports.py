"""Tests that compare reports with their reference SQL and check their physical plans."""

import inspect
import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from rollbook.plans import admissions, attendance, exams, profiling, quality
from rollbook.plans.catalog import REPORTS
from rollbook.plans.corrections import correction_counts
from rollbook.school.dataset import SchoolData
from tests.support import (
    SQL,
    assert_same_rows,
    data_folder,
    physical_plan,
    rows,
    run_selected_reports,
    run_duckdb_query,
    sql_rows,
)

REPORTS_WITH_SQL = [name for name in REPORTS if name in SQL]
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)
# Sort keys for reports that guarantee their row order.
SORT_KEYS = {
    "price_by_subject": lambda row: (row["mean_price"] is None, row["mean_price"] or 0),
    "modality_by_year": lambda row: row["ano"],
    "cancellation_by_year": lambda row: row["ano"],
    "enrolment_status_share": lambda row: -row["enrolments"],
    "category_spellings": lambda row: (
        row["table_name"],
        row["column_name"],
        -row["row_count"],
    ),
}


@pytest.fixture(scope="module")
def on_school_data(request, spark):
    return run_selected_reports(request, spark, data_folder("sf0.001"))


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_folder):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return run_selected_reports(request, no_broadcast_session, odd_folder)


def assert_matches_definition(name, result, folder):
    dtypes, expected = run_duckdb_query(SQL.statement(name), folder)
    assert result.types == dtypes
    assert_same_rows(result.rows, expected)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(result.plan)
    if name in SORT_KEYS:
        keys = [
            SORT_KEYS[name](dict(zip(dict(dtypes), row, strict=True)))
            for row in result.rows
        ]
        assert len(keys) > 1 and keys == sorted(keys)


def count_scans_by_key(df):
    """Count the Parquet scans of each table, identifying tables by their primary key column."""
    return Counter(
        re.findall(r"FileScan parquet \[(?:linha#\w+,)?(\w+)", physical_plan(df))
    )


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_on_school_data(on_school_data, name):
    assert_matches_definition(
        name, on_school_data[name].result(), data_folder("sf0.001")
    )


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_on_edge_cases_without_auto_broadcast(on_odd_rows, odd_folder, name):
    assert_matches_definition(name, on_odd_rows[name].result(), odd_folder)


def test_every_report_is_documented():
    assert all(inspect.getdoc(report) for report in REPORTS.values())
    docs = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == set(REPORTS)


def test_scans_prune_unused_columns(spark, odd_folder):
    plan = physical_plan(admissions.admission_rate_by_year(spark, odd_folder))
    scanned = {
        re.sub(r"#\w+", "", columns)
        for columns in re.findall(r"parquet \[(.*?)\]", plan)
    }
    assert scanned == {
        "linha,matricula_id,aluno_id,ano",
        "linha,aprovacao_id,aluno_id,ano_vestibular,chamada,nota_final_vestibular",
    }


def test_attendance_rate_uses_two_shuffles(spark, odd_folder):
    assert (
        physical_plan(attendance.attendance_rate(spark, odd_folder)).count("Exchange")
        == 2
    )


def test_validation_scans_and_shuffles_each_table_once(spark, odd_folder):
    report_df = quality.validate_dataset(spark, odd_folder)
    assert list(count_scans_by_key(report_df).values()) == [1] * 9
    exchanges = Counter(
        re.findall(r"Exchange hashpartitioning\((\w+)", physical_plan(report_df))
    )
    assert exchanges.pop("column_name") == exchanges.total() == 9


def test_audit_rescans_only_the_two_lookup_tables(spark, odd_folder):
    scans = count_scans_by_key(correction_counts(SchoolData(spark, odd_folder)))
    assert (scans.pop("professor_id"), scans.pop("simulado_id")) == (3, 2)
    assert list(scans.values()) == [1] * 7


def test_repeated_keys_shuffles_only_on_key_columns(spark, odd_folder):
    plan = physical_plan(quality.repeated_keys(spark, odd_folder))
    shuffle_keys = re.findall(
        r"(\w+)#", " ".join(re.findall(r"hashpartitioning\((.*?)\)", plan))
    )
    assert shuffle_keys and all(
        re.fullmatch(r"\w+_id|_groupingexpression", name) for name in shuffle_keys
    )


def test_attendance_correlation(spark, odd_folder):
    students = sql_rows("student_attendance", odd_folder)
    r = np.corrcoef(
        [[s["admitted"], s["attendance_rate"]] for s in students], rowvar=False
    )[0, 1]
    actual = attendance.attendance_correlation(spark, odd_folder).first()
    assert (actual.students, actual.r) == (len(students), pytest.approx(r))
    assert actual.t_stat == pytest.approx(
        r * math.sqrt((len(students) - 2) / (1 - r**2))
    )
    assert 0 < actual.p_value < 1


@pytest.fixture(params=["odd rows", "school data"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd rows" else data_folder("sf0.01")


def test_approximate_admission_rates(spark, folder):
    exact = {row["ano"]: row for row in sql_rows("admission_rate_by_year", folder)}
    estimates = rows(admissions.approx_admission_rate_by_year(spark, folder))
    assert {year for year, *_ in estimates} == set(exact) - {None}
    for year, enrolled, admitted, rate in estimates:
        exact_enrolled = exact[year]["enrolled_students"]
        assert enrolled == (
            pytest.approx(exact_enrolled, rel=0.02) if exact_enrolled else None
        )
        assert admitted == pytest.approx(exact[year]["admitted_students"], rel=0.02)
        assert rate == (100 * admitted / enrolled if enrolled else None)


def test_approximate_cardinalities(spark, folder):
    select_list = (
        "table_name, column_name, count(*), count(DISTINCT coalesce(cell, ''))"
    )
    query = f"SELECT {select_list} FROM ({SQL.statement('raw_cells')}) GROUP BY ALL"
    exact = sorted(run_duckdb_query(query, folder)[1])
    estimates = sorted(rows(profiling.approx_column_cardinality(spark, folder)))
    assert estimates == [(*row[:3], pytest.approx(row[3], rel=0.02)) for row in exact]


def test_approximate_quartiles(spark, folder):
    groups = {}
    for result in sql_rows("subject_results", folder):
        if None not in (result["materia"], result["ano"], result["nota"]):
            groups.setdefault((result["materia"], result["ano"]), []).append(
                result["nota"]
            )
    actual = exams.approx_score_quartiles(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        scores = np.array(groups[row.materia, row.ano])
        assert (row.scores, row.min_score, row.max_score) == (
            len(scores),
            min(scores),
            max(scores),
        )
        for quantile, value in {0.25: row.q1, 0.5: row.q2, 0.75: row.q3}.items():
            assert value in scores
            assert (
                (scores < value).mean() - 0.01
                <= quantile
                <= (scores <= value).mean() + 0.01
            )
