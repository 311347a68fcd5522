"""Tests for reports on a small dataset with hand-computed results, and on empty tables."""

import pytest

from rollbook.plans.catalog import REPORTS
from rollbook.school.dataset import MissingTablesError
from rollbook.school.tables import (
    ADMISSIONS,
    ATTENDANCE,
    ENROLMENTS,
    MOCK_EXAMS,
    RESULTS,
)
from tests.support import assert_same_rows, make_raw_school, rows, run_selected_reports

EXPECTED = {
    "admission_rate_by_year": [
        (2021, 3, 1, 33.3, 750.0),
        (2022, 1, 2, 200.0, 600.3),
        (2024, None, 1, None, 500.0),
        (None, None, 1, None, None),
    ],
    "admission_rate_all_years": [
        (2021, 3, 1, 33.3, 750.0),
        (2022, 1, 2, 200.0, 600.2),
        (2023, 1, None, None, None),
        (2024, None, 1, None, 500.0),
    ],
    "score_by_subject": [("Física", 60.0, 2), (None, 40.0, 1)],
    "score_spread_by_subject": [("Física", 2, 60.0, 14.1)],
    "admission_rate_by_tenure": [
        (0, 1, 0, 0.0, 1.0),
        (1, 1, 0, 0.0, 1.0),
        (2, 2, 1, 50.0, 2.5),
    ],
    "repeat_attempt_excess": [(1, 1, 0.0, 0.0, 0.0), (2, 2, 50.0, 0.0, 50.0)],
    "headline_kpis": [(0, 6, 7, 2021, 2024, False)],
}
EXPECTED_IN_ANY_ORDER = {
    "attendance_by_outcome": [
        (True, 1, 0.5, 0.5, 50.0),
        (False, 2, 0.625, 0.625, 62.5),
    ],
    "first_last_scores": [("a", 3, 50.0, 40.0, -10.0), ("d", 1, 90.0, 90.0, 0.0)],
    "active_students": [("a", 1), ("b", 0), ("c", 0), ("d", 0), ("", 0)],
    "cohort_admission_matrix": [(2021, 2021, 1, 3, 1 / 3), (2021, None, 2, 3, 2 / 3)],
    "reenrolment_by_year": [
        (2021, True, 1, 1, 1.0),
        (2021, False, 2, 0, 0.0),
        (2022, True, 1, 0, 0.0),
        (2023, False, 1, 0, 0.0),
    ],
    "student_features": [
        ("a", 160 / 3, 3, 0.0, 0.5, 4, 3, None, None, None, None, 1),
        ("b", None, 1, 0.0, 1.0, 1, 1, None, None, None, None, 0),
        ("c", None, None, None, 0.25, 4, 2, None, None, None, None, 0),
        ("d", 90.0, 1, 0.0, None, None, None, None, None, None, None, 0),
        ("", None, None, None, None, None, 1, None, None, None, None, 0),
    ],
}
# These reports have a row per table, column or rule, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "curate_dataset": 9,
    "cleaning_audit": 16,
    "table_shapes": 18,
    "profile_raw_dataset": 93,
    "approx_column_cardinality": 93,
    "top_blank_columns": 8,
    "cardinality_change": 25,
    "score_summary_before_after": 2,
    "validation_summary": 248,
    "missing_ids": 20,
    "orphan_rates": 11,
    "reconcile_row_counts": 9,
    "admission_duplicate_profile": 1,
    "headline_kpis": 1,
    "dashboard_datasets": 5,
    "quota_vs_open": 1,
    "attendance_correlation": 1,
    "feature_coverage": 10,
    "feature_auc": 8,
}
NULLABLE_COLUMNS = {"first_year", "last_year", "declared_rows", "null_cells"}


def make_records(table, columns, *values):
    return [
        {table.key: f"id{index}", **dict(zip(columns.split(), row, strict=True))}
        for index, row in enumerate(values)
    ]


@pytest.fixture(scope="module")
def school(spark):
    enrolled = {
        "a": ["2021", "2021.0", "2022"],
        "b": ["2021"],
        "c": ["2021", "2023"],
        None: ["?"],
    }
    statuses = {
        "a": ["Presente", "ATRASADO", "Justificado", ""],
        "b": ["presente."],
        "c": ["Ausente", "Ausente", "Faltou", "Presente"],
    }
    tables = {
        ENROLMENTS: make_records(
            ENROLMENTS,
            "aluno_id ano",
            *((s, year) for s in enrolled for year in enrolled[s]),
        ),
        ATTENDANCE: make_records(
            ATTENDANCE,
            "aluno_id status_presenca",
            *((s, x) for s in statuses for x in statuses[s]),
        ),
        ADMISSIONS: [
            {"aprovacao_id": "id0", "aluno_id": "b", "chamada": "cadastro DUPLICADO"},
            *make_records(
                ADMISSIONS,
                "aluno_id ano_vestibular nota_final_vestibular",
                ("a", "2021", "700"),
                ("a", "2021", "800"),
                ("a", "2022", None),
                ("z", "2022", "600,25"),
                ("z", "2024", "500"),
                ("z", None, None),
            ),
            {"aprovacao_id": "id1", "aluno_id": "c", "ano_vestibular": "2023"},
        ],
        MOCK_EXAMS: make_records(MOCK_EXAMS, "materia", ("fisica",), (None,)),
        RESULTS: make_records(
            RESULTS,
            "aluno_id simulado_id nota inicio_simulado",
            ("a", "id1", "40", None),
            ("a", "id0", "70", "01/04/2021"),
            ("a", "id0", "50", "2021-03-01"),
            ("b", "id0", "101", "2021-03-01"),
            ("d", "unknown", "90", "2021-03-01"),
        ),
    }
    return make_raw_school(spark, tables)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark):
    return run_selected_reports(request, spark, make_raw_school(spark, {}))


@pytest.mark.parametrize("name", EXPECTED)
def test_ordered_report(spark, school, name):
    assert rows(REPORTS[name](spark, school)) == EXPECTED[name]


@pytest.mark.parametrize("name", EXPECTED_IN_ANY_ORDER)
def test_unordered_report(spark, school, name):
    assert_same_rows(REPORTS[name](spark, school), EXPECTED_IN_ANY_ORDER[name])


def test_cleaned_tables_are_queryable_with_sql(spark, school):
    REPORTS["admission_rate_by_year"](spark, school)
    REPORTS["score_by_subject"](spark, school)
    assert rows(spark.sql("SELECT max(ano), count(*) FROM matriculas")) == [(2023, 7)]
    assert rows(spark.sql("SELECT max(nota) FROM resultados_sim")) == [(90.0,)]


def test_year_filter_affects_only_yearly_panel(spark, school):
    all_rows = rows(REPORTS["dashboard_datasets"](spark, school))
    expected = [row for row in all_rows if row[0] != "year" or row[1] == "2022"]
    assert len(expected) < len(all_rows)
    assert_same_rows(
        REPORTS["dashboard_datasets"](spark, school, years=[2022, 1999]), expected
    )


def test_dashboard_error_lists_all_missing_tables(spark, school):
    partial_school = {
        name: school[name] for name in school.keys() - {"professores", "aulas"}
    }
    with pytest.raises(MissingTablesError, match="professores, aulas"):
        REPORTS["dashboard_datasets"](spark, partial_school)


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_tables(on_empty_tables, name):
    dtypes, actual, _ = on_empty_tables[name].result()
    assert len(actual) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    for index, (column, data_type) in enumerate(dtypes):
        if data_type == "bigint":
            assert {row[index] for row in actual} <= (
                {0, None} if column in NULLABLE_COLUMNS else {0}
            )
