"""Test cross-table reports against hand-computed results for a synthetic school dataset."""

import pytest

from rollbook.plans.catalog import REPORTS
from rollbook.school.tables import (
    ADMISSIONS,
    ATTENDANCE,
    CLASSES,
    ENROLMENTS,
    MOCK_EXAMS,
    OFFERINGS,
    RESULTS,
    STUDENTS,
    TEACHERS,
)
from tests.support import assert_same_rows, make_raw_school, run_selected_reports

# The first line of each table is the header; empty cells are parsed as null.
SCHOOL = {
    TEACHERS: """
        professor_id | nome_professor
        t1           | ana LIMA
        t2           | Rui Sá
        t2           | Rui Late
    """,
    STUDENTS: """
        aluno_id | cpf_ficticio   | canal_captacao
        a        | 000.000.001-91 | google
        b        | 191            | Google
        c        | 272            |
    """,
    OFFERINGS: """
        oferta_id | professor_id | professor_nome_informado | ano  | materia
        o1        | t1           | ANA lima                 | 2021 | fisica
        o1        | t1           | Wrong But Repeated       | 2021 | fisica
        o2        | t2           | Rui Late                 | 2022 | Mat.
        o3        | t9           | Nobody Known             | 2022 | Artes
    """,
    ENROLMENTS: """
        matricula_id|aluno_id|oferta_id|ano |materia_declarada|status_matricula|nota_diagnostico
        m1          |a       |o1       |2021|FÍSICA           |Ativa           |100,5
        m2          |a       |o1       |2021|Química          |cancelada       |60
        m3          |b       |o1       |2021|                 |Ativa           |dez
        m4          |b       |o2       |2022|matematica       |Ativa           |dez
        m5          |c       |o9       |2022|Física           |Ativa           |80
        m5          |c       |o1       |2022|Química          |Ativa           |-1
        m6          |z       |o9       |2023|                 |Ativa           |
    """,
    ADMISSIONS: """
        aprovacao_id|aluno_id|ano_vestibular|universidade|curso_aprovado|chamada
        p1          |c       |2021          |UFC         |Direito       |Cadastro duplicado
        p1          |a       |2021          |ufc         |Direito       |SISU
        p2          |a       |2021          |U.F.C.      |Direito       |SISU
        p2          |b       |2022          |UECE        |Física        |SISU
    """,
    MOCK_EXAMS: """
        simulado_id | professor_id | professor_nome_informado | total_questoes | tempo_limite_min
        s1          | t1           |                          | 10             | 60
        s1          | t1           | Ana Lima                 | 90             | 500
        s2          | t2           | rui sá                   |                | 30
    """,
    RESULTS: """
        resultado_id | simulado_id | aluno_id | ano  | nota | acertos | tempo_finalizacao_min
        r1           | s1          | a        | 2021 | 40   | 10      | 60
        r2           | s1          | a        | 2022 | 70,5 | 11      | 60,5
        r2           | s1          | a        | 2022 | 120  | 12      |
        r3           | s2          | b        | 2022 | 90   | 99      | 31
        r4           | s9          | b        |      | 80   | 99      | 999
        r5           | s2          | c        | 2022 | 50   |         |
    """,
    CLASSES: """
        aula_id | oferta_id | professor_id | ano
        l1      | o1        | t1           | 2021
        l2      | o1        | t1           | 2022
        l3      | o2        |              | 23
    """,
    ATTENDANCE: """
        presenca_id | aula_id | aluno_id | status_presenca
        q1          | l1      | a        | Presente
        q2          | l2      | a        | Ausente
        q3          | l2      | b        | atrasado
        q4          | l1      | b        | Justificado
        q5          | l9      | b        | Presente
    """,
}
EXPECTED_SHAPES = {
    "professores": (3, 2, 10, 10),
    "estudantes": (3, 3, 10, 10),
    "ofertas_curso": (4, 3, 13, 12),
    "matriculas": (7, 6, 10, 10),
    "aprovacoes": (4, 2, 11, 11),
    "simulados": (3, 2, 11, 10),
    "resultados_sim": (6, 5, 12, 12),
    "aulas": (3, 3, 10, 10),
    "presencas_aulas": (5, 5, 6, 6),
}
EXPECTED = {
    "cleaning_audit": [
        ("professores", "repeated_key", 1),
        ("estudantes", "repeated_key", 0),
        ("ofertas_curso", "repeated_key", 1),
        ("ofertas_curso", "teacher_name_differs", 1),
        ("matriculas", "repeated_key", 1),
        ("matriculas", "score_out_of_range", 2),
        ("aprovacoes", "repeated_key", 1),
        ("aprovacoes", "marked_duplicate", 1),
        ("simulados", "repeated_key", 1),
        ("simulados", "teacher_name_differs", 1),
        ("resultados_sim", "repeated_key", 1),
        ("resultados_sim", "score_out_of_range", 1),
        ("resultados_sim", "correct_over_questions", 2),
        ("resultados_sim", "time_over_limit", 2),
        ("aulas", "repeated_key", 0),
        ("presencas_aulas", "repeated_key", 0),
    ],
    "results_over_limits": [
        (2, "r2", "s1", 11, 10, 60.5, 60, True, True),
        (3, "r2", "s1", 12, 10, None, 60, True, False),
        (4, "r3", "s2", 99, None, 31.0, 30, False, True),
    ],
    "teacher_name_mismatches": [
        ("ofertas_curso", "o2", "t2", "Rui Late", "Rui Sá"),
        ("simulados", "s1", "t1", "", "Ana Lima"),
    ],
    "orphan_rates": [
        ("ofertas_curso", "professor_id", "professores", 3, 1, 1, 1 / 3),
        ("matriculas", "aluno_id", "estudantes", 6, 1, 1, 1 / 6),
        ("matriculas", "oferta_id", "ofertas_curso", 6, 2, 1, 2 / 6),
        ("aprovacoes", "aluno_id", "estudantes", 2, 0, 0, 0.0),
        ("simulados", "professor_id", "professores", 2, 0, 0, 0.0),
        ("resultados_sim", "simulado_id", "simulados", 5, 1, 1, 0.2),
        ("resultados_sim", "aluno_id", "estudantes", 5, 0, 0, 0.0),
        ("aulas", "oferta_id", "ofertas_curso", 3, 0, 0, 0.0),
        ("aulas", "professor_id", "professores", 3, 1, 1, 1 / 3),
        ("presencas_aulas", "aula_id", "aulas", 5, 1, 1, 0.2),
        ("presencas_aulas", "aluno_id", "estudantes", 5, 0, 0, 0.0),
    ],
    "offering_scorecard": [
        ("o1", 2021, "Física", "Ana Lima", 3, 1, 2, 1, 2, 4, 0.5),
        ("o2", 2022, "Matemática", "Rui Sá", 1, 0, 1, 0, 1, 0, None),
        ("o3", 2022, "Artes", None, 0, 0, 0, 0, 0, 0, None),
    ],
    "admission_rate_by_load": [("≤8", 1, 3, 0.333)],
    "admission_rate_by_channel": [("Google", 2, 1, 0.5), ("Não informado", 2, 0, 0.0)],
    "enrolment_subject_mismatches": [("m2", "o1", "Química", "Física")],
    "shared_national_ids": [("00000000191", 2, "a", "b")],
    "unmarked_duplicate_admissions": [("a", "UFC", "Direito", 2021, 2, "p1", "p2")],
    "unreadable_numbers": [("matriculas", "nota_diagnostico", "dez", 2)],
    "top_validation_failures": [
        ("ofertas_curso", "materia", "domain", "Artes", None, 1, 1),
        ("aulas", "ano", "range", None, 23.0, 1, 1),
    ],
    "table_shapes": [
        (name, layer, *counts[offset::2])
        for name, counts in EXPECTED_SHAPES.items()
        for offset, layer in enumerate(["raw", "cleaned"])
    ],
    "first_year_features": [
        ("a", 2021, 40.0, 1, 0.0, 1.0, 1, 2, 60.0, None, "Não informado", "Google", 1),
        ("b", None, 90.0, 1, 0.0, 0.5, 2, 2, None, None, "Não informado", "Google", 0),
        (
            "c",
            None,
            50.0,
            1,
            0.0,
            None,
            None,
            1,
            80.0,
            None,
            "Não informado",
            "Não informado",
            0,
        ),
        ("z", None, None, None, None, None, None, 1, None, None, None, None, 0),
    ],
}


@pytest.fixture(scope="module")
def school(spark):
    def parse_records(text):
        lines = text.strip().splitlines()
        header, *values = (
            [cell.strip() or None for cell in line.split("|")] for line in lines
        )
        return [dict(zip(header, row, strict=True)) for row in values]

    return make_raw_school(
        spark, {table: parse_records(text) for table, text in SCHOOL.items()}
    )


@pytest.fixture(scope="module")
def reports(request, spark, school):
    return run_selected_reports(request, spark, school)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(reports, name):
    assert_same_rows(reports[name].result().rows, EXPECTED[name])


def test_score_progress_excludes_students_below_min_scores(spark, school):
    progress_df = REPORTS["score_progress_by_outcome"](spark, school, min_scores=2)
    assert_same_rows(progress_df, [(True, 1, 30.5), (False, 1, -10.0)])


def test_validation_summary_flags_only_violated_rules(spark, school):
    assert_same_rows(
        REPORTS["validation_summary"](spark, school)
        .filter("NOT passed")
        .drop("passed"),
        [("ofertas_curso", "materia", "domain", 1, 1), ("aulas", "ano", "range", 1, 1)],
    )
