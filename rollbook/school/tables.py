"""Schema definitions for the nine tables that a school exports and their manifest.

Table and column names match the exports, which are in Portuguese.
"""

from rollbook.operators.contracts import Range
from rollbook.operators.standardize import (
    ACRONYM,
    DATE,
    EMAIL,
    INTEGER,
    NAME,
    NUMBER,
    TEXT,
    TIMESTAMP,
    bounded_number,
    category,
    id_number,
    label_list,
    place,
)
from rollbook.school import vocabularies as words
from rollbook.school.schema import Field, Table, foreign_key, key, label
from rollbook.school.vocabularies import NOT_PROVIDED

FIRST_YEAR = 2021
LAST_YEAR = 2025
SCHOOL_YEARS = Range(FIRST_YEAR, LAST_YEAR)
SCORE_RANGE = Range(0, 100)
SCORE = bounded_number(SCORE_RANGE.low, SCORE_RANGE.high)

TYPED_TEACHER_NAME = Field("professor_nome_informado", NAME, redundant=True)
_YEAR = Field("ano", INTEGER, SCHOOL_YEARS)

TEACHERS = Table(
    "professores",
    (
        key("professor_id"),
        Field("nome_professor", NAME),
        Field("email_professor", EMAIL),
        label("materia_principal", words.SUBJECT),
        Field("materias_ensina", label_list(words.SUBJECT)),
        Field("data_contratacao", DATE),
        label("status_professor", words.TEACHER_STATUS),
        label("unidade_base", words.UNIT),
        Field("carga_horaria_semanal", INTEGER, Range(0, 80)),
        Field("observacoes", TEXT),
    ),
)

STUDENTS = Table(
    "estudantes",
    (
        key("aluno_id"),
        Field("nome_aluno", NAME),
        Field("cpf_ficticio", id_number(11)),
        Field("email_aluno", EMAIL),
        Field("telefone", TEXT),
        Field("data_nascimento", DATE),
        Field("cidade", place(words.CITY)),
        label("escola_origem", words.SCHOOL_TYPE, NOT_PROVIDED),
        Field("data_cadastro", DATE),
        label("canal_captacao", words.CHANNEL, NOT_PROVIDED),
    ),
)

OFFERINGS = Table(
    "ofertas_curso",
    (
        key("oferta_id"),
        foreign_key(TEACHERS),
        TYPED_TEACHER_NAME,
        _YEAR,
        Field("turma", TEXT),
        Field("turno", TEXT),
        label("unidade", words.UNIT),
        label("materia", words.SUBJECT),
        label("modalidade", words.MODALITY),
        Field("carga_horaria_total", INTEGER),
        Field("preco_lista", INTEGER, Range(0)),
        Field("data_inicio", DATE),
        Field("data_fim", DATE),
    ),
)

ENROLMENTS = Table(
    "matriculas",
    (
        key("matricula_id"),
        foreign_key(STUDENTS),
        foreign_key(OFFERINGS),
        _YEAR,
        label("materia_declarada", words.SUBJECT),
        Field("data_matricula", DATE),
        Field("bolsa_percentual", NUMBER, Range(0, 100)),
        label("status_matricula", words.ENROLMENT_STATUS, NOT_PROVIDED),
        Field("nota_diagnostico", SCORE, SCORE_RANGE),
        Field("origem_captacao", category(words.CHANNEL, NOT_PROVIDED)),
    ),
)

ADMISSIONS = Table(
    "aprovacoes",
    (
        key("aprovacao_id"),
        foreign_key(STUDENTS),
        Field("ano_vestibular", INTEGER, SCHOOL_YEARS),
        Field("universidade", ACRONYM),
        Field("curso_aprovado", TEXT),
        label("modalidade_vaga", words.SEAT_TYPE, NOT_PROVIDED),
        label("chamada", words.ROUTE),
        label("bolsa_aprovacao", words.YES_NO, NOT_PROVIDED),
        Field("data_resultado", DATE),
        Field("nota_final_vestibular", NUMBER, Range(0, 1000)),
        Field("campus", place(words.CITY)),
    ),
    delivered_as="aprovacoes_vestibular",
    duplicate_marker=("chamada", "Cadastro duplicado?"),
)

MOCK_EXAMS = Table(
    "simulados",
    (
        key("simulado_id"),
        foreign_key(TEACHERS),
        TYPED_TEACHER_NAME,
        _YEAR,
        Field("data_simulado", DATE),
        label("materia", words.SUBJECT),
        label("dificuldade", words.DIFFICULTY, NOT_PROVIDED),
        Field("tipo_simulado", TEXT),
        Field("tema", TEXT),
        Field("total_questoes", INTEGER, Range(1, 300)),
        Field("tempo_limite_min", INTEGER, Range(1, 600)),
    ),
)

RESULTS = Table(
    "resultados_sim",
    (
        key("resultado_id"),
        foreign_key(MOCK_EXAMS),
        foreign_key(STUDENTS),
        _YEAR,
        label("status_realizacao", words.EXAM_STATUS, NOT_PROVIDED),
        Field("nota", SCORE, SCORE_RANGE),
        Field("acertos", INTEGER, Range(0)),
        Field("tempo_finalizacao_min", NUMBER),
        Field("inicio_simulado", TIMESTAMP),
        label("dispositivo", words.DEVICE, NOT_PROVIDED),
        Field("tentativas", INTEGER),
        label("unidade_aplicacao", words.UNIT, NOT_PROVIDED),
    ),
    delivered_as="resultados_simulados",
)

CLASSES = Table(
    "aulas",
    (
        key("aula_id"),
        foreign_key(OFFERINGS),
        foreign_key(TEACHERS),
        _YEAR,
        Field("data_aula", DATE),
        label("materia", words.SUBJECT),
        Field("turma", TEXT),
        Field("tema_aula", TEXT),
        Field("duracao_min", NUMBER),
        label("modalidade_aula", words.MODALITY, NOT_PROVIDED),
    ),
)

ATTENDANCE = Table(
    "presencas_aulas",
    (
        key("presenca_id"),
        foreign_key(CLASSES),
        foreign_key(STUDENTS),
        label("status_presenca", words.ATTENDANCE_STATUS, NOT_PROVIDED),
        Field("atraso_min", NUMBER, Range(0)),
        Field("justificativa", TEXT),
    ),
)

MANIFEST = Table(
    "resumo",
    (key("lote_id"), Field("tabela", TEXT), Field("linhas_declaradas", INTEGER)),
)

TABLES = (
    TEACHERS,
    STUDENTS,
    OFFERINGS,
    ENROLMENTS,
    ADMISSIONS,
    MOCK_EXAMS,
    RESULTS,
    CLASSES,
    ATTENDANCE,
)
