"""Consistency checks for records that are individually valid but conflict with other records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.frames import literal_frame
from rollbook.operators.standardize import ID, standardize
from rollbook.school.cleaning import clean, read_cells
from rollbook.school.dataset import SchoolData, Source, open_school
from rollbook.school.schema import POSITION, Table
from rollbook.school.tables import (
    ADMISSIONS,
    ENROLMENTS,
    MOCK_EXAMS,
    OFFERINGS,
    RESULTS,
    STUDENTS,
    TABLES,
    TEACHERS,
    TYPED_TEACHER_NAME,
)

# Maps each flag to a result column and the exam column that holds its upper bound.
EXAM_LIMITS = {
    "over_questions": ("acertos", "total_questoes"),
    "over_time": ("tempo_finalizacao_min", "tempo_limite_min"),
}
# Business key: admissions that match on all of these columns are duplicates.
_ADMISSION_EVENT_KEY = ("aluno_id", "universidade", "curso_aprovado", "ano_vestibular")


def results_over_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw results that have more correct answers than questions or exceed the time limit."""
    school = open_school(spark, source)
    id_columns = [POSITION, "resultado_id", "simulado_id"]
    value_columns, limit_columns = zip(*EXAM_LIMITS.values(), strict=True)
    results = read_cells(school.raw(RESULTS), RESULTS, [*id_columns, *value_columns])
    flagged_df = school.with_parent(
        results, RESULTS, MOCK_EXAMS, *limit_columns
    ).select(
        *id_columns,
        *(name for pair in EXAM_LIMITS.values() for name in pair),
        *(exceeds_limit(flag).alias(flag) for flag in EXAM_LIMITS),
    )
    return flagged_df.filter(F.col("over_questions") | F.col("over_time"))


def exceeds_limit(flag: str) -> Column:
    """Check whether a result exceeds one of the ``EXAM_LIMITS``; false if either side is null."""
    value_column, limit_column = EXAM_LIMITS[flag]
    return F.coalesce(F.col(value_column) > F.col(limit_column), F.lit(False))


def teacher_name_differs() -> Column:
    """Check whether the entered and registered names differ; null for an unknown teacher."""
    return F.col(TYPED_TEACHER_NAME.name) != F.col("nome_professor")


def teacher_name_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return offerings and mock exams whose teacher name does not match the teachers table."""
    tables = [table for table in TABLES if TYPED_TEACHER_NAME in table.fields]
    school = open_school(spark, source).require(TEACHERS, *tables)
    return school.per_table(
        tables, lambda table: _find_teacher_name_mismatches(school, table)
    )


def _find_teacher_name_mismatches(school: SchoolData, table: Table) -> DataFrame:
    """Return one table's :func:`teacher_name_mismatches`; empty if the name column is missing."""
    columns = ["record_id", "professor_id", "given_name", "registered_name"]
    raw_df = school.raw(table)
    name_column = TYPED_TEACHER_NAME.name
    if name_column not in raw_df.columns:
        return literal_frame(
            school.spark, [], ", ".join(f"{name} string" for name in columns)
        )
    records = clean(raw_df, table, [table.key, "professor_id", name_column])
    return (
        school.with_parent(records, table, TEACHERS, "nome_professor")
        .filter(teacher_name_differs())
        .select(table.key, "professor_id", name_column, "nome_professor")
        .toDF(*columns)
    )


def enrolment_subject_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrolments whose declared subject differs from their offering's subject."""
    school = open_school(spark, source)
    enrolments = school.cleaned(
        ENROLMENTS, "matricula_id", "oferta_id", "materia_declarada"
    )
    joined_df = school.with_parent(enrolments, ENROLMENTS, OFFERINGS, "materia")
    mismatches = joined_df.filter(F.col("materia_declarada") != F.col("materia"))
    return mismatches.select(*enrolments.columns, "materia")


def admission_duplicate_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row comparing business-key and staff-marked duplicate counts in raw admissions."""
    marker_column, marker = ADMISSIONS.duplicate_marker
    raw_df = open_school(spark, source).raw(ADMISSIONS)
    counts_per_student = (
        standardize(raw_df, dict.fromkeys(_ADMISSION_EVENT_KEY, ID))
        .groupBy(*_ADMISSION_EVENT_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(marker_column) == marker).alias("marked"),
        )
        .groupBy("aluno_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", "marked")),
            F.count("*").alias("keys"),
        )
    )
    return counts_per_student.agg(
        F.sum("rows").alias("raw_rows"),
        F.sum(F.col("rows") - F.col("keys")).alias("surplus_rows"),
        F.sum("marked").alias("marked_rows"),
        F.count_if(F.col("rows") > 1).alias("repeat_students"),
    ).fillna(0)


def unmarked_duplicate_admissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate admissions that staff did not mark and that still inflate the counts."""
    admissions = open_school(spark, source).cleaned(
        ADMISSIONS, "aprovacao_id", *_ADMISSION_EVENT_KEY
    )
    return _find_duplicate_keys(admissions.dropna(), "aprovacao_id", "admissions")


def shared_national_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return national IDs shared by multiple student records, which are likely the same person."""
    students = open_school(spark, source).cleaned(STUDENTS, "aluno_id", "cpf_ficticio")
    return _find_duplicate_keys(students.dropna(), "aluno_id", "students")


def _find_duplicate_keys(df: DataFrame, key: str, count_column: str) -> DataFrame:
    groups = df.groupBy(*df.drop(key).columns).agg(
        F.count("*").alias(count_column),
        F.min(key).alias("first_id"),
        F.max(key).alias("last_id"),
    )
    return groups.filter(F.col(count_column) > 1)
