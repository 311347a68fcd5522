"""Metrics for the management dashboard."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.measures import round_half_even
from rollbook.operators.frames import union_by_name, union_with_label
from rollbook.plans.admissions import (
    ADMISSION_DIMENSIONS,
    admissions_by_dimension,
    compute_yearly_admission_rates,
)
from rollbook.plans.attendance import attendance_rate
from rollbook.plans.exams import compute_subject_mean_scores
from rollbook.plans.offerings import modality_by_year
from rollbook.plans.retention import admission_rate_by_tenure
from rollbook.school.dataset import Source, open_school
from rollbook.school.students import aggregate_by_outcome
from rollbook.school.tables import ADMISSIONS, ENROLMENTS, STUDENTS, TABLES

# Maximum number of students in a sample delivery.
SAMPLE_STUDENTS = 500

# Columns to read from the tables that multiple panels share.
_SHARED_COLUMNS = {
    ENROLMENTS: ("aluno_id", "ano"),
    ADMISSIONS: (
        "aluno_id",
        "ano_vestibular",
        "nota_final_vestibular",
        *ADMISSION_DIMENSIONS,
    ),
}


def headline_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row: student, admission and enrolment counts, year range and full-dataset flag."""
    school = open_school(spark, source).require(STUDENTS, ADMISSIONS, ENROLMENTS)
    kpi_dfs = [
        school.cleaned_count(STUDENTS).toDF("students"),
        school.cleaned_count(ENROLMENTS).toDF("enrolments"),
        school.cleaned(ADMISSIONS, "ano_vestibular").agg(
            F.count("*").alias("admissions"),
            F.min("ano_vestibular").alias("first_year"),
            F.max("ano_vestibular").alias("last_year"),
        ),
    ]
    kpi_columns = ("students", "admissions", "enrolments", "first_year", "last_year")
    return (
        union_by_name(kpi_dfs)
        .agg(*(F.max(name).alias(name) for name in kpi_columns))
        .withColumn("full_dataset", F.col("students") > SAMPLE_STUDENTS)
    )


def dashboard_datasets(
    spark: SparkSession, source: Source, years: Collection[int] = ()
) -> DataFrame:
    """Return all descriptive panels in long format: ``panel``, ``label``, ``measure``, ``figure``.

    ``years`` filters only the yearly panel; an empty collection selects all years.
    """
    school = open_school(spark, source).require(*TABLES).cleaned_once(_SHARED_COLUMNS)
    attendance = aggregate_by_outcome(
        attendance_rate(spark, school),
        school,
        mean_pct=round_half_even(F.avg("attendance_rate") * 100, 1),
    )
    outcome_label = F.when(F.col("admitted"), "Aprovado").otherwise("Não aprovado")
    tenure = admission_rate_by_tenure(spark, school)
    panels = {
        "kpi": headline_kpis(spark, school)
        .drop("full_dataset")
        .select(F.lit("all"), "*"),
        "year": compute_yearly_admission_rates(school, years),
        "attendance": attendance.withColumn("admitted", outcome_label),
        "subject": compute_subject_mean_scores(school),
        "modality": modality_by_year(spark, school),
        "tenure": tenure.select("tenure_years", "students", "rate_pct"),
    }
    dimensions = admissions_by_dimension(spark, school)
    for name in ("universidade", "modalidade_vaga"):
        panels[name] = dimensions.filter(F.col("dimension") == name).drop("dimension")
    return union_with_label(
        "panel", {name: _unpivot_panel(panel) for name, panel in panels.items()}
    )


def _unpivot_panel(panel: DataFrame) -> DataFrame:
    """Unpivot a panel, using the first column as the label and the rest as measures."""
    label, *measures = panel.columns
    wide_df = panel.select(
        F.col(label).cast("string").alias("label"),
        *(F.col(name).cast("double") for name in measures),
    )
    return wide_df.unpivot("label", measures, "measure", "figure")
