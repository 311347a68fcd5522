"""Shared student predicates and metrics that keep definitions consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import flag_matches
from rollbook.school import vocabularies as words
from rollbook.school.dataset import SchoolData
from rollbook.school.tables import ADMISSIONS, ENROLMENTS, FIRST_YEAR, LAST_YEAR


def is_attended() -> Column:
    """Check whether the student attended. Late arrivals count; excused absences do not."""
    return F.col("status_presenca").isin(*words.ATTENDED_STATUSES)


def finished() -> Column:
    """Check whether the student completed the mock exam."""
    return F.col("status_realizacao") == words.FINISHED_STATUS


def is_cancelled() -> Column:
    """Check whether an enrolment was cancelled. Suspended enrolments do not count."""
    return F.col("status_matricula") == words.CANCELLED_STATUS


def attendance_rates(attendance_df: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute ``records``, ``attended`` and ``attendance_rate`` for each group."""
    counts_df = attendance_df.groupBy(*group_by).agg(
        F.count("*").alias("records"), F.count_if(is_attended()).alias("attended")
    )
    return counts_df.withColumn("attendance_rate", F.col("attended") / F.col("records"))


def school_years_enrolled(school: SchoolData) -> DataFrame:
    """Return each student's set of enrolment ``years``, excluding out-of-range years.

    The set size is bounded by the few valid school years, however many enrolments a student has.
    """
    valid_year = F.when(F.col("ano").between(FIRST_YEAR, LAST_YEAR), F.col("ano"))
    enrolments_df = school.cleaned(ENROLMENTS, "aluno_id", "ano")
    students_df = enrolments_df.groupBy("aluno_id").agg(
        F.collect_set(valid_year).alias("years")
    )
    return students_df.filter(F.size("years") > 0)


def with_outcome(students: DataFrame, school: SchoolData) -> DataFrame:
    """Add an ``admitted`` flag (any admission, in any year) to a student-level DataFrame."""
    return flag_matches(
        students, school.cleaned(ADMISSIONS, "aluno_id"), ["aluno_id"], "admitted"
    )


def aggregate_by_outcome(
    students: DataFrame, school: SchoolData, **measures: Column
) -> DataFrame:
    """Aggregate by ``admitted``. Expects one row per student, so students are weighted equally."""
    return (
        with_outcome(students, school)
        .groupBy("admitted")
        .agg(
            F.count("*").alias("students"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
