"""Compare student metrics by admission outcome.

Each metric is aggregated per student before the comparison, so students are weighted equally
regardless of how many records they have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.measures import round_half_even, fraction_where
from rollbook.operators.frames import union_with_label
from rollbook.operators.quantiles import box_summary
from rollbook.plans.attendance import attendance_rate
from rollbook.school.dataset import Source, open_school
from rollbook.school.students import is_cancelled, aggregate_by_outcome, with_outcome
from rollbook.school.tables import ENROLMENTS, RESULTS


def factors_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean mock exam score, diagnostic score and enrolment count by outcome."""
    school = open_school(spark, source)
    enrolment_stats = (
        school.cleaned(ENROLMENTS, "aluno_id", "nota_diagnostico")
        .groupBy("aluno_id")
        .agg(
            F.avg("nota_diagnostico").alias("diagnostic"),
            F.count("*").alias("enrolments"),
        )
    )
    mock_scores = (
        school.cleaned(RESULTS, "aluno_id", "nota")
        .groupBy("aluno_id")
        .agg(F.avg("nota").alias("mock_score"))
    )
    means = {
        f"mean_{factor}": round_half_even(F.avg(factor), 2)
        for factor in ("mock_score", "diagnostic", "enrolments")
    }
    return aggregate_by_outcome(
        enrolment_stats.join(mock_scores, "aluno_id", "left"), school, **means
    )


def cancellation_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean percentage of enrolments cancelled per student, by outcome."""
    school = open_school(spark, source)
    students = (
        school.cleaned(ENROLMENTS, "aluno_id", "status_matricula")
        .groupBy("aluno_id")
        .agg(fraction_where(is_cancelled()).alias("cancelled"))
    )
    return aggregate_by_outcome(
        students,
        school,
        mean_cancelled_pct=round_half_even(F.avg("cancelled") * 100, 1),
    )


def scholarship_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean scholarship percentage by outcome, treating blanks as unknown, not zero."""
    school = open_school(spark, source)
    students = (
        school.cleaned(ENROLMENTS, "aluno_id", "bolsa_percentual")
        .groupBy("aluno_id")
        .agg(F.avg("bolsa_percentual").alias("scholarship"))
    )
    return aggregate_by_outcome(
        students,
        school,
        students_with_value=F.count("scholarship"),
        mean_scholarship=round_half_even(F.avg("scholarship"), 1),
    )


def outcome_box_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return box plot statistics for attendance percentage and enrolment count by outcome."""
    school = open_school(spark, source)
    attendance = attendance_rate(spark, school).select(
        "aluno_id", (F.col("attendance_rate") * 100).alias("figure")
    )
    enrolments = (
        school.cleaned(ENROLMENTS, "aluno_id")
        .groupBy("aluno_id")
        .agg(F.count("*").alias("figure"))
    )
    metrics = union_with_label(
        "measure", {"attendance_pct": attendance, "enrolments": enrolments}
    )
    box_stats = box_summary(
        with_outcome(metrics, school), ["measure", "admitted"], "figure"
    )
    return box_stats.withColumnRenamed("values", "students")
