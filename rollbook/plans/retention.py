"""Retention reports: tenure, cancellations, re-enrolment and admission rates by tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.measures import (
    Bands,
    percentage,
    round_half_even,
    fraction_where,
)
from rollbook.school.dataset import Source, open_school
from rollbook.school.students import is_cancelled, school_years_enrolled, with_outcome
from rollbook.school.tables import ADMISSIONS, ENROLMENTS, LAST_YEAR, STUDENTS

# Course load bands, in enrolments per student.
LOAD_BANDS = Bands((0, 8, 10, 12, 99), ("≤8", "9–10", "11–12", "13+"))


def student_tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Return each enrolled student's tenure (distinct years), enrolment count and outcome."""
    school = open_school(spark, source)
    students_df = (
        school.cleaned(ENROLMENTS, "aluno_id", "ano")
        .groupBy("aluno_id")
        .agg(
            F.count_distinct("ano").alias("tenure_years"),
            F.count("*").alias("enrolments"),
        )
    )
    return with_outcome(students_df, school)


def admission_rate_by_tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the student count, admission rate and mean enrolments by years of tenure."""
    student_count = F.count("*")
    admitted_count = F.count_if("admitted")
    return (
        student_tenure(spark, source)
        .groupBy("tenure_years")
        .agg(
            student_count.alias("students"),
            admitted_count.alias("admitted_students"),
            round_half_even(percentage(admitted_count, student_count), 1).alias(
                "rate_pct"
            ),
            round_half_even(F.avg("enrolments"), 1).alias("mean_enrolments"),
        )
        .orderBy("tenure_years")
    )


def repeat_attempt_excess(
    spark: SparkSession, source: Source, max_tenure: int = 3
) -> DataFrame:
    """Compare admission rates by tenure with the rates expected from repeated attempts alone.

    With ``p`` the admission rate of one-year students, ``k`` independent attempts succeed with
    probability ``1 − (1 − p)^k``. Only the excess over that suggests longer tenure helps.
    """
    tenure = F.col("tenure_years")
    rate = F.col("rate")
    rates_df = (
        student_tenure(spark, source)
        .filter(tenure.between(1, max_tenure))
        .groupBy(tenure)
        .agg(
            F.count("*").alias("students"),
            fraction_where(F.col("admitted")).alias("rate"),
        )
    )
    # Collect the rows (at most max_tenure) into an array to add p to each without a second pass.
    with_baseline_df = rates_df.agg(
        F.collect_list(F.struct(*rates_df.columns)).alias("rates"),
        F.max(F.when(tenure == 1, rate)).alias("p"),
    ).select(F.inline("rates"), "p")
    p = F.col("p")
    observed = round_half_even(rate * 100, 1)
    expected = round_half_even(
        F.when(tenure == 1, p).otherwise(1 - (1 - p) ** tenure) * 100, 1
    )
    return with_baseline_df.select(
        tenure,
        "students",
        observed.alias("observed_pct"),
        expected.alias("expected_pct"),
        round_half_even(observed - expected, 1).alias("excess_points"),
    ).orderBy(tenure)


def one_year_load_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean enrolments by outcome, using only one-year students to control for tenure."""
    return (
        _one_year_students(spark, source)
        .groupBy("admitted")
        .agg(
            F.count("*").alias("students"),
            round_half_even(F.avg("enrolments"), 2).alias("mean_enrolments"),
        )
    )


def admission_rate_by_load(
    spark: SparkSession, source: Source, bands: Bands = LOAD_BANDS
) -> DataFrame:
    """Return the admission rate of one-year students by course load band."""
    course_load = F.col("enrolments")
    return (
        _one_year_students(spark, source)
        .groupBy(
            bands.label(course_load).alias("band"),
            bands.order(course_load).alias("band_order"),
        )
        .agg(
            F.count("*").alias("students"),
            round_half_even(fraction_where(F.col("admitted")), 3).alias(
                "admission_rate"
            ),
        )
        .filter(F.isnotnull("band_order"))
    )


def enrolment_status_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of enrolments in each status, most common first."""
    counts_df = (
        open_school(spark, source)
        .cleaned(ENROLMENTS, "status_matricula")
        .groupBy("status_matricula")
        .agg(F.count("*").alias("enrolments"))
    )
    total = counts_df.agg(F.sum("enrolments")).scalar()
    shares_df = counts_df.withColumn(
        "share", round_half_even(F.col("enrolments") / total, 3)
    )
    return shares_df.orderBy(F.desc("enrolments"), "status_matricula")


def cancellation_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of enrolments cancelled in each school year."""
    return (
        open_school(spark, source)
        .cleaned(ENROLMENTS, "ano", "status_matricula")
        .filter(F.isnotnull("ano"))
        .groupBy("ano")
        .agg(
            F.count("*").alias("enrolments"),
            F.count_if(is_cancelled()).alias("cancelled"),
        )
        .withColumn(
            "cancelled_pct", round_half_even(percentage("cancelled", "enrolments"), 1)
        )
        .orderBy("ano")
    )


def reenrolment_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the next-year re-enrolment rate by year and by admission status as of that year."""
    school = open_school(spark, source)
    first_admissions_df = (
        school.cleaned(ADMISSIONS, "aluno_id", "ano_vestibular")
        .groupBy("aluno_id")
        .agg(F.min("ano_vestibular").alias("first_admission"))
    )
    year = F.col("ano")
    admitted_by_then = F.coalesce(F.col("first_admission") <= year, F.lit(False))
    return (
        school_years_enrolled(school)
        .join(first_admissions_df, "aluno_id", "left")
        .withColumn("ano", F.explode("years"))
        .filter(year < LAST_YEAR)
        .groupBy(year, admitted_by_then.alias("admitted_by_then"))
        .agg(
            F.count("*").alias("students"),
            F.count_if(F.array_contains("years", year + 1)).alias("returned_students"),
        )
        .withColumn("return_rate", F.col("returned_students") / F.col("students"))
    )


def reenrolment_outreach_list(spark: SparkSession, source: Source) -> DataFrame:
    """List students with no admission and their contact details, for a re-enrolment campaign."""
    school = open_school(spark, source)
    contacts_df = school.cleaned(
        STUDENTS, "aluno_id", "nome_aluno", "email_aluno", "telefone"
    )
    return (
        with_outcome(school_years_enrolled(school), school)
        .filter(~F.col("admitted"))
        .select(
            "aluno_id",
            F.array_max("years").alias("last_year"),
            F.size("years").cast("bigint").alias("years_enrolled"),
        )
        .join(contacts_df, "aluno_id", "left")
    )


def _one_year_students(spark: SparkSession, source: Source) -> DataFrame:
    return student_tenure(spark, source).filter(F.col("tenure_years") == 1)
