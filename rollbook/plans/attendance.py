"""Student attendance rates and their relationship to admission outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.measures import round_half_even
from rollbook.operators.correlation import point_biserial
from rollbook.operators.joins import flag_matches
from rollbook.operators.quantiles import median_summary
from rollbook.school.dataset import SchoolData, Source, open_school
from rollbook.school.students import attendance_rates, with_outcome
from rollbook.school.tables import ADMISSIONS, ATTENDANCE, CLASSES


def attendance_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's attendance record count and the fraction marked present or late."""
    records = open_school(spark, source).cleaned(
        ATTENDANCE, "aluno_id", "status_presenca"
    )
    return attendance_rates(records, "aluno_id")


def attendance_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean and median attendance rate by admission outcome."""
    rates = median_summary(
        _attendance_rates_with_outcome(spark, source), ["admitted"], "attendance_rate"
    )
    return rates.select(
        "admitted",
        F.col("values").alias("students"),
        round_half_even(F.col("mean"), 3).alias("mean_rate"),
        round_half_even(F.col("median"), 3).alias("median_rate"),
        round_half_even(F.col("mean") * 100, 1).alias("mean_pct"),
    )


def attendance_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the correlation between admission and attendance rate, with its two-sided p-value."""
    correlation = point_biserial(
        _attendance_rates_with_outcome(spark, source), "admitted", "attendance_rate"
    )
    return correlation.withColumnRenamed("rows", "students")


def yearly_attendance_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate attendance by school year and whether the student was admitted that year."""
    school = open_school(spark, source)
    records = _attendance_with_class(school, "ano").filter(F.isnotnull("ano"))
    admissions = school.cleaned(ADMISSIONS, "aluno_id", "ano_vestibular").toDF(
        "aluno_id", "ano"
    )
    student_years = flag_matches(
        attendance_rates(records, "aluno_id", "ano"),
        admissions,
        ["aluno_id", "ano"],
        "admitted_that_year",
    )
    return student_years.groupBy("ano", "admitted_that_year").agg(
        F.count("*").alias("students"),
        F.sum("records").alias("records"),
        F.avg("attendance_rate").alias("mean_rate"),
    )


def attendance_drop_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months when a student's attendance rate fell from the previous calendar month."""
    records = _attendance_with_class(open_school(spark, source), "data_aula")
    month = F.trunc("data_aula", "month").alias("month_start")
    monthly_rates = attendance_rates(
        records.filter(F.isnotnull("data_aula")), "aluno_id", month
    )
    # Records are pre-aggregated, so each window partition has only one row per month.
    student_window = Window.partitionBy("aluno_id").orderBy("month_start")
    lagged_rates = monthly_rates.select(
        "aluno_id",
        "month_start",
        "records",
        "attendance_rate",
        F.lag("records").over(student_window).alias("previous_records"),
        F.lag("attendance_rate").over(student_window).alias("previous_rate"),
        F.lag("month_start").over(student_window).alias("previous_month"),
    )
    is_consecutive_month = F.add_months("previous_month", 1) == F.col("month_start")
    rate_decreased = F.col("attendance_rate") < F.col("previous_rate")
    return lagged_rates.filter(is_consecutive_month & rate_decreased).drop(
        "previous_month"
    )


def _attendance_rates_with_outcome(spark: SparkSession, source: Source) -> DataFrame:
    school = open_school(spark, source)
    return with_outcome(attendance_rate(spark, school), school)


def _attendance_with_class(school: SchoolData, class_column: str) -> DataFrame:
    records = school.cleaned(
        ATTENDANCE, "presenca_id", "aula_id", "aluno_id", "status_presenca"
    )
    return school.with_parent(records, ATTENDANCE, CLASSES, class_column)
