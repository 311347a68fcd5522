"""University admission reports by year, university, seat type and admission route."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.measures import distinct_estimate, percentage, round_half_even
from rollbook.operators.quantiles import box_summary, median_summary
from rollbook.school import vocabularies as words
from rollbook.school.dataset import SchoolData, Source, open_school
from rollbook.school.students import school_years_enrolled, with_outcome
from rollbook.school.tables import ADMISSIONS, ENROLMENTS, STUDENTS

ADMISSION_DIMENSIONS = ("universidade", "modalidade_vaga", "chamada")


def admission_rate_by_year(
    spark: SparkSession, source: Source, years: Collection[int] = ()
) -> DataFrame:
    """Return enrolled and admitted counts, admission rate and mean final score per admission year.

    Admitted students need not be enrolled that year, so the rate can exceed 100%; for a cohort
    rate see :func:`cohort_admission_matrix`. If ``years`` is empty, all years are included.
    Both cleaned tables remain registered as views under their names for follow-up SQL queries.
    """
    return compute_yearly_admission_rates(
        open_school(spark, source).register_views(ENROLMENTS, ADMISSIONS), years
    )


def compute_yearly_admission_rates(
    school: SchoolData, years: Collection[int] = ()
) -> DataFrame:
    """The rows of :func:`admission_rate_by_year`, leaving the session's views alone."""
    rates_df = _yearly_counts(school, F.count_distinct, "left").withColumns(
        {name: F.round(name, 1) for name in ("rate_pct", "mean_final_score")}
    )
    filtered_df = rates_df.filter(F.col("ano").isin(*years)) if years else rates_df
    return filtered_df.orderBy(F.asc_nulls_last("ano"))


def admission_rate_all_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return admission metrics for every non-null year, including years with only enrolments."""
    rates_df = _yearly_counts(open_school(spark, source), F.count_distinct, "full")
    rounded_cols = {
        name: round_half_even(F.col(name), 1)
        for name in ("rate_pct", "mean_final_score")
    }
    return rates_df.filter(F.isnotnull("ano")).withColumns(rounded_cols).orderBy("ano")


def approx_admission_rate_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate yearly admission rates with cardinality sketches to avoid shuffling student IDs."""
    rates_df = _yearly_counts(open_school(spark, source), distinct_estimate, "left")
    return rates_df.filter(F.isnotnull("ano")).select(
        "ano",
        F.col("enrolled_students").alias("enrolled_estimate"),
        F.col("admitted_students").alias("admitted_estimate"),
        "rate_pct",
    )


def admissions_by_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Count admissions per university, per seat type and per admission route."""
    admissions_df = open_school(spark, source).cleaned(
        ADMISSIONS, *ADMISSION_DIMENSIONS
    )
    return (
        admissions_df.unpivot([], list(ADMISSION_DIMENSIONS), "dimension", "label")
        .filter(F.isnotnull("label"))
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("admissions"))
    )


def quota_vs_open(spark: SparkSession, source: Source) -> DataFrame:
    """Count quota admissions and open-competition admissions."""
    seat_type = F.col("modalidade_vaga")
    admissions_df = open_school(spark, source).cleaned(ADMISSIONS, "modalidade_vaga")
    return admissions_df.agg(
        F.count_if(seat_type.isin(*words.QUOTA_SEATS)).alias("quota_admissions"),
        F.count_if(seat_type == words.OPEN_SEAT).alias("open_admissions"),
    )


def median_score_by_seat(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact median final entrance exam score per seat type."""
    medians_df = median_summary(
        _final_scores(spark, source), ["modalidade_vaga"], "score"
    )
    return medians_df.select(
        "modalidade_vaga",
        F.col("values").alias("scores"),
        round_half_even(F.col("median"), 1).alias("median_score"),
    )


def final_score_box_by_seat(spark: SparkSession, source: Source) -> DataFrame:
    """Return box plot statistics of the final entrance exam score for each known seat type."""
    is_known_seat_type = F.col("modalidade_vaga").isin(*words.SEAT_TYPE.labels)
    box_stats_df = box_summary(
        _final_scores(spark, source).filter(is_known_seat_type),
        ["modalidade_vaga"],
        "score",
    )
    return box_stats_df.withColumnRenamed("values", "scores")


def admission_rate_by_school_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the admission rate of enrolled students by previous school type."""
    return _admission_rate_by_attribute(open_school(spark, source), "escola_origem")


def admission_rate_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the admission rate of enrolled students by acquisition channel."""
    return _admission_rate_by_attribute(open_school(spark, source), "canal_captacao")


def cohort_admission_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count students by entry year and first admission year from entry onward (null if none)."""
    school = open_school(spark, source)
    entry_years_df = school_years_enrolled(school).select(
        "aluno_id", F.array_min("years").alias("entry_year")
    )
    admission_years_df = school.cleaned(
        ADMISSIONS, "aluno_id", "ano_vestibular"
    ).distinct()
    year = F.col("ano_vestibular")
    counts_df = (
        entry_years_df.join(admission_years_df, "aluno_id", "left")
        .groupBy("aluno_id", "entry_year")
        .agg(F.min(F.when(year >= F.col("entry_year"), year)).alias("admission_year"))
        .groupBy("entry_year", "admission_year")
        .agg(F.count("*").alias("students"))
    )
    cohort_size = F.sum("students").over(Window.partitionBy("entry_year"))
    return counts_df.withColumns(
        {
            "cohort_students": cohort_size,
            "cohort_share": F.col("students") / cohort_size,
        }
    )


def _yearly_counts(
    school: SchoolData, count_students: Callable[[str], Column], how: str
) -> DataFrame:
    """Aggregate enrolments and admissions to one row per year before joining them."""
    enrolled_df = (
        school.cleaned(ENROLMENTS, "aluno_id", "ano")
        .groupBy("ano")
        .agg(count_students("aluno_id").alias("enrolled_students"))
    )
    admitted_df = (
        school.cleaned(
            ADMISSIONS, "aluno_id", "ano_vestibular", "nota_final_vestibular"
        )
        .groupBy(F.col("ano_vestibular").alias("ano"))
        .agg(
            count_students("aluno_id").alias("admitted_students"),
            F.avg("nota_final_vestibular").alias("mean_final_score"),
        )
    )
    return admitted_df.join(enrolled_df, "ano", how).select(
        "ano",
        "enrolled_students",
        "admitted_students",
        percentage("admitted_students", "enrolled_students").alias("rate_pct"),
        "mean_final_score",
    )


def _final_scores(spark: SparkSession, source: Source) -> DataFrame:
    school = open_school(spark, source)
    scores_df = school.cleaned(ADMISSIONS, "modalidade_vaga", "nota_final_vestibular")
    return scores_df.withColumnRenamed("nota_final_vestibular", "score")


def _admission_rate_by_attribute(school: SchoolData, attribute_col: str) -> DataFrame:
    """Compute the admission rate of enrolled students by a student attribute.

    Students missing from the students table are grouped under ``NOT_PROVIDED``.
    """
    enrolled_df = school.cleaned(ENROLMENTS, "aluno_id").distinct()
    students_df = enrolled_df.join(
        school.cleaned(STUDENTS, "aluno_id", attribute_col), "aluno_id", "left"
    )
    return (
        with_outcome(students_df.fillna({attribute_col: words.NOT_PROVIDED}), school)
        .groupBy(attribute_col)
        .agg(
            F.count("*").alias("students"),
            F.count_if("admitted").alias("admitted_students"),
        )
        .withColumn("admission_rate", F.col("admitted_students") / F.col("students"))
    )
