"""Reports on course offerings: pricing, teaching modality and performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.school.dataset import SchoolData, Source, open_school
from rollbook.school.students import attendance_rates, is_cancelled
from rollbook.school.tables import (
    ADMISSIONS,
    ATTENDANCE,
    CLASSES,
    ENROLMENTS,
    OFFERINGS,
    TEACHERS,
)

MODALITY_COLUMNS = {
    "presencial": "Presencial",
    "hibrido": "Híbrido",
    "online": "Online",
}


def price_by_subject(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean list price of offerings per subject, cheapest first."""
    return (
        open_school(spark, source)
        .cleaned(OFFERINGS, "materia", "preco_lista")
        .filter(F.isnotnull("materia"))
        .groupBy("materia")
        .agg(F.count("*").alias("offerings"), F.avg("preco_lista").alias("mean_price"))
        .orderBy(F.asc_nulls_last("mean_price"), "materia")
    )


def modality_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count offerings per year, with one column for each teaching modality."""
    count_exprs = [
        F.count_if(F.col("modalidade") == modality).alias(name)
        for name, modality in MODALITY_COLUMNS.items()
    ]
    offerings = open_school(spark, source).cleaned(OFFERINGS, "ano", "modalidade")
    return offerings.dropna().groupBy("ano").agg(*count_exprs).orderBy("ano")


def offering_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each offering with its teacher and enrolment, admission, class and attendance metrics.

    Each source is aggregated to one row per offering first to avoid join fan-out.
    """
    school = open_school(spark, source)
    school.require(OFFERINGS, TEACHERS, ENROLMENTS, ADMISSIONS, CLASSES, ATTENDANCE)
    offerings = school.cleaned(OFFERINGS, "oferta_id", "professor_id", "ano", "materia")
    enrolment_stats = _enrolment_stats_by_offering(school)
    class_stats = _class_stats_by_offering(school)
    count_columns = [*enrolment_stats.columns[1:], *class_stats.columns[1:]]
    return (
        school.with_parent(offerings, OFFERINGS, TEACHERS, "nome_professor", how="left")
        .join(enrolment_stats, "oferta_id", "left")
        .join(class_stats, "oferta_id", "left")
        .fillna(0, count_columns)
        .withColumn("attendance_rate", F.try_divide("attended", "attendance_records"))
        .drop("professor_id", "attended")
    )


def _enrolment_stats_by_offering(school: SchoolData) -> DataFrame:
    enrolment_counts = (
        school.cleaned(ENROLMENTS, "oferta_id", "aluno_id", "status_matricula")
        .groupBy("oferta_id", "aluno_id")
        .agg(
            F.count("*").alias("enrolments"),
            F.count_if(is_cancelled()).alias("cancelled"),
        )
    )
    admitted = (
        school.cleaned(ADMISSIONS, "aluno_id")
        .distinct()
        .withColumn("admitted", F.lit(True))
    )
    # A shared student ID can appear in every offering, so the join key may be skewed.
    student_ids = school.stored_ids(ENROLMENTS, "aluno_id")
    return (
        lookup_join(
            enrolment_counts,
            admitted,
            "aluno_id",
            ["oferta_id"],
            "left",
            key_source=student_ids,
        )
        .groupBy("oferta_id")
        .agg(
            F.sum("enrolments").alias("enrolments"),
            F.sum("cancelled").alias("cancelled"),
            F.count("*").alias("students"),
            F.count("admitted").alias("admitted_students"),
        )
    )


def _class_stats_by_offering(school: SchoolData) -> DataFrame:
    attendance = school.cleaned(ATTENDANCE, "aula_id", "status_presenca")
    return (
        school.cleaned(CLASSES, "aula_id", "oferta_id")
        .join(attendance_rates(attendance, "aula_id"), "aula_id", "left")
        .groupBy("oferta_id")
        .agg(
            F.count("*").alias("classes"),
            F.sum("records").alias("attendance_records"),
            F.sum("attended").alias("attended"),
        )
    )
