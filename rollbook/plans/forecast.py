"""Admission forecasting: point-in-time features and a walk-forward backtest by year."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.measures import one_if
from rollbook.operators.auc import roc_auc
from rollbook.operators.frames import literal_frame, union_by_name
from rollbook.plans.features import FEATURES
from rollbook.runtime import parallel_map, materialize
from rollbook.school.dataset import SchoolData, Source, open_school
from rollbook.school.students import is_attended, finished
from rollbook.school.tables import (
    ADMISSIONS,
    ATTENDANCE,
    CLASSES,
    ENROLMENTS,
    FIRST_YEAR,
    LAST_YEAR,
    RESULTS,
    STUDENTS,
)
from rollbook.scoring.logistic import LogisticModel
from rollbook.scoring.preparation import Preparation
from rollbook.scoring.training import TrainingSets
from rollbook.sources import files
from rollbook.sources.parquet import write_table

_TABLES = (STUDENTS, ENROLMENTS, ADMISSIONS, RESULTS, CLASSES, ATTENDANCE)
# Each numeric feature is the mean or the count of one column of a student's activity.
_MEAN_FEATURES = {
    "nota_sim_media": "nota",
    "taxa_finalizacao": "finished",
    "taxa_presenca": "attended",
    "nota_diag_media": "nota_diagnostico",
    "bolsa_media": "bolsa_percentual",
}
_COUNT_FEATURES = {
    "n_simulados": "finished",
    "n_presencas": "attended",
    "n_matriculas": "enrolled",
}


def first_year_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build model features from each student's activity through their first admission year.

    All years are included for students who were never admitted. Rows with a null year are
    ignored, and admitted students with no known admission year are excluded.
    """
    school = open_school(spark, source).require(*_TABLES)
    within_cutoff = ~F.col("admitted") | (F.col("ano") <= F.col("first_admission_year"))
    students = (
        _aggregate_by_student_year(school)
        .filter(within_cutoff)
        .groupBy("aluno_id", "first_admission_year", "admitted")
        .agg(*_numeric_feature_columns(F.sum))
    )
    label = F.col("admitted").cast("int")
    return (
        _add_categorical_features(students, school)
        .withColumn(FEATURES.label, label)
        .drop("admitted")
    )


def forecast_backtest(
    spark: SparkSession, source: Source, output_folder: files.Path | None = None
) -> DataFrame:
    """Backtest each year's first-admission predictions, training only on prior years.

    A case is a student enrolled in a year and not admitted before it, with their features as of
    that year. Every scored case is written to ``backtest_cases`` with its label and ``score``.
    """
    school = open_school(spark, source).require(*_TABLES)
    output_path = school.output_folder(output_folder, "backtest")
    cases = materialize(_build_backtest_cases(school))
    label = FEATURES.label
    years = range(FIRST_YEAR + 1, LAST_YEAR + 1)
    training_sets = TrainingSets(cases, [F.col("ano") < year for year in years])
    preprocessors = dict(
        zip(years, Preparation.fit_each(training_sets, FEATURES), strict=True)
    )

    def score_year(year: int) -> DataFrame:
        model = LogisticModel.fit(preprocessors[year])
        training_count = F.lit(sum(preprocessors[year].label_counts.values())).cast(
            "long"
        )
        scores = model.score(
            cases.filter(F.col("ano") == year), "ano", FEATURES.id, label
        )
        return scores.withColumn("training_cases", training_count)

    test_years = [
        year for year in years if all(preprocessors[year].label_counts.values())
    ]
    schema = f"ano long, {FEATURES.id} string, {label} int, score double, training_cases long"
    scored = union_by_name(
        [literal_frame(spark, [], schema), *parallel_map(spark, score_year, test_years)]
    )
    scored = write_table(scored, output_path, "backtest_cases")
    summary = scored.groupBy("ano", "training_cases").agg(
        F.count("*").alias("cases"),
        F.sum(label).alias("positives"),
        F.avg(F.when(F.col(label) == 1, F.col("score"))).alias("mean_score_admitted"),
        F.avg(F.when(F.col(label) == 0, F.col("score"))).alias("mean_score_others"),
    )
    auc_by_year = roc_auc(scored, ["ano"], "score", label).select("ano", "auc")
    return summary.join(auc_by_year, "ano").orderBy("ano")


def _build_backtest_cases(school: SchoolData) -> DataFrame:
    cumulative_window = Window.partitionBy("aluno_id").orderBy("ano")
    year = F.col("ano")
    first_admission_year = F.col("first_admission_year")
    is_case = (
        (F.col("count_enrolled") > 0)
        & year.between(FIRST_YEAR, LAST_YEAR)
        & (first_admission_year.isNull() | (first_admission_year >= year))
    )
    student_years = _aggregate_by_student_year(school).select(
        "aluno_id",
        "ano",
        *_numeric_feature_columns(lambda name: F.sum(name).over(cumulative_window)),
        first_admission_year.eqNullSafe(year).cast("int").alias(FEATURES.label),
        is_case.alias("is_case"),
    )
    return _add_categorical_features(
        student_years.filter("is_case").drop("is_case"), school
    )


def _aggregate_by_student_year(school: SchoolData) -> DataFrame:
    """Return activity sums and counts per student and year, with the first admission year.

    The three sources are unioned and aggregated in one shuffle, leaving a few rows per student.
    """
    results = school.cleaned(RESULTS, "aluno_id", "ano", "nota", "status_realizacao")
    records = school.cleaned(
        ATTENDANCE, "presenca_id", "aula_id", "aluno_id", "status_presenca"
    )
    attendance = school.with_parent(records, ATTENDANCE, CLASSES, "ano")
    enrolments = school.cleaned(
        ENROLMENTS, "aluno_id", "ano", "nota_diagnostico", "bolsa_percentual"
    )
    activity = union_by_name(
        [
            results.select(
                "aluno_id", "ano", "nota", one_if(finished()).alias("finished")
            ),
            attendance.select(
                "aluno_id", "ano", one_if(is_attended()).alias("attended")
            ),
            enrolments.withColumn("enrolled", F.lit(1)),
        ]
    )
    yearly_totals = activity.groupBy("aluno_id", "ano").agg(
        *(F.sum(name).alias(f"sum_{name}") for name in _MEAN_FEATURES.values()),
        *(
            F.count(name).alias(f"count_{name}")
            for name in (*_MEAN_FEATURES.values(), "enrolled")
        ),
    )
    admissions = (
        school.cleaned(ADMISSIONS, "aluno_id", "ano_vestibular")
        .groupBy("aluno_id")
        .agg(
            F.min("ano_vestibular").alias("first_admission_year"),
            F.lit(True).alias("admitted"),
        )
    )
    student_years = yearly_totals.filter(F.isnotnull("ano")).join(
        admissions, "aluno_id", "left"
    )
    return student_years.withColumn("admitted", F.isnotnull("admitted"))


def _numeric_feature_columns(total: Callable[[str], Column]) -> list[Column]:
    """Build the numeric feature columns, using ``total`` to sum over the included years."""
    exprs = {
        feature: F.try_divide(total(f"sum_{name}"), total(f"count_{name}"))
        for feature, name in _MEAN_FEATURES.items()
    }
    exprs |= {
        feature: F.nullifzero(total(f"count_{name}"))
        for feature, name in _COUNT_FEATURES.items()
    }
    return [exprs[feature].alias(feature) for feature in FEATURES.numeric]


def _add_categorical_features(students: DataFrame, school: SchoolData) -> DataFrame:
    categorical_features = school.cleaned(STUDENTS, "aluno_id", *FEATURES.categorical)
    return students.join(categorical_features, "aluno_id", "left")
