"""The student feature table, with reports for inspecting each preprocessing step."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.measures import count_or_null, one_if
from rollbook.operators.auc import roc_auc
from rollbook.operators.frames import literal_frame, aggregate_per_column, union_by_name
from rollbook.runtime import materialize
from rollbook.school.dataset import SchoolData, Source, open_school
from rollbook.school.students import is_attended, finished, with_outcome
from rollbook.school.tables import ADMISSIONS, ATTENDANCE, ENROLMENTS, RESULTS, STUDENTS
from rollbook.school.vocabularies import NOT_PROVIDED
from rollbook.scoring.categories import OneHot
from rollbook.scoring.labels import (
    FOLDS,
    SEED,
    balanced_weight,
    label_counts,
    assign_stratified_folds,
)
from rollbook.scoring.preparation import FeatureSpec, MedianImputer, FeatureScaler
from rollbook.scoring.training import TrainingSets

# Feature table columns, using the names familiar to the school's analysts.
FEATURES = FeatureSpec(
    id="aluno_id",
    label="aprovado",
    numeric=(
        "nota_sim_media",
        "n_simulados",
        "taxa_finalizacao",
        "taxa_presenca",
        "n_presencas",
        "n_matriculas",
        "nota_diag_media",
        "bolsa_media",
    ),
    categorical=("escola_origem", "canal_captacao"),
    missing_category=NOT_PROVIDED,
)

# Round to this precision so means that differ only by floating-point summation order are tied.
_TIE_DECIMALS = 9


def student_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build eight numeric features, two categorical ones and an admission label per active student.

    An active student has an enrolment, an attendance record or a result. If a source has no rows
    for a student, its features are null, including counts. Features cover the full history, even
    after admission, so scores built on them are descriptive rather than predictive.

    The three sources are unioned and then aggregated, in a single shuffle by student.
    """
    school = open_school(spark, source)
    school.require(RESULTS, ATTENDANCE, ENROLMENTS, STUDENTS, ADMISSIONS)
    results = school.cleaned(RESULTS, "aluno_id", "nota", "status_realizacao")
    attendance = school.cleaned(ATTENDANCE, "aluno_id", "status_presenca")
    enrolments = school.cleaned(
        ENROLMENTS, "aluno_id", "nota_diagnostico", "bolsa_percentual"
    )
    activity = union_by_name(
        [
            results.select("aluno_id", "nota", one_if(finished()).alias("finished")),
            attendance.select("aluno_id", one_if(is_attended()).alias("attended")),
            enrolments.withColumn("enrolled", F.lit(1)),
        ]
    )
    numeric_features = activity.groupBy("aluno_id").agg(
        F.avg("nota").alias("nota_sim_media"),
        count_or_null("finished").alias("n_simulados"),
        F.avg("finished").alias("taxa_finalizacao"),
        F.avg("attended").alias("taxa_presenca"),
        count_or_null("attended").alias("n_presencas"),
        count_or_null("enrolled").alias("n_matriculas"),
        F.avg("nota_diagnostico").alias("nota_diag_media"),
        F.avg("bolsa_percentual").alias("bolsa_media"),
    )
    categorical_features = school.cleaned(STUDENTS, "aluno_id", *FEATURES.categorical)
    return _add_label(
        numeric_features.join(categorical_features, "aluno_id", "left"), school
    )


def active_students(spark: SparkSession, source: Source) -> DataFrame:
    """Return students with an enrolment, an attendance record or a result, and their 0/1 label."""
    school = open_school(spark, source).require(
        ENROLMENTS, ATTENDANCE, RESULTS, ADMISSIONS
    )
    student_ids = union_by_name(
        school.cleaned(table, "aluno_id") for table in (ENROLMENTS, ATTENDANCE, RESULTS)
    )
    return _add_label(student_ids.distinct(), school)


def feature_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feature's non-null count alongside the class distribution."""
    label = F.col(FEATURES.label)
    coverage = aggregate_per_column(
        student_features(spark, source),
        [*FEATURES.numeric, *FEATURES.categorical],
        F.count,
        "non_null",
        students=F.count("*"),
        positives=F.count_if(label == 1),
        negatives=F.count_if(label == 0),
    )
    feature = F.col("column_name").alias("feature")
    return coverage.select(feature, "non_null", "students", "positives", "negatives")


def feature_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature against the admission label."""
    students = materialize(student_features(spark, source).drop(*FEATURES.categorical))
    scores = students.unpivot(
        FEATURES.label, list(FEATURES.numeric), "feature", "score"
    )
    # Placeholder rows with null scores keep every feature in the result when the input is empty.
    placeholders = literal_frame(
        spark, [(name,) for name in FEATURES.numeric], "feature string"
    )
    scores = union_by_name(
        [scores.withColumn("score", F.round("score", _TIE_DECIMALS)), placeholders]
    )
    return roc_auc(scores, ["feature"], "score", FEATURES.label)


def impute_median(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's median-imputed numeric features and missing-value indicators."""
    students, imputer = _prepare_numeric_features(spark, source)
    return _unpivot_terms(imputer.apply(students), imputer.terms, "term_value")


def standardize_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return imputed features and missing-value indicators as the z-scores used by the models."""
    students, imputer = _prepare_numeric_features(spark, source)
    [scaler] = FeatureScaler.fit_each(TrainingSets.whole(students), [imputer])
    return _unpivot_terms(
        scaler.apply(imputer.apply(students)), imputer.terms, "z_value"
    )


def one_hot_features(spark: SparkSession, source: Source) -> DataFrame:
    """One-hot encode each student's school type and recruitment channel."""
    students = materialize(
        student_features(spark, source).select(FEATURES.id, *FEATURES.categorical)
    )
    training_sets = TrainingSets.whole(students)
    [encoder] = OneHot.fit_each(
        training_sets, FEATURES.categorical, FEATURES.missing_category
    )
    return encoder.as_rows(students, FEATURES.id)


def balanced_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each student a sample weight so both admission classes have equal total weight."""
    students = materialize(active_students(spark, source))
    class_counts = label_counts(students, FEATURES.label)
    return students.withColumn("weight", balanced_weight(FEATURES.label, class_counts))


def stratified_folds(
    spark: SparkSession, source: Source, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign each student to a cross-validation fold, stratified by the admission label."""
    return assign_stratified_folds(
        active_students(spark, source), FEATURES.id, FEATURES.label, folds, seed
    )


def _add_label(students: DataFrame, school: SchoolData) -> DataFrame:
    label = F.col("admitted").cast("int")
    return (
        with_outcome(students, school)
        .withColumn(FEATURES.label, label)
        .drop("admitted")
    )


def _prepare_numeric_features(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, MedianImputer]:
    students = materialize(
        student_features(spark, source).select(FEATURES.id, *FEATURES.numeric)
    )
    [imputer] = MedianImputer.fit_each(TrainingSets.whole(students), FEATURES.numeric)
    return students, imputer


def _unpivot_terms(
    students: DataFrame, terms: Collection[str], value_column: str
) -> DataFrame:
    if terms:
        return students.unpivot(FEATURES.id, list(terms), "term", value_column)
    schema = f"{FEATURES.id} string, term string, {value_column} double"
    return literal_frame(students.sparkSession, [], schema)
