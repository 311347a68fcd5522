"""Mock-exam performance by subject and per student over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.measures import round_half_even
from rollbook.operators.ordering import first_and_last
from rollbook.operators.quantiles import QUARTILES
from rollbook.school.dataset import SchoolData, Source, open_school
from rollbook.school.students import aggregate_by_outcome, finished, with_outcome
from rollbook.school.tables import MOCK_EXAMS, RESULTS

# The relative rank error of an approximate quartile is at most 1 / accuracy.
_QUARTILE_ACCURACY = 1000


def score_by_subject(spark: SparkSession, source: Source) -> DataFrame:
    """Rank subjects by mean mock-exam score. Exams with a null subject form one group.

    Also registers both cleaned tables as views under their table names, for ad hoc SQL queries.
    """
    return compute_subject_mean_scores(
        open_school(spark, source).register_views(RESULTS, MOCK_EXAMS)
    )


def compute_subject_mean_scores(school: SchoolData) -> DataFrame:
    """Compute :func:`score_by_subject` without registering views in the session."""
    # Pre-aggregate results so the join input has one row per exam, regardless of exam size.
    exam_totals = (
        school.cleaned(RESULTS, "simulado_id", "nota")
        .groupBy("simulado_id")
        .agg(F.sum("nota").alias("points"), F.count("nota").alias("scores"))
        .filter(F.col("scores") > 0)
    )
    return (
        exam_totals.join(
            school.cleaned(MOCK_EXAMS, "simulado_id", "materia"), "simulado_id"
        )
        .groupBy("materia")
        .agg(
            F.round(F.sum("points") / F.sum("scores"), 1).alias("mean_score"),
            F.sum("scores").alias("scores"),
        )
        .orderBy(F.desc("mean_score"), "materia")
    )


def score_spread_by_subject(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean and sample standard deviation of mock-exam scores per subject."""
    return (
        _results_with_subject(open_school(spark, source), "nota")
        .groupBy("materia")
        .agg(
            F.count("nota").alias("scores"),
            round_half_even(F.avg("nota"), 1).alias("mean_score"),
            round_half_even(F.stddev_samp("nota"), 1).alias("std_score"),
        )
        .filter(F.col("scores") > 0)
        .orderBy(F.desc("mean_score"), "materia")
    )


def approx_score_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate score quartiles per subject and year, using mergeable sketches to avoid a sort."""
    quartiles = F.percentile_approx(
        "nota", list(QUARTILES.values()), _QUARTILE_ACCURACY
    )
    return (
        _results_with_subject(open_school(spark, source), "ano", "nota")
        .groupBy("materia", "ano")
        .agg(
            F.count("nota").alias("scores"),
            F.min("nota").alias("min_score"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("nota").alias("max_score"),
        )
        .filter(F.isnotnull("ano") & (F.col("scores") > 0))
    )


def subject_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-subject sittings, students, completion rate and mean scores by admission outcome."""
    school = open_school(spark, source)
    student_totals = (
        _results_with_subject(school, "aluno_id", "status_realizacao", "nota")
        .groupBy("materia", "aluno_id")
        .agg(
            F.count("*").alias("sittings"),
            F.count_if(finished()).alias("finished"),
            F.sum("nota").alias("points"),
            F.count("nota").alias("scores"),
        )
    )
    outcome_conditions = {
        "mean_score_admitted": F.col("admitted"),
        "mean_score_others": ~F.col("admitted"),
    }
    mean_scores = [
        F.try_divide(
            F.sum(F.when(condition, F.col("points"))),
            F.sum(F.when(condition, F.col("scores"))),
        ).alias(name)
        for name, condition in outcome_conditions.items()
    ]
    return (
        with_outcome(student_totals, school)
        .groupBy("materia")
        .agg(
            F.sum("sittings").alias("sittings"),
            F.count("*").alias("students"),
            (F.sum("finished") / F.sum("sittings")).alias("completion_rate"),
            *mean_scores,
        )
    )


def first_last_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's first and last score by start time, and the change between them.

    Null start times sort last, and ties are broken by result ID.
    """
    sort_columns = ["inicio_simulado", "resultado_id"]
    results = open_school(spark, source).cleaned(
        RESULTS, "aluno_id", "nota", *sort_columns
    )
    first_last_df = first_and_last(results, ["aluno_id"], "nota", sort_columns)
    return first_last_df.select(
        "aluno_id",
        F.col("values").alias("scores"),
        F.col("first").alias("first_score"),
        F.col("last").alias("last_score"),
        (F.col("last") - F.col("first")).alias("progress"),
    )


def score_progress_by_outcome(
    spark: SparkSession, source: Source, min_scores: int = 5
) -> DataFrame:
    """Return mean score change by admission outcome for students with ``min_scores`` or more."""
    school = open_school(spark, source)
    eligible_students = first_last_scores(spark, school).filter(
        F.col("scores") >= min_scores
    )
    return aggregate_by_outcome(
        eligible_students, school, mean_progress=round_half_even(F.avg("progress"), 2)
    )


def _results_with_subject(school: SchoolData, *columns: str) -> DataFrame:
    results = school.cleaned(RESULTS, "resultado_id", "simulado_id", *columns)
    return school.with_parent(results, RESULTS, MOCK_EXAMS, "materia").filter(
        F.isnotnull("materia")
    )
