"""Compare summary metrics between a provider's sample and the full delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.frames import literal_frame
from rollbook.plans.admissions import compute_yearly_admission_rates
from rollbook.plans.attendance import attendance_correlation
from rollbook.plans.exams import compute_subject_mean_scores
from rollbook.plans.ingestion import (
    validate_delivery,
    curate_landed,
    ingest_raw_dataset,
)
from rollbook.plans.propensity import ModelEvaluation
from rollbook.plans.quality import student_overlap
from rollbook.runtime import parallel_map
from rollbook.school.dataset import SchoolData
from rollbook.school.tables import TABLES
from rollbook.sources import files
from rollbook.sources.parquet import write_table

_SCHEMA = (
    "source_kind string, cleaned_rows bigint, invalid_rows bigint, linked_students bigint, "
    "min_rate_pct double, max_rate_pct double, attendance_r double, subjects bigint, "
    "min_subject_score double, max_subject_score double, logistic_auc double"
)


def compare_deliveries(
    spark: SparkSession,
    first_delivery: files.Path,
    second_delivery: files.Path,
    output_folder: files.Path,
) -> DataFrame:
    """Ingest, clean and analyse a full and a sample delivery separately; return a row for each.

    Each delivery's kind is inferred from its file names. Its tables and report are written under
    ``full`` or ``sample`` in the output folder, and the two summary rows to ``comparison``.
    """
    deliveries = {
        validate_delivery(spark, path)[0]: path
        for path in (first_delivery, second_delivery)
    }
    if len(deliveries) < 2:
        raise ValueError(
            "one of the deliveries must be the full one, and the other a sample"
        )

    def process_delivery(kind: str) -> tuple:
        landing_path, cleaned_path = (
            files.join(output_folder, kind, layer) for layer in ("landed", "cleaned")
        )
        files.require_distinct_folders(spark, deliveries[kind], cleaned_path)
        ingest_raw_dataset(spark, deliveries[kind], landing_path)
        table_stats = curate_landed(spark, landing_path, cleaned_path)
        return kind, *_collect_summary_metrics(
            SchoolData(spark, cleaned_path).require(*TABLES), table_stats
        )

    comparison = literal_frame(
        spark, parallel_map(spark, process_delivery, sorted(deliveries)), _SCHEMA
    )
    return write_table(comparison, output_folder, "comparison")


def _collect_summary_metrics(school: SchoolData, table_stats: DataFrame) -> list:
    spark = school.spark
    linked_students = student_overlap(spark, school).filter(
        "enrolled AND has_attendance AND admitted"
    )
    subject_scores = compute_subject_mean_scores(school).filter(F.isnotnull("materia"))
    metric_dfs = [
        table_stats.agg(F.sum("row_count"), F.sum("invalid_rows")),
        linked_students.agg(F.zeroifnull(F.sum("students"))),
        compute_yearly_admission_rates(school).agg(
            F.min("rate_pct"), F.max("rate_pct")
        ),
        attendance_correlation(spark, school).select("r"),
        subject_scores.agg(F.count("*"), F.min("mean_score"), F.max("mean_score")),
        ModelEvaluation(spark, school).auc(["logistic"]).agg(F.max("mean_auc")),
    ]
    rows = parallel_map(spark, lambda df: df.first(), metric_dfs)
    return [metric for row in rows for metric in row]
