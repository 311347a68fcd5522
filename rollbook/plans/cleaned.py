"""The nine cleaned tables: typed, normalized and deduplicated by key (first row in the file kept).

Schemas are declared in :mod:`rollbook.school.tables`. Unparseable values become null and unknown
labels are kept as entered, so cleaning never fails and never hides a new category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.school import tables
from rollbook.school.dataset import Source, open_school


def clean_teachers(spark: SparkSession, source: Source) -> DataFrame:
    """Return teachers with normalized names, emails and subject lists."""
    return open_school(spark, source).cleaned_whole(tables.TEACHERS)


def clean_students(spark: SparkSession, source: Source) -> DataFrame:
    """Return students with normalized names, national IDs, contact details and cities."""
    return open_school(spark, source).cleaned_whole(tables.STUDENTS)


def clean_offerings(spark: SparkSession, source: Source) -> DataFrame:
    """Return course offerings without the denormalized teacher name."""
    return open_school(spark, source).cleaned_whole(tables.OFFERINGS)


def clean_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrolments with out-of-range diagnostic scores set to null."""
    return open_school(spark, source).cleaned_whole(tables.ENROLMENTS)


def clean_admissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return university admissions, excluding rows that staff marked as duplicates."""
    return open_school(spark, source).cleaned_whole(tables.ADMISSIONS)


def clean_mock_exams(spark: SparkSession, source: Source) -> DataFrame:
    """Return mock exams without the denormalized teacher name."""
    return open_school(spark, source).cleaned_whole(tables.MOCK_EXAMS)


def clean_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return mock-exam results with start times parsed and out-of-range scores set to null."""
    return open_school(spark, source).cleaned_whole(tables.RESULTS)


def clean_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned class sessions."""
    return open_school(spark, source).cleaned_whole(tables.CLASSES)


def clean_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned attendance records (the largest table)."""
    return open_school(spark, source).cleaned_whole(tables.ATTENDANCE)
