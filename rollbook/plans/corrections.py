"""Audit reports on the data that cleaning drops, sets to null or flags as inconsistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.dedup import is_marked
from rollbook.operators.standardize import ID, NUMBER, parse_column, standardize
from rollbook.plans.consistency import EXAM_LIMITS, exceeds_limit, teacher_name_differs
from rollbook.school.dataset import SchoolData, Source, open_school
from rollbook.school.schema import POSITION, Table
from rollbook.school.tables import (
    ENROLMENTS,
    MOCK_EXAMS,
    RESULTS,
    SCORE_RANGE,
    TABLES,
    TEACHERS,
    TYPED_TEACHER_NAME,
)

ROW_REMOVING_RULES = ("marked_duplicate", "repeated_key")

_SCORE_COLUMNS = {ENROLMENTS: "nota_diagnostico", RESULTS: "nota"}
_NAME_RULE = "teacher_name_differs"


def correction_counts(school: SchoolData) -> DataFrame:
    """Return the corrected or flagged ``row_count`` per table and cleaning rule, including zeros.

    Out-of-range scores and exceeded limits are counted on all raw rows; teacher name mismatches
    are counted after deduplication. All rules for a table are evaluated in a single pass.
    """
    return school.per_table(
        TABLES, lambda table: _count_table_corrections(school, table)
    )


def out_of_range_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw out-of-range scores that cleaning sets to null, for correction upstream."""
    school = open_school(spark, source)
    return school.per_table(
        _SCORE_COLUMNS, lambda table: _find_out_of_range_scores(school, table)
    )


def _count_table_corrections(school: SchoolData, table: Table) -> DataFrame:
    """Return one row per applicable rule. Dropped unmarked rows count as duplicate keys."""
    flagged_df = _flag_raw_rows(school, table)
    flag_columns = flagged_df.drop(table.key, POSITION).columns
    count_exprs = {name: F.count_if(name) for name in flag_columns}
    if school.needs_cleaning(table) or _NAME_RULE in flag_columns:
        if _NAME_RULE in flag_columns:
            count_exprs[_NAME_RULE] = F.min_by(_NAME_RULE, POSITION).cast("long")
        counts_per_key = flagged_df.groupBy(table.key).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        totals = counts_per_key.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in flag_columns),
            F.count_if(F.col("unmarked") > 0).alias("kept"),
        )
    else:
        if flag_columns == ["unmarked"]:
            totals = school.raw_count(table).toDF("unmarked")
        else:
            totals = flagged_df.agg(
                *(expr.alias(name) for name, expr in count_exprs.items())
            )
        # Use the existing cleaned table's row count to avoid a shuffle by key.
        totals = totals.withColumn("kept", school.cleaned_count(table).scalar())
    rule_counts = totals.withColumn("repeated_key", F.expr("unmarked - kept")).drop(
        "unmarked", "kept"
    )
    return rule_counts.unpivot([], rule_counts.columns, "rule_name", "row_count")


def _flag_raw_rows(school: SchoolData, table: Table) -> DataFrame:
    """Return each raw row's key, position, ``unmarked`` flag and one flag per rule."""
    raw_df = school.raw(table)
    flags = {"unmarked": F.lit(True)}
    if table.duplicate_marker:
        raw_df = raw_df.withColumn(
            "_marked", is_marked(raw_df, *table.duplicate_marker)
        )
        flags = {"unmarked": ~F.col("_marked"), "marked_duplicate": F.col("_marked")}
    value_columns, limit_columns = zip(*EXAM_LIMITS.values(), strict=True)
    checked_columns = {
        *value_columns,
        *_SCORE_COLUMNS.values(),
        TYPED_TEACHER_NAME.name,
    }
    fields_to_parse = (
        field
        for field in table.fields
        if field.kind is ID or field.name in checked_columns
    )
    df = standardize(
        raw_df,
        {
            f.name: f.unbounded().kind
            for f in fields_to_parse
            if f.name in raw_df.columns
        },
    )

    if table in _SCORE_COLUMNS:
        flags["score_out_of_range"] = SCORE_RANGE.broken_by(
            F.col(_SCORE_COLUMNS[table])
        )
    if table is RESULTS:
        df = school.with_parent(df, table, MOCK_EXAMS, *limit_columns, how="left")
        flags["correct_over_questions"] = exceeds_limit("over_questions")
        flags["time_over_limit"] = exceeds_limit("over_time")
    if TYPED_TEACHER_NAME in table.fields:
        flags[_NAME_RULE] = F.lit(False)
        if TYPED_TEACHER_NAME.name in raw_df.columns:
            df = school.with_parent(df, table, TEACHERS, "nome_professor", how="left")
            flags[_NAME_RULE] = teacher_name_differs()
    return df.select(
        table.key, POSITION, *(flag.alias(name) for name, flag in flags.items())
    )


def _find_out_of_range_scores(school: SchoolData, table: Table) -> DataFrame:
    raw_df = school.raw(table)
    score_column = _SCORE_COLUMNS[table]
    scores = raw_df.select(
        POSITION,
        parse_column(raw_df, table.key, ID).alias("record_id"),
        parse_column(raw_df, "aluno_id", ID).alias("aluno_id"),
        F.col(score_column).alias("raw_text"),
        parse_column(raw_df, score_column, NUMBER).alias("score"),
    )
    return scores.filter(SCORE_RANGE.broken_by(F.col("score")))
