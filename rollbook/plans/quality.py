"""Data quality reports: contract violations, key integrity and incomplete deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import has_content
from rollbook.operators.contracts import (
    VIOLATION_SCHEMA,
    list_rule_names,
    find_violations,
)
from rollbook.operators.dedup import summarize_duplicate_keys
from rollbook.operators.frames import (
    literal_frame,
    aggregate_per_column,
    union_by_name,
    union_with_label,
)
from rollbook.operators.joins import flag_matches
from rollbook.operators.ordering import top_per_group
from rollbook.operators.standardize import ID
from rollbook.school.dataset import Source, open_school
from rollbook.school.schema import POSITION, Table
from rollbook.school.tables import (
    ADMISSIONS,
    ATTENDANCE,
    ENROLMENTS,
    MANIFEST,
    RESULTS,
    STUDENTS,
    TABLES,
)

_POPULATIONS = {
    "registered": STUDENTS,
    "enrolled": ENROLMENTS,
    "has_attendance": ATTENDANCE,
    "has_results": RESULTS,
    "admitted": ADMISSIONS,
}


def validate_dataset(spark: SparkSession, source: Source) -> DataFrame:
    """Return every distinct value in the cleaned tables that violates the data contract.

    All rules are evaluated and violations do not fail the job. Missing tables are skipped.
    """
    school = open_school(spark, source)
    tables = school.present(TABLES)
    if not tables:
        return literal_frame(spark, [], f"table_name string, {VIOLATION_SCHEMA}")

    def validate_table(table: Table) -> DataFrame:
        return find_violations(
            school.unchecked(table), table.contract, school.cleaned_size(table)
        )

    return school.per_table(tables, validate_table)


def validation_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each contract rule's pass/fail status and its counts of failing values and rows."""
    school = open_school(spark, source)
    rule_keys = ["table_name", "column_name", "rule_name"]
    rules_df = literal_frame(
        spark,
        [
            (t.name, *rule)
            for t in school.present(TABLES)
            for rule in list_rule_names(t.contract)
        ],
        "table_name string, column_name string, rule_name string",
    )
    violations_df = validate_dataset(spark, school).withColumn("failure", F.lit(True))
    return (
        union_by_name([rules_df, violations_df])
        .groupBy(*rule_keys)
        .agg(
            F.count("failure").alias("failing_values"),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("failing_rows"),
            (F.count("failure") == 0).alias("passed"),
        )
    )


def top_validation_failures(
    spark: SparkSession, source: Source, per_table: int = 5
) -> DataFrame:
    """Return each table's top contract violations by affected rows, to prioritize fixes."""
    order_by = [
        F.desc_nulls_first("row_count"),
        "column_name",
        "rule_name",
        "bad_text",
        "bad_number",
    ]
    violations_df = validate_dataset(spark, source)
    return top_per_group(
        violations_df, ["table_name"], order_by, per_table, "failure_rank"
    )


def repeated_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate raw keys. One version means exact duplicates; several mean a conflict."""
    school = open_school(spark, source)

    def find_duplicates(table: Table) -> DataFrame:
        duplicates_df = summarize_duplicate_keys(
            school.raw(table).fillna(""), table.key, POSITION
        )
        return duplicates_df.withColumnRenamed(table.key, "record_id")

    return school.per_table(TABLES, find_duplicates)


def missing_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and blank ids in the raw tables, before cleaning makes them indistinguishable."""
    school = open_school(spark, source)

    def count_missing(id_col: Column) -> Column:
        return F.struct(
            F.count_if(id_col.isNull()).alias("null_ids"),
            F.count_if(~has_content(id_col)).alias("blank_ids"),
        )

    def check_table(table: Table) -> DataFrame:
        id_columns = [field.name for field in table.fields_of_kind(ID.name)]
        return aggregate_per_column(
            school.raw(table), id_columns, count_missing, "gaps", row_count=F.count("*")
        )

    passed = (F.col("gaps.null_ids") == 0).alias("passed")
    checks_df = school.per_table(TABLES, check_table)
    return checks_df.select("table_name", "column_name", "row_count", "gaps.*", passed)


def orphan_rates(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the rows and distinct ids with no match in the parent table."""
    school = open_school(spark, source).require(*TABLES)
    foreign_keys = [(table, field) for table in TABLES for field in table.foreign_keys]

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        columns = [field.name for field in table.foreign_keys]
        return school.cleaned(table, *columns).unpivot([], columns, "column_name", "id")

    # Pre-aggregate to one row per id so that hot keys cannot skew the join.
    child_tables = dict.fromkeys(table for table, _ in foreign_keys)
    id_counts_df = (
        school.per_table(child_tables, unpivot_foreign_keys)
        .groupBy("table_name", "column_name", "id")
        .count()
    )
    parent_ids_df = union_with_label(
        "column_name",
        {
            field.name: school.stored_ids(field.parent, field.name).toDF("id")
            for _, field in foreign_keys
        },
    )
    is_orphan = ~F.col("known")
    orphan_counts_df = (
        flag_matches(id_counts_df, parent_ids_df, ["column_name", "id"], "known")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )
    foreign_keys_df = literal_frame(
        spark,
        [(table.name, field.name, field.parent.name) for table, field in foreign_keys],
        "table_name string, column_name string, parent_table string",
    )
    counts_df = foreign_keys_df.join(
        orphan_counts_df, ["table_name", "column_name"], "left"
    ).fillna(0)
    return counts_df.withColumn(
        "orphan_share", F.try_divide("orphan_rows", "row_count")
    )


def student_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count students by the tables they appear in, to assess coverage for cross-table analyses."""
    school = open_school(spark, source).require(*_POPULATIONS.values())
    memberships_df = union_by_name(
        school.cleaned(table, "aluno_id").withColumn("tables", F.lit(1 << bit))
        for bit, table in enumerate(_POPULATIONS.values())
    )
    flags = [
        (F.getbit("tables", F.lit(bit)) == 1).alias(name)
        for bit, name in enumerate(_POPULATIONS)
    ]
    students_df = memberships_df.groupBy("aluno_id").agg(
        F.bit_or("tables").alias("tables")
    )
    return students_df.groupBy(*flags).agg(F.count("*").alias("students"))


def reconcile_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare raw row counts with the sender's manifest to detect a truncated delivery."""
    school = open_school(spark, source).require(*TABLES, MANIFEST)
    actual_df = school.per_table(
        TABLES, lambda table: school.raw(table).agg(F.count("*").alias("actual_rows"))
    )
    # Sum as decimals because mistyped counts can overflow a 64-bit integer.
    declared_df = (
        school.cleaned(MANIFEST, "tabela", "linhas_declaradas")
        .groupBy(F.lower("tabela").alias("table_name"))
        .agg(
            F.sum(F.col("linhas_declaradas").cast("decimal(20, 0)")).alias(
                "declared_rows"
            )
        )
    )
    status = (
        F.when(F.isnull("declared_rows"), "undeclared")
        .when(F.col("actual_rows") < F.col("declared_rows"), "truncated")
        .otherwise("complete")
    )
    return actual_df.join(declared_df, "table_name", "left").withColumns(
        {"declared_rows": F.col("declared_rows").try_cast("bigint"), "status": status}
    )
