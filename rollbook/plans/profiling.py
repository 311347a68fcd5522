"""Data profiling reports for the tables before and after cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import date_layout, date_outcome
from rollbook.functions.text import has_content
from rollbook.operators.frames import literal_frame, union_by_name, union_with_label
from rollbook.operators.ordering import top_per_group
from rollbook.operators.profiling import (
    blank_counts,
    distinct_estimates,
    null_counts,
    value_counts,
)
from rollbook.operators.quantiles import numeric_summary
from rollbook.operators.standardize import DATE, MATCH_KEY, NUMBER, parse_column
from rollbook.school.cleaning import cleaned_columns, deduplicate_records
from rollbook.school.dataset import SchoolData, Source, open_school
from rollbook.school.schema import POSITION, Field, Table
from rollbook.school.tables import ENROLMENTS, RESULTS, TABLES

_COLUMN_KEY = ["table_name", "column_name"]
_LABEL_KINDS = ("category", "place", "acronym")
_NUMERIC_KINDS = ("number", "bounded_number", "integer", "id_number")
_DATE_KINDS = ("date", "timestamp")


def table_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Count each table's rows and columns before and after cleaning, without parsing values."""
    school = open_school(spark, source)

    def get_shapes(table: Table) -> DataFrame:
        raw = school.raw(table).drop(POSITION)
        layers = {
            "raw": (raw.agg(F.count("*").alias("row_count")), raw.columns),
            "cleaned": (school.cleaned_count(table), cleaned_columns(raw, table)),
        }
        return union_by_name(
            count.select(
                F.lit(layer).alias("layer"), "*", F.lit(len(cols)).alias("column_count")
            )
            for layer, (count, cols) in layers.items()
        )

    return school.per_table(TABLES, get_shapes)


def profile_raw_dataset(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column: raw row and blank counts, then cleaned type, row and null counts."""
    school = open_school(spark, source)

    def profile_raw(table: Table) -> DataFrame:
        return blank_counts(school.raw(table), table.columns).withColumnRenamed(
            "rows", "raw_rows"
        )

    def profile_cleaned(table: Table) -> DataFrame:
        dropped_columns = {
            field.name: F.lit(None) for field in table.fields if field.redundant
        }
        counts = null_counts(
            school.cleaned(table).withColumns(dropped_columns), table.columns
        )
        return counts.withColumnRenamed("rows", "cleaned_rows")

    types = literal_frame(
        spark,
        [
            (t.name, field.name, field.kind.data_type)
            for t in TABLES
            for field in t.cleaned_fields
        ],
        "table_name string, column_name string, cleaned_type string",
    )
    metrics = ("raw_rows", "blank_cells", "cleaned_type", "cleaned_rows", "null_cells")
    return (
        union_by_name(
            [
                school.per_table(TABLES, profile_raw),
                school.per_table(TABLES, profile_cleaned),
                types,
            ]
        )
        .groupBy(*_COLUMN_KEY)
        .agg(*(F.max(name).alias(name) for name in metrics))
        .withColumn(
            "null_cells", F.when(F.isnotnull("cleaned_type"), F.col("null_cells"))
        )
    )


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct values in every raw column, with one scan per table."""
    school = open_school(spark, source)
    estimates = school.per_table(
        TABLES, lambda table: distinct_estimates(school.raw(table), table.columns)
    )
    return estimates.select(
        *_COLUMN_KEY, F.col("rows").alias("row_count"), "distinct_estimate"
    )


def top_blank_columns(
    spark: SparkSession, source: Source, table: Table = ENROLMENTS, count: int = 8
) -> DataFrame:
    """Return the columns of a raw table with the most blank values."""
    blanks = blank_counts(open_school(spark, source).raw(table), table.columns)
    order = [F.desc("blank_cells"), "column_name"]
    # All columns share the table's row count, so grouping by it ranks them as a single group.
    return top_per_group(blanks, ["rows"], order, count, "blank_rank").drop("rows")


def date_format_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values in each raw date column by date format."""
    return (
        _date_value_counts(open_school(spark, source))
        .groupBy(*_COLUMN_KEY, date_layout(F.col("spelling")).alias("layout"))
        .agg(F.sum("row_count").alias("row_count"))
    )


def date_parse_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count dates by parse outcome, such as unparseable, month-first or assumed day-first."""
    date_counts = _date_value_counts(open_school(spark, source))
    parsed_columns = {
        "outcome": date_outcome(F.col("spelling")),
        "date": parse_column(date_counts, "spelling", DATE),
    }
    return (
        date_counts.withColumns(parsed_columns)
        .groupBy(*_COLUMN_KEY, "outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("date").alias("earliest"),
            F.max("date").alias("latest"),
        )
    )


def category_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return every raw categorical value with its frequency and standardized label."""
    school = open_school(spark, source)

    def count_raw_values(table: Table) -> DataFrame:
        return _parsed_value_counts(
            school.raw(table), table.fields_of_kind(*_LABEL_KINDS)
        )

    counts = school.per_table(TABLES, count_raw_values).withColumnRenamed(
        "reading", "label"
    )
    match_key = parse_column(counts, "spelling", MATCH_KEY).alias("match_key")
    return counts.select(
        *_COLUMN_KEY, "spelling", match_key, "label", "row_count"
    ).orderBy(*_COLUMN_KEY, F.desc("row_count"), "spelling")


def cardinality_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return each categorical column's raw and cleaned cardinality, with its cleaned labels."""
    school = open_school(spark, source)
    fields = {table: table.fields_of_kind(*_LABEL_KINDS) for table in TABLES}

    def get_raw_values(table: Table) -> DataFrame:
        return value_counts(school.raw(table), _field_names(fields[table])).drop(
            "row_count"
        )

    def get_labels(table: Table) -> DataFrame:
        counts = _parsed_value_counts(
            deduplicate_records(school.raw(table), table), fields[table]
        )
        return counts.select("column_name", F.col("reading").alias("label"))

    columns = literal_frame(
        spark,
        [
            (table.name, name)
            for table in TABLES
            for name in _field_names(fields[table])
        ],
        "table_name string, column_name string",
    )
    label_list = F.sort_array(F.collect_set("label"))
    return (
        union_by_name(
            [
                columns,
                school.per_table(TABLES, get_raw_values),
                school.per_table(TABLES, get_labels),
            ]
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.count("spelling").alias("raw_spellings"),
            F.size(label_list).cast("bigint").alias("cleaned_labels"),
            label_list.alias("label_list"),
        )
    )


def unreadable_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unparseable values in numeric columns, with their frequencies.

    These values become null and pass validation, so a new format like ``15%`` surfaces here.
    """
    school = open_school(spark, source)

    def find_unparseable(table: Table) -> DataFrame:
        # Out-of-range scores still parse as numbers and are reported separately.
        fields = [field.unbounded() for field in table.fields_of_kind(*_NUMERIC_KINDS)]
        parse_failed = F.isnull("reading") & has_content(F.col("spelling"))
        return (
            _parsed_value_counts(school.raw(table), fields)
            .filter(parse_failed)
            .drop("reading")
        )

    return school.per_table(TABLES, find_unparseable)


def score_summary_before_after(spark: SparkSession, source: Source) -> DataFrame:
    """Compare cleaned mock exam scores with a naive parse (no decimal commas or range checks)."""
    school = open_school(spark, source)
    raw = school.raw(RESULTS)
    naive_score = F.when(
        ~F.col("nota").contains(","), parse_column(raw, "nota", NUMBER)
    )
    layers = {
        "raw": raw.select(naive_score.alias("nota")),
        "cleaned": school.cleaned(RESULTS, "nota"),
    }
    # Add a null score per layer so both summary rows appear even when the input is empty.
    placeholders = literal_frame(spark, [(layer,) for layer in layers], "layer string")
    scores = union_by_name([union_with_label("layer", layers), placeholders])
    return numeric_summary(scores, ["layer"], "nota", threshold=100).withColumnsRenamed(
        {
            "values": "scores",
            "mean": "mean_score",
            "std": "std_score",
            "min": "min_score",
            "q2": "median_score",
            "max": "max_score",
            "above": "above_100",
        }
    )


def _field_names(fields: Sequence[Field]) -> list[str]:
    return [field.name for field in fields]


def _date_value_counts(school: SchoolData) -> DataFrame:
    date_columns = {
        table: _field_names(table.fields_of_kind(*_DATE_KINDS)) for table in TABLES
    }
    tables = [table for table, columns in date_columns.items() if columns]
    return school.per_table(
        tables, lambda table: value_counts(school.raw(table), date_columns[table])
    )


def _parsed_value_counts(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count each field's raw values, adding the parsed value as the string column ``reading``."""
    counts = value_counts(df, _field_names(fields))

    def parse_field_values(field: Field) -> Column:
        parsed_value = parse_column(counts, "spelling", field.kind).cast("string")
        return F.when(F.col("column_name") == field.name, parsed_value)

    return counts.withColumn("reading", F.coalesce(*map(parse_field_values, fields)))
