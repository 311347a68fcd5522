"""Tests that each data contract rule detects an injected violation."""

import re

import pytest

from rollbook.operators.contracts import (
    ColumnContract,
    Domain,
    NotNull,
    Range,
    failed_columns,
    is_invalid,
    find_violations,
)
from rollbook.operators.frames import literal_frame
from rollbook.plans.cleaned import clean_classes
from rollbook.plans.quality import validate_dataset, validation_summary
from rollbook.school.dataset import UncleanedTableError
from rollbook.school.schema import POSITION
from rollbook.school.tables import CLASSES
from tests.support import assert_same_rows, physical_plan, make_raw_table, rows

SCHEMA = "id string, score double, level string, extra string"
CONTRACT = [
    ColumnContract("id", "string", (NotNull(),), unique=True),
    ColumnContract("score", "double", (Range(0, 100),)),
    ColumnContract("level", "string", (Domain(("low", "high")),)),
]
VALID_ROWS = [("a", 0.0, "low", "?"), ("", 100.0, None, None), ("b", None, "high", "")]
INVALID_ROWS = [
    ("a", 100.5, "Low", ""),
    (None, 100.5, "low", ""),
    (None, -1.0, None, ""),
]


def test_accepts_boundary_values_nulls_blank_ids_and_extra_columns(spark):
    assert (
        rows(find_violations(literal_frame(spark, VALID_ROWS, SCHEMA), CONTRACT)) == []
    )


def test_counts_violations_per_rule_and_value(spark):
    assert_same_rows(
        find_violations(
            literal_frame(spark, VALID_ROWS + INVALID_ROWS, SCHEMA), CONTRACT
        ),
        [
            ("id", "unique", "a", None, 2),
            ("id", "not_null", None, None, 2),
            ("score", "range", None, 100.5, 2),
            ("score", "range", None, -1.0, 1),
            ("level", "domain", "Low", None, 1),
        ],
    )


def test_reports_missing_columns_and_type_mismatches_without_raising(spark):
    df = literal_frame(spark, [("not a number",)], "score string")
    assert_same_rows(
        find_violations(df, CONTRACT),
        [
            ("id", "present", None, None, None),
            ("score", "type", "string", None, None),
            ("level", "present", None, None, None),
        ],
    )


def test_row_level_validation_lists_failed_columns(spark):
    df = literal_frame(spark, VALID_ROWS + INVALID_ROWS, SCHEMA)
    actual = rows(df.select(is_invalid(df, CONTRACT), failed_columns(df, CONTRACT)))
    expected_failures = [["level", "score"], ["id", "score"], ["id", "score"]]
    assert actual == [(False, [])] * 3 + [
        (True, columns) for columns in expected_failures
    ]


def test_validation_skips_missing_tables(spark):
    source = {
        "aulas": make_raw_table(spark, CLASSES, [{"aula_id": "c", "ano": "2204"}])
    }
    assert rows(validate_dataset(spark, source)) == [
        ("aulas", "ano", "range", None, 2204.0, 1)
    ]
    assert rows(validate_dataset(spark, {})) == []


def test_raw_table_without_position_column_is_validated_but_rejected_by_reports(spark):
    source = {
        "aulas": make_raw_table(spark, CLASSES, [{"aula_id": "c"}]).drop(POSITION)
    }
    with pytest.raises(
        UncleanedTableError, match="ano, data_aula, duracao_min as text"
    ):
        clean_classes(spark, source)
    mistyped_df = (
        validate_dataset(spark, source)
        .filter("rule_name = 'type'")
        .select("column_name")
    )
    assert_same_rows(mistyped_df, [("ano",), ("data_aula",), ("duracao_min",)])


def test_every_unique_column_is_checked(spark):
    contract = [ColumnContract(name, "string", unique=True) for name in ("id", "level")]
    assert_same_rows(
        find_violations(
            literal_frame(spark, VALID_ROWS + INVALID_ROWS, SCHEMA), contract
        ),
        [("id", "unique", "a", None, 2), ("level", "unique", "low", None, 2)],
    )


@pytest.mark.parametrize(("size", "tasks"), [(1_000_000, 4), (10_000_000, 39)])
def test_large_table_shuffle_scales_with_size_and_skips_partial_aggregation(
    spark, size, tasks
):
    df = spark.range(size).selectExpr(
        "string(id) AS id", "1D AS score", "'low' AS level"
    )
    plan = physical_plan(find_violations(df, CONTRACT, size))
    _, before_shuffle = re.split(
        rf"Exchange hashpartitioning\(_key#\d+, {tasks}\)", plan
    )
    assert "Aggregate" not in before_shuffle


@pytest.mark.parametrize("size", [None, 1_000_000])
@pytest.mark.parametrize("unique", [True, False])
def test_detects_null_and_duplicate_keys_regardless_of_partitioning(
    spark, size, unique
):
    contract = [ColumnContract("id", "bigint", (NotNull(),), unique), CONTRACT[1]]
    records = [(1, 101.0), (1, 101.0), (1, None), (None, 101.0), (None, None), (2, 5.0)]
    df = literal_frame(spark, records, "id bigint, score double")
    expected = [("id", "not_null", None, None, 2), ("score", "range", None, 101.0, 3)]
    expected_duplicates = [("id", "unique", None, 1.0, 3)] if unique else []
    assert_same_rows(
        find_violations(df, contract, size), expected + expected_duplicates
    )
    assert rows(find_violations(df.limit(0), contract, size)) == []


def test_detects_duplicate_keys_and_missing_column_in_cleaned_table(spark):
    cleaned_df = clean_classes(
        spark, {"aulas": make_raw_table(spark, CLASSES, [{"aula_id": "c"}])}
    )
    summary_df = validation_summary(
        spark, {"aulas": cleaned_df.union(cleaned_df).drop("turma")}
    )
    assert_same_rows(
        summary_df.filter("NOT passed"),
        [
            ("aulas", "aula_id", "unique", 1, 2, False),
            ("aulas", "turma", "present", 1, 0, False),
        ],
    )
