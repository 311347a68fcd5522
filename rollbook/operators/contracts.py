"""Data contracts: expected schemas, value constraints and violation reporting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rollbook.operators.frames import column, literal_frame, union_by_name

VIOLATION_SCHEMA = "column_name string, rule_name string, bad_text string, bad_number double, row_count bigint"

_KEYS_PER_TASK = 2**18


@dataclass(frozen=True)
class NotNull:
    """Require a non-null value. Empty strings pass."""

    name: ClassVar[str] = "not_null"

    def broken_by(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class Range:
    """Require a value within the inclusive bounds. Nulls pass."""

    low: float
    high: float | None = None
    name: ClassVar[str] = "range"

    def broken_by(self, value: Column) -> Column:
        return (
            value < self.low
            if self.high is None
            else (value < self.low) | (value > self.high)
        )


@dataclass(frozen=True)
class Domain:
    """Require an exact match with one of the allowed labels. Nulls pass."""

    labels: tuple[str, ...]
    name: ClassVar[str] = "domain"

    def broken_by(self, value: Column) -> Column:
        return ~value.isin(*self.labels)


Rule = NotNull | Range | Domain


@dataclass(frozen=True)
class ColumnContract:
    """A required column, with its expected data type and validation rules."""

    name: str
    data_type: str
    rules: tuple[Rule, ...] = ()
    unique: bool = False


Contract = Sequence[ColumnContract]


class _Check(NamedTuple):
    column_name: str
    rule_name: str
    broken: Column


def find_violations(
    df: DataFrame, contract: Contract, size: int | None = None
) -> DataFrame:
    """Return each distinct contract violation with the number of affected rows.

    Besides the value rules, ``rule_name`` is ``unique`` for a duplicate key, ``present`` for a
    missing column and ``type`` for a type mismatch. The last two have no ``row_count``, and
    the column's values are not validated. Columns outside the contract are ignored.

    For a stored, deduplicated table, pass its row count as ``size``. Key uniqueness is then
    checked in fixed-size partitions, regardless of the size of the table and its files.
    """
    keys = [spec.name for spec in _get_conforming_columns(df, contract) if spec.unique]
    checks = _build_value_checks(df, contract)
    violation_dfs = (
        [_count_value_violations(df, keys, checks, size)] if keys or checks else []
    )
    if (mismatches := find_schema_mismatches(df, contract)) or not violation_dfs:
        rows = [(*mismatch, None, None) for mismatch in mismatches]
        violation_dfs.append(literal_frame(df.sparkSession, rows, VIOLATION_SCHEMA))
    return union_by_name(violation_dfs)


def list_rule_names(contract: Contract) -> list[tuple[str, str]]:
    """Return the column name and rule name of every check run by :func:`find_violations`."""
    checks = []
    for spec in contract:
        names = ["present", "type", *(rule.name for rule in spec.rules)]
        checks += [
            (spec.name, name) for name in ([*names, "unique"] if spec.unique else names)
        ]
    return checks


def find_schema_mismatches(
    df: DataFrame, contract: Contract
) -> list[tuple[str, str, str | None]]:
    """Return the column name, rule name and actual type of each missing or mistyped column."""
    actual_types = dict(df.dtypes)
    return [
        (
            spec.name,
            "type" if spec.name in actual_types else "present",
            actual_types.get(spec.name),
        )
        for spec in contract
        if actual_types.get(spec.name) != spec.data_type
    ]


def is_invalid(df: DataFrame, contract: Contract) -> Column:
    """Return a non-null boolean column that is true for rows violating any value rule."""
    return _any_check_failed(_build_value_checks(df, contract))


def failed_columns(df: DataFrame, contract: Contract) -> Column:
    """Return the sorted names of the columns that violate a value rule in each row."""
    checks = _build_value_checks(df, contract)
    names = F.array(*(F.when(check.broken, check.column_name) for check in checks))
    return F.sort_array(F.array_distinct(F.array_compact(names.cast("array<string>"))))


def _get_conforming_columns(df: DataFrame, contract: Contract) -> list[ColumnContract]:
    actual_types = dict(df.dtypes)
    return [spec for spec in contract if actual_types.get(spec.name) == spec.data_type]


def _build_value_checks(df: DataFrame, contract: Contract) -> list[_Check]:
    return [
        _Check(spec.name, rule.name, rule.broken_by(column(spec.name)))
        for spec in _get_conforming_columns(df, contract)
        for rule in spec.rules
    ]


def _any_check_failed(checks: Sequence[_Check]) -> Column:
    return reduce(or_, (check.broken for check in checks), F.lit(False)).eqNullSafe(
        True
    )


def _count_value_violations(
    df: DataFrame, keys: Sequence[str], checks: Sequence[_Check], size: int | None
) -> DataFrame:
    """Count all violations in one pass by exploding each row into its keys and failed checks.

    Entries are aggregated by the first key before it is dropped. This avoids a shuffle when the
    rows are already partitioned by that key, for example after deduplication.
    """
    key_checks = [_Check(name, "unique", column(name).isNotNull()) for name in keys]

    def build_entries(selected_checks: Sequence[_Check]) -> Column:
        return F.array(
            *(
                F.when(condition, F.struct(*_violation_columns(df, name, rule)))
                for name, rule, condition in selected_checks
            )
        )

    # A filter on validity would be pushed down below the cleaning step and parse every value twice.
    invalid_row_entries = F.when(
        _any_check_failed(checks), build_entries([*key_checks, *checks])
    )
    first_key = column(keys[0]) if keys else F.lit(0)
    exploded_df = df.select(
        first_key.alias("_key"),
        F.inline(
            invalid_row_entries.otherwise(build_entries(key_checks))
            if keys
            else invalid_row_entries
        ),
    )
    detail_cols = exploded_df.columns[1:]
    is_key_check = F.col("rule_name") == "unique"
    occurs_once = F.col("row_count") == 1
    # Every row emits an entry for its first key, so count it by key alone, without the details.
    details = F.when(
        ~(is_key_check & F.col("column_name").isin(keys[:1])), F.struct(*detail_cols)
    )
    entries_df = exploded_df.filter(F.isnotnull("rule_name")).select(
        "_key", details.alias("_details")
    )
    if keys and size and size > _KEYS_PER_TASK:
        # Map-side aggregation of unique keys would only waste memory in the scan tasks.
        entries_df = entries_df.repartition(math.ceil(size / _KEYS_PER_TASK), "_key")
    counts_df = (
        entries_df.groupBy("_key", "_details")
        .agg(F.count("*").alias("row_count"))
        .filter(~(F.isnull("_details") & occurs_once))
    )
    if keys:
        duplicate_key_details = F.struct(
            *_violation_columns(df, keys[0], "unique", held_in="_key")
        )
        counts_df = counts_df.withColumn(
            "_details", F.coalesce("_details", duplicate_key_details)
        )
    return (
        counts_df.select("_details.*", "row_count")
        .groupBy(*detail_cols)
        .agg(F.sum("row_count").alias("row_count"))
        .filter(~(is_key_check & occurs_once))
    )


def _violation_columns(
    df: DataFrame, name: str, rule_name: str, held_in: str | None = None
) -> list[Column]:
    value = column(held_in or name)
    null_value = F.lit(None)
    is_numeric = isinstance(df.schema[name].dataType, NumericType)
    return [
        F.lit(name).alias("column_name"),
        F.lit(rule_name).alias("rule_name"),
        (null_value if is_numeric else value).cast("string").alias("bad_text"),
        (value if is_numeric else null_value).cast("double").alias("bad_number"),
    ]
