"""Parse string columns into typed, canonical values according to their declared column kind."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, lru_cache, partial

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame

from rollbook.functions import dates, labels, numbers, text
from rollbook.functions.labels import Vocabulary
from rollbook.operators.frames import column


@dataclass(frozen=True)
class ColumnKind:
    """A parser for a string column and the data type it produces."""

    name: str
    data_type: str
    read: Callable[[Column], Column]


ID = ColumnKind("id", "string", text.blank_if_null)
SQUISHED = ColumnKind("squished", "string", text.squish)
TEXT = ColumnKind("text", "string", text.tidy_text)
EMAIL = ColumnKind("email", "string", text.tidy_email)
NAME = ColumnKind("name", "string", text.title_case)
MATCH_KEY = ColumnKind("match_key", "string", text.match_key)
ACRONYM = ColumnKind("acronym", "string", labels.canonical_acronym)
NUMBER = ColumnKind("number", "double", numbers.parse_number)
INTEGER = ColumnKind("integer", "bigint", numbers.parse_integer)
DATE = ColumnKind("date", "date", dates.parse_date)
TIMESTAMP = ColumnKind("timestamp", "timestamp_ntz", dates.parse_timestamp)


@cache
def category(vocabulary: Vocabulary, default: str | None = None) -> ColumnKind:
    """Return a column kind for vocabulary labels, using ``default`` for missing values."""
    parser = partial(labels.canonical_label, vocabulary=vocabulary, default=default)
    return ColumnKind("category", "string", parser)


@cache
def place(vocabulary: Vocabulary) -> ColumnKind:
    """Return a column kind for place names, using the vocabulary's spelling when available."""
    return ColumnKind(
        "place", "string", partial(labels.canonical_place, vocabulary=vocabulary)
    )


@cache
def label_list(vocabulary: Vocabulary) -> ColumnKind:
    """Return a column kind for semicolon-delimited labels."""
    return ColumnKind(
        "label_list", "string", partial(labels.canonical_list, vocabulary=vocabulary)
    )


@cache
def id_number(width: int) -> ColumnKind:
    """Return a column kind for ``width``-digit IDs with optional punctuation and leading zeros."""
    return ColumnKind(
        "id_number", "string", partial(numbers.padded_digits, width=width)
    )


@cache
def bounded_number(low: float, high: float) -> ColumnKind:
    """Return a numeric column kind that replaces out-of-range values with null."""
    parser = partial(numbers.parse_bounded_number, low=low, high=high)
    return ColumnKind("bounded_number", "double", parser)


def standardize(df: DataFrame, kinds: Mapping[str, ColumnKind]) -> DataFrame:
    """Parse each column in ``kinds`` in a single projection, leaving other columns unchanged."""
    return df.withColumns(
        {name: parse_column(df, name, kind) for name, kind in kinds.items()}
    )


def parse_column(df: DataFrame, name: str, kind: ColumnKind) -> Column:
    """Return an expression that parses the string column ``name`` as the given kind."""
    return _cached_parse_expression(df.sparkSession.sparkContext, name, kind)


@lru_cache(maxsize=1024)
def _cached_parse_expression(
    _application: SparkContext, name: str, kind: ColumnKind
) -> Column:
    """Cache the parse expression per SparkContext, since building it takes dozens of JVM calls."""
    return kind.read(column(name))
