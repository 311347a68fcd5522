"""Expressions that parse numbers from text. Invalid input returns null, even in ANSI mode."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import SPACE

# Stricter than Spark's cast, which also accepts "12d", "0x1p3", "NaN" and "inf".
_DECIMAL = rf"\A{SPACE}*+([+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)?){SPACE}*+\z"

# Fast path for the most common formats, which are cheap to match and too short to overflow.
_PLAIN_DECIMAL = r"\A\d{1,15}(?:[.,]\d*+)?\z"
_PLAIN_INTEGER = r"\A\d{1,15}\z"

_DOUBLE_RANGE = (-sys.float_info.max, sys.float_info.max)
_BIGINT_RANGE = (-(2.0**63), math.nextafter(2.0**63, 0))


def null_outside(value: Column, low: float, high: float) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return F.when((value >= low) & (value <= high), value)


def parse_number(cell: Column) -> Column:
    """Parse a finite double, accepting a dot or a comma as the decimal separator."""
    fast_path = F.when(cell.rlike(_PLAIN_DECIMAL), _to_double(cell))
    return fast_path.otherwise(parse_bounded_number(cell, *_DOUBLE_RANGE))


def parse_bounded_number(cell: Column, low: float, high: float) -> Column:
    """Like :func:`parse_number`, but return null for out-of-range values."""
    return null_outside(_parse_decimal(cell), low, high)


def parse_integer(cell: Column) -> Column:
    """Parse a number and round it half to even as a bigint; return null on 64-bit overflow."""
    rounded = null_outside(F.rint(_parse_decimal(cell)), *_BIGINT_RANGE)
    return F.when(cell.rlike(_PLAIN_INTEGER), cell.cast("bigint")).otherwise(
        rounded.cast("bigint")
    )


def padded_digits(cell: Column, width: int) -> Column:
    """Extract the digits and zero-pad to ``width``; return null if there are none or too many."""
    digits = F.regexp_replace(cell, r"\D", "")
    return F.when(F.length(digits).between(1, width), F.lpad(digits, width, "0"))


def _parse_decimal(cell: Column) -> Column:
    """Validate the text with a regex before casting to double, as failed casts are very slow."""
    numeric_text = F.when(cell.rlike(_PLAIN_DECIMAL), cell)
    return _to_double(
        numeric_text.when(cell.rlike(_DECIMAL), F.regexp_extract(cell, _DECIMAL, 1))
    )


def _to_double(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(".")).cast("double")
