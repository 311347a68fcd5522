"""Expressions for parsing columns with mixed date formats.

The date is the cell's first token, in ``Y-M-D`` or ``A-B-Y`` form; each separator is ``-`` or ``/``.
``A-B-Y`` is parsed day first, following Brazilian convention, unless B is too large to be a month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import NON_SPACE, SPACE, blank_if_null, has_content

_YEAR = r"((?!0000)\d{4})"
_DAY_OR_MONTH = r"(\d\d?)"
_ABOVE_TWELVE = r"(1[3-9]|[2-9]\d)"

_YEAR_FIRST = f"{_YEAR}[-/]{_DAY_OR_MONTH}[-/]{_DAY_OR_MONTH}"
_MONTH_FIRST = f"{_DAY_OR_MONTH}[-/]{_ABOVE_TWELVE}[-/]{_YEAR}"
_DAY_FIRST = f"{_DAY_OR_MONTH}[-/]{_DAY_OR_MONTH}[-/]{_YEAR}"

# Formats reported by data profiling, matched against the whole cell; 9 stands for one digit.
_PROFILED_LAYOUTS = ("9999-99-99", "9999/99/99", "99/99/9999", "99-99-9999")


def parse_date(cell: Column) -> Column:
    """Parse the cell's leading date, returning null for unparseable text and invalid dates."""
    # Only one format's capture groups match and the rest expand to empty strings, so a single
    # replacement reorders any format to year-month-day. Non-matching text becomes "--".
    date_pattern = _first_word_pattern(f"{_YEAR_FIRST}|{_MONTH_FIRST}|{_DAY_FIRST}")
    iso_date = F.regexp_replace(
        cell, rf"(?s){date_pattern}.*|\A.*", "$1$6$9-$2$4$8-$3$5$7"
    )
    return F.nullif(iso_date, F.lit("--")).try_cast("date")


def parse_timestamp(cell: Column) -> Column:
    """Parse the date and the ``H:MM`` prefix of the second token as a ``timestamp_ntz``.

    The time is added as an interval, so ``26:75`` rolls over into the next day. Seconds are
    dropped, and a missing or unparseable time defaults to midnight.
    """
    time_text = F.regexp_extract(
        cell, rf"\A{SPACE}*+{NON_SPACE}++{SPACE}++(\d\d?:\d\d)", 1
    )
    hhmm = F.lpad(F.replace(time_text, F.lit(":")), 4, "0").cast("int")
    interval = F.make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    return parse_date(cell).cast("timestamp_ntz") + interval


def date_layout(cell: Column) -> Column:
    """Detect the cell's date format, whether or not the date is valid."""
    detected_format = F.when(~has_content(blank_if_null(cell)), "empty")
    for format_name in _PROFILED_LAYOUTS:
        pattern = format_name.replace("9", r"\d")
        detected_format = detected_format.when(
            cell.rlike(rf"\A{SPACE}*{pattern}{SPACE}*\z"), format_name
        )
    return detected_format.when(cell.rlike(r"\d\d:\d\d"), "with_time").otherwise(
        "other"
    )


def date_outcome(cell: Column) -> Column:
    """Classify how :func:`parse_date` handles the cell; ``ambiguous`` dates parse day first."""
    date = parse_date(cell)
    day, month = F.day(date), F.month(date)
    return (
        F.when(~has_content(blank_if_null(cell)), "blank")
        .when(date.isNull(), "unreadable")
        .when(cell.rlike(_first_word_pattern(_YEAR_FIRST)), "year_first")
        .when(cell.rlike(_first_word_pattern(_MONTH_FIRST)), "month_first")
        .when((day <= 12) & (day != month), "ambiguous")
        .otherwise("day_first")
    )


def _first_word_pattern(pattern: str) -> str:
    return rf"\A{SPACE}*+(?:{pattern})(?!{NON_SPACE})"
