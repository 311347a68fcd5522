"""Expressions that clean free text and normalise labels into match keys."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator controls. Java's \s misses the no-break space.
SPACE_CHARACTERS = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = f"[{SPACE_CHARACTERS}]"
NON_SPACE = f"[^{SPACE_CHARACTERS}]"

_CASED_CHARACTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def blank_if_null(cell: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(cell, F.lit(""))


def null_if_blank(cell: Column) -> Column:
    """Replace the empty string with null."""
    return F.nullif(cell, F.lit(""))


def has_content(cell: Column) -> Column:
    """Return whether the cell contains a non-whitespace character, or null for null input."""
    return cell.rlike(NON_SPACE)


def squish(cell: Column) -> Column:
    """Trim and collapse whitespace to single spaces; null becomes the empty string."""
    return blank_if_null(_join_matches(cell, f"{NON_SPACE}+", " "))


def tidy_text(cell: Column) -> Column:
    """Normalise whitespace, returning null if the result is empty."""
    return null_if_blank(squish(cell))


def tidy_email(cell: Column) -> Column:
    """Apply :func:`tidy_text` and lowercase the result. The address is not validated."""
    return F.lower(tidy_text(cell))


def title_case(cell: Column) -> Column:
    """Normalise whitespace and capitalise each run of letters: ``Ana-Lu D'Ávila``."""
    # initcap only starts a word after a space, so insert temporary spaces at other boundaries.
    # A tab, which cannot occur in squished text, distinguishes them from the real spaces.
    word_break = "\t "
    inner_word_start = f"([^ {_CASED_CHARACTERS}])(?=[{_CASED_CHARACTERS}])"
    delimited = F.regexp_replace(squish(cell), inner_word_start, f"$1{word_break}")
    return F.replace(F.initcap(delimited), F.lit(word_break))


def match_key(cell: Column) -> Column:
    """Normalise a label into a key that ignores case, accents and punctuation.

    Each character is lowercased and decomposed (NFKD), and only ``a-z``, ``0-9`` and single
    spaces remain: ``1ª Chamada`` becomes ``1a chamada``, while ``???`` and null become ``''``.
    """
    single_char_map, multi_char_map = _build_ascii_mappings()
    characters = F.transform(
        F.split(cell, ""), lambda c: F.coalesce(map_values(c, multi_char_map), c)
    )
    # The per-character transform is slow, so apply it only to cells that contain a ligature.
    has_ligature = cell.rlike(rf"(?!\p{{ASCII}})[{''.join(multi_char_map)}]")
    expanded = F.when(has_ligature, F.array_join(characters, "")).otherwise(cell)
    translated = F.translate(
        expanded, "".join(single_char_map), "".join(single_char_map.values())
    )
    return squish(_join_matches(translated, f"[a-z0-9{SPACE_CHARACTERS}]+", ""))


def literal_match_key(label: str) -> str:
    """Compute the :func:`match_key` of a Python string, for building lookup tables."""
    return " ".join(_normalize_to_ascii(label).split())


def map_values(
    cell: Column, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up the cell in a small constant mapping, returning null for missing keys."""
    # Pass the mapping as one JSON literal, which Catalyst constant-folds before the job starts.
    lookup_map = F.from_json(
        F.lit(json.dumps(dict(mapping))), f"map<string, {value_type}>"
    )
    return F.try_element_at(lookup_map, cell)


def _join_matches(cell: Column, pattern: str, separator: str) -> Column:
    return F.array_join(F.regexp_extract_all(cell, F.lit(pattern), 0), separator)


def _normalize_to_ascii(text: str) -> str:
    return re.sub(r"[^a-z0-9\s]", "", unicodedata.normalize("NFKD", text.lower()))


@cache
def _build_ascii_mappings() -> tuple[dict[str, str], dict[str, str]]:
    """Build the single-character and multi-character replacement maps used for match keys.

    Spark has no Unicode normalisation, so the mappings are precomputed from the Unicode database.
    """
    single_char_map, multi_char_map = {}, {}
    for character in map(chr, range(sys.maxunicode + 1)):
        if character.isascii() or unicodedata.decomposition(character):
            normalized = _normalize_to_ascii(character)
            if normalized and normalized != character and not character.isspace():
                (single_char_map if len(normalized) == 1 else multi_char_map)[
                    character
                ] = normalized
    return single_char_map, multi_char_map
