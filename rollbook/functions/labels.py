"""Expressions that normalise spelling variants to canonical labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import (
    blank_if_null,
    has_content,
    map_values,
    match_key,
    literal_match_key,
    null_if_blank,
    squish,
    title_case,
)


@dataclass(frozen=True)
class Vocabulary:
    """Canonical labels and their aliases, given as ``(abbreviation, label)`` pairs."""

    labels: tuple[str, ...]
    aliases: tuple[tuple[str, str], ...] = ()

    def by_match_key(self) -> dict[str, str]:
        """Map each known match key to its canonical label."""
        spellings = {label: label for label in self.labels} | dict(self.aliases)
        return {
            literal_match_key(spelling): label for spelling, label in spellings.items()
        }

    def by_usual_spelling(self) -> dict[str, str]:
        """Map common case variants to their labels, for lookup without computing a match key."""
        return {
            convert_case(label): label
            for convert_case in (str, str.upper, str.lower)
            for label in self.labels
            if literal_match_key(convert_case(label)) == literal_match_key(label)
        }


def canonical_label(
    cell: Column, vocabulary: Vocabulary, default: str | None = None
) -> Column:
    """Return the canonical label for the cell's match key, or ``default`` if the key is empty.

    Unknown values are kept, with whitespace normalised, so that validation can report them.
    """
    label = F.coalesce(_lookup_label(cell, vocabulary, default or ""), squish(cell))
    return label if default else null_if_blank(label)


def canonical_place(cell: Column, vocabulary: Vocabulary) -> Column:
    """Like :func:`canonical_label` without a default, but unknown places are title-cased."""
    return null_if_blank(
        F.coalesce(_lookup_label(cell, vocabulary, ""), title_case(cell))
    )


def canonical_acronym(cell: Column) -> Column:
    """Return the uppercased match key (``u.f.c.`` becomes ``UFC``), or null if it is empty."""
    return null_if_blank(F.upper(match_key(cell)))


def canonical_list(cell: Column, vocabulary: Vocabulary) -> Column:
    """Canonicalise each item in a ``;``-separated list, preserving order and duplicates."""
    items = F.filter(F.split(cell, ";"), has_content)
    labels = F.transform(
        items, lambda item: F.coalesce(canonical_label(item, vocabulary), item)
    )
    return null_if_blank(F.array_join(labels, "; "))


def _lookup_label(cell: Column, vocabulary: Vocabulary, empty_default: str) -> Column:
    """Return the cell's label, ``empty_default`` for an empty match key, or null if unknown.

    ``coalesce`` short-circuits, so the match key is computed only when the exact lookup misses.
    """
    empty_mapping = {"": empty_default}
    return F.coalesce(
        map_values(blank_if_null(cell), vocabulary.by_usual_spelling() | empty_mapping),
        map_values(match_key(cell), vocabulary.by_match_key() | empty_mapping),
    )
