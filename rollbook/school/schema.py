"""Types and helpers for declaring table schemas, which drive both cleaning and data contracts."""

from __future__ import annotations

from dataclasses import dataclass, replace

from rollbook.functions.labels import Vocabulary
from rollbook.operators.contracts import ColumnContract, Domain, NotNull, Rule
from rollbook.operators.standardize import ID, NUMBER, ColumnKind, category

# A raw record's position in its source file. Record order is determined by this column only.
POSITION = "linha"


@dataclass(frozen=True)
class Field:
    """A column definition: how raw values are parsed and how cleaned values are validated.

    ``parent`` is the table that a foreign key references. A ``redundant`` field is denormalized
    from another table; it is checked against that table and dropped during cleaning.
    """

    name: str
    kind: ColumnKind
    rule: Rule | None = None
    parent: Table | None = None
    redundant: bool = False

    def unbounded(self) -> Field:
        """Return this field without numeric bounds, for checks that need out-of-range values."""
        return (
            replace(self, kind=NUMBER) if self.kind.name == "bounded_number" else self
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition whose first field is the primary key.

    ``delivered_as`` is the name of its export file, if different from the table name.
    ``duplicate_marker`` is the (column, value) pair that staff use to mark a row as a duplicate.
    """

    name: str
    fields: tuple[Field, ...]
    delivered_as: str | None = None
    duplicate_marker: tuple[str, str] | None = None

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The names of the raw table's string columns."""
        return [field.name for field in self.fields]

    @property
    def cleaned_fields(self) -> list[Field]:
        """The fields retained in the cleaned table."""
        return [field for field in self.fields if not field.redundant]

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table."""
        return [field for field in self.fields if field.parent]

    @property
    def raw_schema(self) -> str:
        """The raw table's DDL schema: the position column, then every field as a string."""
        return ", ".join(
            [f"{POSITION} bigint", *(f"{name} string" for name in self.columns)]
        )

    @property
    def contract(self) -> list[ColumnContract]:
        """The column contracts that the cleaned table must satisfy."""
        return [
            ColumnContract(
                field.name,
                field.kind.data_type,
                rules=(field.rule,) if field.rule else (),
                unique=field.name == self.key,
            )
            for field in self.cleaned_fields
        ]

    def fields_of_kind(self, *kind_names: str) -> list[Field]:
        """Return the fields whose kind matches one of the given names."""
        return [field for field in self.fields if field.kind.name in kind_names]


def key(name: str) -> Field:
    """Define a non-null primary key field."""
    return Field(name, ID, NotNull())


def foreign_key(parent: Table) -> Field:
    """Define a non-null foreign key field named after the parent table's primary key."""
    return Field(parent.key, ID, NotNull(), parent=parent)


def label(name: str, vocabulary: Vocabulary, default: str | None = None) -> Field:
    """Define a categorical field whose cleaned values must be vocabulary labels or the default."""
    allowed = dict.fromkeys(
        (*vocabulary.labels, default) if default else vocabulary.labels
    )
    return Field(name, category(vocabulary, default), Domain(tuple(allowed)))
