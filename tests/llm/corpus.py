"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import literal_frame

# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = (
    "id version row digest piece rank position length count key stratum _slice".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "ção 日本語 😀\u00a0x\x00y",
    "a" * 30_000,
]


def make_corpus(spark, texts, ids=None, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``. IDs are sequential from 0 by default."""
    records = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return literal_frame(spark, records, "doc_id long, text string").repartition(
        num_partitions
    )


def with_clashing_columns(documents_df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` to the corpus, using the column name as its value."""
    return documents_df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_survive(rows) -> None:
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def generate_words(rng: Random, count: int) -> list[str]:
    syllables = "ba ko mi ren tal su vo ne lia dor pe gu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def mutate_words(rng: Random, words: list[str], num_changes: int) -> list[str]:
    """Return a copy of ``words`` with ``num_changes`` randomly chosen words replaced."""
    mutated = list(words)
    for index in rng.sample(range(len(words)), num_changes):
        mutated[index] = f"new{rng.randrange(10**6)}"
    return mutated
