"""A character n-gram language model trained on the words of every document in a corpus.

Each letter is predicted from up to four preceding symbols in its word, interpolated with shorter
histories. All non-letters map to a single word-boundary symbol. Counts are hashed into a fixed-size
table, so the model takes 16 MB regardless of corpus size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    flatten_bytes,
    mix_hashes,
    split_words,
)
from rollbook.llm.frames import sanitize_text
from rollbook.llm.workers import Columns, map_partitions

BOUNDARY = np.uint64(ord(" "))

# A history is packed into one integer, 16 bits per symbol, with the most recent in the low bits.
CONTEXT_LENGTH = 4
_SYMBOL_BITS = 16
_ANY_SYMBOL = np.uint64(0)
_SLOT_BITS = 22
# Prior probability of a symbol when no counts are available.
_UNKNOWN_PROBABILITY = 1 / 64
# A history seen n times is interpolated with shorter ones using weight _TRUST * n / (n + _DOUBT).
_TRUST, _DOUBT = 0.95, 2.0


class CharacterModel:
    """Scores symbols by their negative log probability given a history."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts

    @classmethod
    def fit(cls, documents: DataFrame) -> CharacterModel:
        """Count n-grams in the full text of each document. An empty corpus gives a uniform model."""
        texts = documents.select(sanitize_text().alias("text"))
        totals = (
            map_partitions(texts, _count_ngrams, "slot int, count long")
            .groupBy("slot")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(2**_SLOT_BITS, np.float32)
        counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def step(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost of each symbol given its history, and the updated histories."""
        probabilities = np.full(len(histories), _UNKNOWN_PROBABILITY)
        for context_hashes in _hash_contexts(histories):
            context_counts = self._counts[_hash_to_slots(context_hashes, _ANY_SYMBOL)]
            ngram_counts = np.minimum(
                self._counts[_hash_to_slots(context_hashes, symbols)], context_counts
            )
            probabilities += (
                _TRUST
                * (ngram_counts - context_counts * probabilities)
                / (context_counts + _DOUBT)
            )
        between_words = (histories == BOUNDARY) & (symbols == BOUNDARY)
        return np.where(between_words, 0.0, -np.log(probabilities)), _advance_histories(
            histories, symbols
        )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and offsets of an Arrow string array."""
    text = flatten_bytes(strings)[0].tobytes().decode()
    lengths = pc.utf8_length(strings).to_numpy()
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to its model symbol."""
    return _build_symbol_table()[code_points].astype(np.uint64)


@cache
def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    # The rare letters that do not fit in 16 bits share one symbol.
    letters = np.minimum(code_points, 2**_SYMBOL_BITS - 1)
    return np.where(np.char.isalpha(code_points.view("<U1")), letters, ord(" ")).astype(
        np.uint16
    )


def _advance_histories(histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return np.where(
        symbols == BOUNDARY, BOUNDARY, histories << np.uint64(_SYMBOL_BITS) | symbols
    )


def _hash_contexts(histories: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hashes of the last 0, 1, 2, ... symbols of each history."""
    for length in range(CONTEXT_LENGTH + 1):
        suffixes = histories & np.uint64(2 ** (_SYMBOL_BITS * length) - 1)
        yield mix_hashes(suffixes * HASH_MULTIPLIER + np.uint64(length + 1))


def _hash_to_slots(context_hashes: np.ndarray, symbols) -> np.ndarray:
    return (
        (context_hashes + symbols) * HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count one partition's n-grams and contexts by hash slot."""
    counts = np.zeros(2**_SLOT_BITS, np.int64)
    for batch in batches:
        words, word_counts = pc.value_counts(
            split_words(batch["text"]).strings
        ).flatten()
        code_points, offsets = to_code_points(pc.utf8_lower(words))
        symbols = np.insert(to_symbols(code_points), offsets[1:], BOUNDARY)
        weights = np.repeat(word_counts.to_numpy(), np.diff(offsets) + 1)
        histories = np.full(len(symbols), BOUNDARY)
        for _ in range(CONTEXT_LENGTH):
            histories[1:] = _advance_histories(histories[:-1], symbols[:-1])
        weights[(histories == BOUNDARY) & (symbols == BOUNDARY)] = 0
        for context_hashes in _hash_contexts(histories):
            np.add.at(counts, _hash_to_slots(context_hashes, symbols), weights)
            np.add.at(counts, _hash_to_slots(context_hashes, _ANY_SYMBOL), weights)
    slots = np.flatnonzero(counts)
    yield {"slot": slots, "count": counts[slots]}
