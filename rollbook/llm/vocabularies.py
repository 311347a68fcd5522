"""Vocabulary file lookup, and corpus tokenisation with a per-word cache."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    split_at_offsets,
)
from rollbook.llm.workers import MemoizedFunction

# Maps an Arrow array of texts to their lists of token ids.
Encoder = Callable[[pa.Array], pa.Array]

# Pre-tokenisation pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_CALL = 128


def vocabulary_path(
    filename: str, directory: str | os.PathLike[str] | None = None
) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


def build_word_encoder(encode: Encoder, token_sizes: np.ndarray) -> Encoder:
    """Return an encoder equivalent to ``encode`` that caches the result for each distinct word.

    ``encode`` must split by ``SPLIT_PATTERN``. ``token_sizes`` maps token ids to byte lengths.
    """
    return partial(
        encode_by_word,
        encode=MemoizedFunction(partial(_encode_concatenated, encode, token_sizes)),
    )


def encode_by_word(texts: pa.Array, encode: Encoder) -> pa.Array:
    """Encode texts split at match boundaries, so ``encode`` gets short, mostly repeated strings."""
    data, offsets = flatten_bytes(texts)
    words, word_offsets = split_at_offsets(
        data, offsets, _find_match_starts(data, offsets)
    )
    token_ids, token_offsets = flatten_lists(encode(words))
    return to_list_array(token_ids, token_offsets[word_offsets])


def _encode_concatenated(
    encode: Encoder, token_sizes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode words in concatenated chunks to reduce tokeniser calls.

    A word is appended to the previous one only if it starts a new match in any context.
    """
    data, offsets = flatten_bytes(words)
    is_chunk_start = ~np.isin(offsets[:-1], _find_match_starts(data, offsets))
    is_chunk_start[::_WORDS_PER_CALL] = True
    chunks, _ = split_at_offsets(data, offsets[[0, -1]], offsets[:-1][is_chunk_start])
    token_ids, _ = flatten_lists(encode(chunks))
    return to_list_array(
        token_ids,
        lengths_to_offsets(token_sizes[token_ids.to_numpy()]).searchsorted(offsets),
    )


def _find_match_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces followed by non-whitespace within the same text.

    Such a space always starts a match of ``SPLIT_PATTERN`` and does not affect earlier matches.
    """
    space_offsets = np.flatnonzero(data[:-1] == 0x20)
    is_text_end = np.zeros(len(data) + 1, bool)
    is_text_end[offsets] = True
    return space_offsets[
        ~_MAY_BEGIN_SPACE[data[space_offsets + 1]] & ~is_text_end[space_offsets + 1]
    ]
