"""Helpers for representing texts, words and their hashes as flat NumPy arrays.

Ragged data is a flat array plus ``offsets``: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array that has no nulls."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def split_at_offsets(
    data: np.ndarray, offsets: np.ndarray, split_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at byte offsets, returning all segments and each text's offsets into them."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return to_string_array(data, segment_offsets), np.searchsorted(
        segment_offsets, offsets
    )


class Words(NamedTuple):
    """The words in a batch of texts: their strings, their byte ranges and per-text offsets."""

    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.strings.cast(pa.large_binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return hashes[encoded.indices.to_numpy()]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    strings = to_string_array(data[in_word], lengths_to_offsets(ends - starts))
    return Words(strings, starts, ends, np.searchsorted(starts, offsets))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every input bit affects the high output bits."""
    return (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` hashes along the last axis."""
    num_windows = max(hashes.shape[-1] - width + 1, 0)
    combined = np.zeros((*hashes.shape[:-1], num_windows), np.uint64)
    for offset in range(width):
        combined *= HASH_MULTIPLIER
        combined += hashes[..., offset : offset + num_windows]
    return mix_hashes(combined)
